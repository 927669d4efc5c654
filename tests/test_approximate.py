"""Sketch-based measures stay within their stated error of exact counts."""

import pytest
from pyspark.sql import functions as F

from campaignlens import jobs
from campaignlens.sources.tables import Inputs


def _within(approx: int, exact: int, rel: float) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_reach_close_to_exact(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = {
        (r[0], r[1]): r[2]
        for r in jobs.contact_adds(spark, root).groupBy("sub_event_name", "event_store_type").agg(F.count_distinct("unionid")).collect()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.approx_campaign_reach(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k], 0.05) for k in exact)


def test_daily_trackers_close_to_exact(spark, data_dir):
    root = str(data_dir / "sf0.1")
    ev = Inputs(spark, root).app_events.where(F.col("event_time").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("event_time") / 86400).cast("int"))
    exact = {r[0]: (r[1], r[2]) for r in ev.groupBy(day).agg(F.count(F.lit(1)), F.count_distinct("gio_id")).collect()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_daily_active_trackers(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(got[d][0] == exact[d][0] and _within(got[d][1], exact[d][1], 0.03) for d in exact)


def test_order_value_quantiles_rank_within_tolerance(spark, data_dir):
    root = str(data_dir / "sf0.01")
    orders = jobs.campaign_orders(spark, root).where(F.col("sales").isNotNull() & F.col("original_order_id").isNotNull())
    values = {}
    for r in orders.select("sub_event_name", "sales").collect():
        values.setdefault(r[0], []).append(r[1])
    for sub, n, p50, p90 in jobs.approx_order_value_quantiles(spark, root).collect():
        vals = sorted(values[sub])
        assert n == len(vals)
        for q, got in ((0.5, p50), (0.9, p90)):
            target = -(-int(q * 1000) * n // 1000)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(r - target) <= tol for r in ranks)
