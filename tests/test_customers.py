"""Visits, product pairs, audiences and the tie of reported to all sales, on
small made-up rows, and reports published together or per distributor."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from campaignlens import jobs
from campaignlens.config import INSTORE, OFFSITE, RunConfig
from campaignlens.plans import customers, refresh
from campaignlens.plans.common import calendar
from campaignlens.sources.tables import Inputs
from tests.test_edge_cases import calendar_rows, table, ts
from tests.test_member_follow_up import line

CFG = RunConfig()


def test_visits_equal_a_walk_over_each_trackers_events(spark):
    r, day = random.Random(3), 86_400
    keys = ["page_view", "product_view", "external_user_add", "registerSuccess", "other"]
    rows = [(r.choice("kkkab"), r.choice(keys), r.randrange(4 * day), r.choice(["{}", None])) for _ in range(900)]
    rows += [("edge", "other", t, None) for t in (day - 900, day + 900, day + 2701, 3 * day)] + [("edge", "other", None, None), ("late", "other", CFG.cutoff_epoch_seconds, None)]
    expected, last = {}, {}
    for gio, key, time, _ in sorted((e for e in set(rows) if e[2] is not None and e[0] != "late"), key=lambda e: e[2]):
        if gio not in last or time - last[gio][1] > 1800:
            last[gio] = [time, time, 0, 0, 0, 0]
            expected[gio, time] = last[gio]
        visit = last[gio]
        visit[1] = time
        for place, counted in enumerate([True, key in keys[:2], key == keys[2], key == keys[3]], 2):
            visit[place] += counted
    events = spark.createDataFrame(rows + rows[:50], "gio_id string, event_key string, event_time bigint, attributes string")
    seconds = [F.unix_seconds(c).alias(c) for c in ("session_start", "session_end")]
    got = customers.app_sessions(events).select("gio_id", *seconds, *customers.COUNTS).collect()
    assert {(g.gio_id, g.session_start): list(g)[1:] for g in got} == expected and len(got) == len(expected)


def test_product_pairs_count_every_order_once(spark, table):
    sold = lambda order, sku, **other: line(order, None, ts(10), sku_code=sku, **other)
    elsewhere = dict(lego_store_code="away")
    orders = table("order_lines", [
        sold("A", "x"), sold("A", "x"), sold("A", "y", qty=3), sold("A", "z", **elsewhere), sold("B", "y"), sold("B", "x"), sold("C", "x"),
        sold("D", "x", **elsewhere), sold("D", "y", **elsewhere), sold("E", "x", qty=-1), sold("E", "y"), sold("F", "x", if_eff_order_tag=None),
    ])
    campaigns = calendar(table("campaigns", calendar_rows()), CFG)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in customers.products_bought_together(orders, campaigns).collect()}
    # four orders in the campaign: A, B, C and E, of which E holds only y
    assert got == {
        (True, "x", "y"): (2, 3, 3, 8 / 9), (True, "x", "z"): (1, 3, 1, 4 / 3), (True, "y", "z"): (1, 3, 1, 4 / 3), (False, "x", "y"): (1, 1, 1, 1.0),
    }


def test_audience_scores_equal_a_rank_by_hand(spark, table):
    r = random.Random(8)
    orders = [line(f"o{k}", f"0{r.randrange(1, 40)}", ts(r.randrange(1, 28)), r.choice([1, 1, 1, -1, 0]), r.choice([5, 5, 10, 70])) for k in range(150)]
    members = table("members", [dict(member_detail_id=k) for k in [*range(1, 45), 3, 3]])
    ids = [("g1", "id_CRM_memberid", "007"), ("g1", "id_WMP_unionid", "u"), ("g2", "id_CRM_memberid", "8"), ("g2", "id_WMP_unionid", "U"), ("g3", "id_CRM_memberid", "x")]
    identities = spark.createDataFrame(ids, "gio_id string, prop_key string, prop_value string")
    tags = spark.createDataFrame([("u",), ("u",)], "union_id string")
    got = {g.member_detail_id: g for g in customers.campaign_audience(members, table("order_lines", orders), identities, tags).collect()}
    sums = defaultdict(lambda: [None, 0, Decimal(0)])
    for o in orders:
        own = sums[int(o["crm_member_id"])]
        if o["sales_qty"] > 0:
            own[:2] = max(own[0] or o["date_id"], o["date_id"]), own[1] + 1
        own[2] += o["order_rrp_amt"] * ((o["sales_qty"] > 0) - (o["sales_qty"] < 0))
    buyers = [v for v in sums.values() if v[1]]
    assert len(got) == 44 and {k for k, g in got.items() if g.reachable} == {7}
    for k, g in got.items():
        own = sums[k]
        assert [g.last_paid_day, g.orders, g.sales] == own
        ranks = [1 + 5 * sum(b[i] < own[i] for b in buyers) // len(buyers) if own[1] else 0 for i in range(3)]
        assert [g.recency_score, g.frequency_score, g.sales_score] == ranks


def test_reported_sales_tie_to_all_sales(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        root = str(data_dir / folder)
        rows = jobs.sales_reconciliation(spark, root).collect()
        assert all(r.all_sales == r.campaign_sales + r.outside_sales and r.counted_again == r.reported_sales - r.campaign_sales for r in rows)
        assert len({(r.month, r.store_code) for r in rows}) == len(rows)
        assert sum(r.reported_sales for r in rows) == jobs.transaction_campaign(spark, root).agg(F.sum("sales")).first()[0]
        # each line by itself: does any calendar row of its venue hold it?
        i = Inputs(spark, root)
        windows = [c for c in i.campaigns.where(F.col("event_store_type") == OFFSITE).collect() + i.campaigns_legacy.where(F.col("event_store_type") == INSTORE).collect() if None not in (c.lego_store_code, c.original_store_code, c.event_start_dt, c.event_end_dt)]
        places = defaultdict(list)
        for c in windows:
            places[c.lego_store_code.upper(), c.original_store_code.upper()].append((c.event_start_dt, c.event_end_dt))
        expected = Counter()
        for o in i.order_lines.where("is_rrp_sales_type = 1 and date_id is not null and order_rrp_amt is not null and sales_qty <> 0").collect():
            if any(a <= o.date_id <= b for a, b in places[o.lego_store_code.upper(), o.original_store_code.upper()]):
                expected[f"{o.date_id:%Y-%m}", o.original_store_code.upper()] += o.order_rrp_amt if o.sales_qty > 0 else -abs(o.order_rrp_amt)
        assert {(r.month, r.store_code): r.campaign_sales for r in rows if r.campaign_sales} == {k: v for k, v in expected.items() if v}


def test_reports_are_published_together_or_not_at_all(spark, data_dir, tmp_path, monkeypatch):
    inputs, location = Inputs(spark, str(data_dir / "sf0.001")), str(tmp_path)
    rows = refresh.publish_checked_reports(inputs, location).collect()
    assert len(rows) == 7 and all(r.published and not r.failed for r in rows)
    before = {name: df.inputFiles() for name, df in refresh.published_reports(spark, location).items()}
    assert set(before) == set(refresh.REPORTS)
    build = refresh.report

    def one_member_twice(name, inputs, cfg):
        made = build(name, inputs, cfg)
        if name != "registrations":
            return made
        one = made.where("member_detail_id is not null").limit(1)
        return one.withColumn("event_store_type", F.lit(OFFSITE)).unionByName(one.withColumn("event_store_type", F.lit(INSTORE)))

    monkeypatch.setattr(refresh, "report", one_member_twice)
    rows = refresh.publish_checked_reports(inputs, location).collect()
    assert {(r.target, r.check_name, r.failed) for r in rows if r.failed} == {("registrations", "one_venue", 1)}
    assert not any(r.published for r in rows)
    assert {name: df.inputFiles() for name, df in refresh.published_reports(spark, location).items()} == before


def test_extracts_hold_each_distributors_rows(spark, data_dir, tmp_path):
    inputs, location = Inputs(spark, str(data_dir / "odd")), str(tmp_path)
    for _ in range(2):  # a second run replaces the first
        counts = refresh.distributor_extracts(inputs, location).collect()
    owners = defaultdict(set)
    for c in inputs.campaigns.where("distributor_name is not null").collect():
        owners[c.sub_event_name].add(c.distributor_name)
    for name in refresh.REPORTS:
        rows = Counter(map(tuple, refresh.report(name, inputs, CFG).collect()))
        columns = refresh.report(name, inputs, CFG).columns
        sub = columns.index("sub_event_name")
        for count in (c for c in counts if c.target == name):
            own = Counter({r: n for r, n in rows.items() if count.distributor_name in (owners.get(r[sub]) or {None})})
            extract = refresh.read_extract(spark, location, name, count.distributor_name)
            assert Counter(map(tuple, extract.select(*columns).collect())) == own
            assert (count.row_count, count.sub_campaigns) == (own.total(), len({r[sub] for r in own} - {None}))
        assert sum(c.row_count for c in counts if c.target == name) == sum(n * max(1, len(owners.get(r[sub], ()))) for r, n in rows.items())
