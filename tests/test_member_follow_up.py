"""Last contact adds, cohort retention, traffic uplift and sales lift on small
made-up rows."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaignlens.config import RunConfig
from campaignlens.operators.joins import latest_before, left_join_sparse
from campaignlens.plans import history, traffic
from campaignlens.plans.common import calendar
from campaignlens.plans.quality import members_current
from tests.test_edge_cases import IN, OFF, calendar_rows, d, table, ts


def line(order, member, paid, qty=1, amount=10, **other):
    amount = None if amount is None else Decimal(amount)
    row = dict(original_order_id=order, crm_member_id=member, lego_store_code="L1", original_store_code="O1", date_id=paid.date(), order_paid_time=paid)
    return row | dict(if_eff_order_tag=True, is_rrp_sales_type=1, sales_qty=qty, order_rrp_amt=amount, line_no=1, sku_code="K") | other


def test_latest_event_equals_a_search_per_fact(spark):
    r, start = random.Random(5), datetime(2024, 1, 1, tzinfo=timezone.utc)
    at = lambda: start + timedelta(hours=r.randrange(24 * 40))
    key = lambda: r.choice([1, 1, 1, 1, 2, 3, None])  # one busy member
    events = [(key(), at(), r.choice("abc")) for _ in range(400)]
    facts = [(k, key(), at()) for k in range(400)] + [(400, 1, None), (401, 9, at())]

    def search(member, time):
        seen = [(t, choice) for k, t, choice in events if member is not None and time and k == member and t <= time]
        latest = max((t for t, _ in seen), default=None)
        return latest and (latest, min(choice for t, choice in seen if t == latest))

    found = latest_before(
        spark.createDataFrame(facts, "id int, member int, paid timestamp"), spark.createDataFrame(events, "member int, added timestamp, name string"),
        key="member", fact_time="paid", event_time="added", choose=F.col("name"),
    )
    got = {r.id: r.found and (r.found.time.astimezone(timezone.utc), r.found.choice) for r in found.collect()}
    assert got == {k: search(member, time) for k, member, time in facts}


def test_orders_get_their_members_last_add(spark, table):
    orders = table("order_lines", [
        line("A", "007", ts(10, 9)), line("A", "7", ts(10, 8), -1, -4), line("A", "7", ts(10, 8), -1, -4),
        line("B", "7", ts(2)), line("C", "8", ts(20)), line("D", None, ts(20)), line("E", "7", ts(20), if_eff_order_tag=None), line("F", "7", ts(20), is_rrp_sales_type=0),
    ])
    adds = [("0007", ts(10, 8), "S2", "q"), ("7", ts(10, 8), "S1", None), ("7", ts(10, 8), "S1", "z"), ("7", ts(10, 8), "S1", "z"), ("7", ts(10, 8), None, "a"), ("7", ts(10, 9), "late", "a"), ("7", ts(3), "old", "a")]
    adds = spark.createDataFrame(adds, "crm_member_id string, event_time timestamp, store_codes string, code_name string")
    got = {r.original_order_id: (r.member_id, r.sales, r.add_time and r.add_time.astimezone(timezone.utc), r.add_store_codes, r.add_code_name) for r in history.order_last_contact_add(orders, adds).collect()}
    # order A was first paid at 8, so the add at 9 comes too late
    assert got == {"A": (7, Decimal(2), ts(10, 8), "S1", "z"), "B": (7, Decimal(10), None, None, None), "C": (8, Decimal(10), None, None, None)}


def test_cohorts_count_members_who_never_buy(spark, table):
    members = table("members", [dict(member_detail_id=i, join_time=ts(day), eff_reg_store="r1") for i, day in ((1, 10), (2, 10), (3, 10), (4, 25), (4, 25), (5, None or 26))] + [dict(member_detail_id=6)])
    march = datetime(2024, 3, 1, tzinfo=timezone.utc)
    orders = table("order_lines", [
        line("A", "01", ts(10)), line("A", "1", ts(12), 0, None), line("B", "2", ts(9)), line("C", "2", march), line("D", "2", march, -1, 3),
        line("E", "4", march, -1, 5), line("F", "6", march), line("G", None, march), line("H", "3", march, if_eff_order_tag=False),
    ])
    gained = spark.createDataFrame([(i, d(10), s) for i in (1, 2, 3) for s in ("S1", "S2")] + [(4, d(11), "S1")], "member_detail_id long, join_date date, sub_event_name string")
    got = sorted(tuple(r) for r in history.member_cohort_retention(members_current(members), gained, orders).collect())
    assert got == [("2024-01", "campaign", 0, 3, 1, Decimal(10), 1 / 3), ("2024-01", "campaign", 2, 3, 1, Decimal(7), 1 / 3), ("2024-01", "other", 2, 2, 0, Decimal(-5), 0.0)]


def test_uplift_compares_with_the_same_weekday_outside_campaigns(table):
    day = lambda n, amount, code="o1": dict(agg_type="LEGO", distributor="DIST", lego_store_code=code, date_id=d(n), traffic_amt=amount)
    # S1 runs from the 10th to the 12th, S2 from the 12th to the 14th; the 3rd, 17th and 24th are Wednesdays like the 10th
    store = table("store_daily", [day(3, 10), day(17, 15), day(17, 5, "O1"), day(24, None), day(10, 40), day(10, 5), day(11, 99), day(12, 30), day(5, 0), day(13, None)])
    for rows in (calendar_rows(), calendar_rows() + calendar_rows()):
        got = {tuple(r) for r in traffic.campaign_traffic_uplift(store, calendar(table("campaigns", rows), RunConfig())).collect()}
        # the 11th has no usual value; on the 12th, the usual is 0
        assert got == {("S1", "O1", 2, 75.0, 15.0, 4.0), ("S2", "O1", 1, 30.0, 0.0, None)}


def test_a_period_whose_lines_have_no_amount_has_no_sales(table):
    cal = table("campaigns", calendar_rows())
    orders = table("order_lines", [line("A", None, ts(8), amount=50), line("B", None, ts(11), amount=None)])
    got = {(r.event_store_type, r.sub_event_name): tuple(r)[2:] for r in history.campaign_sales_lift(orders, cal, cal).collect()}
    assert got[IN, "S1"] == (None, Decimal(50), None) and got[IN, "S2"] == (Decimal(0), None, None) and got[OFF, "S1"] == (0, 0, None)


def test_rows_without_a_key_are_dealt_out_and_stay(spark):
    left = spark.createDataFrame([(k, None if k % 2 else str(k % 10)) for k in range(1000)], "id int, key string")
    right = spark.createDataFrame([("2", "x"), ("2", "y"), (None, "z")], "name string, value string")
    joined = left_join_sparse(left, right, "key", "name")
    plain = left.join(right, left["key"] == right["name"], "left")
    assert joined.columns == plain.columns and sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_uplift_covers_every_campaign_day_of_the_traffic_report(spark, data_dir, folder):
    from campaignlens import jobs

    root = str(data_dir / folder)
    report = jobs.traffic_daily(spark, root).where("sub_event_name is not null and traffic is not null")
    pairs = {(r[0], r[1]) for r in report.select("sub_event_name", F.upper("lego_store_code")).distinct().collect()}
    assert {(r.sub_event_name, r.store_code) for r in jobs.campaign_traffic_uplift(spark, root).collect()} == pairs


def test_last_adds_equal_a_search_in_the_add_events(spark, data_dir):
    from campaignlens import jobs

    root = str(data_dir / "sf0.01")
    adds = {}
    for r in jobs.contact_add_events(spark, root).where("crm_member_id is not null and event_time is not null").collect():
        adds.setdefault(int(r.crm_member_id), []).append((r.event_time, r.store_codes, r.code_name))
    order = lambda text: (text is None, (text or "").encode())
    orders = jobs.order_last_contact_add(spark, root).collect()
    assert len(orders) == len({(r.original_order_id, r.member_id) for r in orders}) and any(r.add_time for r in orders)
    for r in orders:
        earlier = [a for a in adds.get(r.member_id, ()) if a[0] <= r.paid_time]
        latest = max((a[0] for a in earlier), default=None)
        expected = min((a for a in earlier if a[0] == latest), key=lambda a: (order(a[1]), order(a[2])), default=(None, None, None))
        assert (r.add_time, r.add_store_codes, r.add_code_name) == expected
