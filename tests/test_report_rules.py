"""The analyses on the reports and the variants of them, on small made-up rows
with results worked out by hand."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from campaignlens import jobs
from campaignlens.config import RunConfig
from campaignlens.operators.cohorts import campaign_new_members
from campaignlens.plans import contacts, history, quality, refresh, registrations, reports
from campaignlens.plans import transactions as tx
from campaignlens.plans.common import calendar
from campaignlens.sources.sink import read_parts
from campaignlens.sources.tables import Inputs
from tests.test_edge_cases import IN, OFF, calendar_rows, d, table, ts
from tests.test_member_follow_up import line

CFG = RunConfig()
SALES = "event_store_type string, event_name string, sub_event_name string, date_id date, crm_member_id string, original_order_id string, if_eff_order_tag boolean, is_member string, is_new_member string, sales int, mbr_sales int, new_mbr_sales int, existing_mbr_sales int, pieces int, ttl_member_shopper int"


@pytest.fixture
def sales(spark):
    """Order rows of the transaction report: a new member, an existing one under
    two spellings of the id, and guests."""
    return spark.createDataFrame([
        (IN, "E", "S1", d(10), "7", "A", True, "1", "1", 10, 10, 10, 0, 1, 1),
        (IN, "E", "S1", d(10), "08", "B", True, "1", "0", 20, 20, 0, 20, 2, 1),
        (IN, "E", "S1", d(11), "8", "B", True, "1", "0", 5, 5, 0, 5, 1, 1),
        (IN, "E", "S1", d(11), "9", "C", None, "1", "0", 3, 3, 0, 3, 1, 0),
        (IN, "E", "S1", d(11), None, "D", True, "0", "0", 40, 0, 0, 0, 0, 0),
        (OFF, "E", "S2", d(12), None, "D", True, "0", "0", None, None, None, None, None, 0),
        (OFF, "E", "S3", d(12), "7", "E", True, "1", "1", 78, 78, 78, 0, 1, 1),
        (OFF, "E", "S4", d(12), "7", "F", True, "1", "1", 90, 90, 90, 0, 1, 1),
        (OFF, "E", "S5", d(12), "7", "G", True, "1", "1", 1, 1, 1, 0, 1, 1),
    ], SALES)


@pytest.fixture
def registered(spark):
    rows = [(OFF, "E", "S1", 7, 1), (OFF, "E", "S1", 7, 0), (OFF, "E", "S1", 8, 0), (OFF, "E", "S2", 7, 0), (IN, "E", "S1", 9, 1), (OFF, "E", "S3", None, 0)]
    return spark.createDataFrame(rows, "event_store_type string, event_name string, sub_event_name string, member_detail_id long, is_0_1_shopper int")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_member_orders_are_effective_and_counted_once(sales):
    got = rows(reports.member_order_count(sales))
    assert {(IN, "S1", 2, 4), (OFF, "S2", 0, 1)} <= got and len(got) == 5


def test_sales_summary_counts_members_by_number(sales):
    got = rows(reports.campaign_sales_summary(sales))
    assert {(IN, "S1", 78, 38, 10, 28, 5, 2, 1), (OFF, "S2", None, None, None, None, None, 0, 0)} <= got


def test_daily_sales_split_guests_off(sales):
    got = rows(reports.new_vs_existing_sales_daily(sales))
    assert {(IN, "S1", d(10), 30, 10, 20, 0), (IN, "S1", d(11), 48, 0, 8, 40), (OFF, "S2", d(12), None, None, None, None)} <= got


def test_top_sub_campaigns_break_ties_by_name(sales):
    assert rows(reports.top_sub_campaigns_by_sales(sales)) == {("E", 1, "S4", 90), ("E", 2, "S1", 78), ("E", 3, "S3", 78)}


def test_registered_members_and_conversion(registered):
    assert {("S1", OFF, 2, 3), ("S1", IN, 1, 1), ("S2", OFF, 1, 1), ("S3", OFF, 0, 1)} == rows(reports.distinct_member_count(registered))
    assert {("S1", OFF, 2, 1, 0.5), ("S1", IN, 1, 1, 1.0), ("S2", OFF, 1, 0, 0.0), ("S3", OFF, 0, 0, None)} == rows(reports.conversion_funnel(registered))


def test_member_history_counts_sub_campaigns_once(spark, registered):
    gained = spark.createDataFrame([(7, "S1"), (7, "S1"), (7, "S4"), (5, "S1")], "member_detail_id long, sub_event_name string")
    assert rows(history.member_campaign_history(gained, registered)) == {(7, 2, 2, 0, 1), (8, 0, 1, 0, 0), (9, 0, 0, 1, 1), (5, 1, 0, 0, 0)}


def test_scorecard_and_sales_per_visitor(spark, sales, registered):
    visits = spark.createDataFrame([("E", "S1", d(10), 6.0), ("E", "S1", d(10), 4.0), ("E", "S1", d(13), 5.0), (None, None, d(10), 99.0)], "event_name string, sub_event_name string, date_id date, traffic double")
    assert rows(reports.traffic_sales_ratio(visits, sales)) == {("S1", d(10), 10.0, 30, 3.0), ("S1", d(11), None, 48, None), ("S1", d(13), 5.0, None, None)}
    adds = spark.createDataFrame([("E", "S1", OFF, "u1"), ("E", "S1", IN, "u2"), ("E", "S1", IN, "u2"), ("E", "S1", IN, None)], "event_name string, sub_event_name string, event_store_type string, unionid string")
    campaigns = spark.createDataFrame([("E", "S1"), ("E", "S1"), ("E", "S9")], "event_name string, sub_event_name string")
    assert rows(reports.campaign_scorecard(campaigns, visits, sales, adds, registered)) == {("E", "S1", 15.0, 78, 10, 2, 1, 3, 2), ("E", "S9", None, None, None, 0, 0, 0, 0)}


def test_orders_are_ranked_by_day_and_repeat_shoppers_keep_all_orders(spark):
    orders = [("S1", "7", "B", d(10), d(10)), ("S1", "7", "A", d(11), d(10)), ("S1", "7", "A", d(10), d(10)), ("S2", "7", "C", d(12), d(12)), ("S1", "8", "D", d(10), d(10)), ("S1", None, None, d(11), d(10)), ("S1", "9", "E", d(11), None)]
    orders = spark.createDataFrame(orders, "sub_event_name string, crm_member_id string, original_order_id string, order_paid_time date, initial_order_paid_time date")
    ranks = {(r.sub_event_name, r.crm_member_id, r.original_order_id, r.order_paid_time.day): r.shopper_rank for r in reports.shopper_rank(orders).collect()}
    assert ranks == {("S1", "7", "A", 10): 1, ("S1", "7", "B", 10): 2, ("S1", "7", "A", 11): 3, ("S2", "7", "C", 12): 1, ("S1", "8", "D", 10): 1, ("S1", "9", "E", 11): 1}
    assert sorted(r.original_order_id for r in reports.repeat_shoppers(orders).collect()) == ["A", "A", "B", "C"]


def _members(table):
    """Member 7 joined at the campaigns' store on the 10th, member 8 long before."""
    return table("members", [dict(member_detail_id=7, join_time=ts(10, 9), eff_reg_store="R1"), dict(member_detail_id=8, join_time=ts(1), eff_reg_store="R1")])


def _split(df):
    return {(r.event_store_type, r.sub_event_name, r.original_order_id, r.is_new_member, r.sales, r.new_mbr_sales, r.existing_mbr_sales) for r in df.collect()}


def test_order_sales_by_venue(table):
    current, legacy = table("campaigns", calendar_rows()), table("campaigns_legacy", calendar_rows()[:1])
    off = dict(lego_store_code="x1")
    orders = table("order_lines", [line("A", "7", ts(11), **off), line("B", "8", ts(11), **off), line("C", None, ts(11), **off), line("D", "7", ts(12)), line("E", "7", ts(13), **off), line("F", "7", ts(11), is_rrp_sales_type=0)])
    assert _split(tx.offsite_order_sales(orders, _members(table), current)) == {(OFF, "S1", "A", "1", 10, 10, 0), (OFF, "S1", "B", "0", 10, 0, 10), (OFF, "S1", "C", "0", 10, 0, 0), (OFF, "S2", "E", "0", 10, 0, 10)}
    # the 12th lies in both sub-campaigns, but the legacy calendar has the first one alone
    assert _split(tx.instore_order_sales(orders, _members(table), current, legacy)) == {(IN, "S1", "D", "1", 10, 10, 0)}


def test_strict_new_members_buy_where_and_when_they_join(table):
    current = table("campaigns", [r | dict(lego_store_code="R1") for r in calendar_rows()[:1]])
    orders = table("order_lines", [line("A", "7", ts(10), lego_store_code="R1"), line("B", "7", ts(11), lego_store_code="R1"), line("C", "7", ts(10), lego_store_code="r1")])
    new = lambda **how: {r.original_order_id for r in tx.campaign_sales(orders, _members(table), current, current, CFG, **how).collect() if r.is_new_member == "1"}
    assert (new(), new(same_store=True), new(same_store=True, same_day=True), new(same_day=True)) == ({"A", "B", "C"}, {"A", "B"}, {"A"}, {"A", "C"})


def test_offsite_registrants_are_the_new_members_of_offsite_sales(spark, table):
    orders = table("order_lines", [line("A", "008", ts(11), lego_store_code="X1"), line("B", "7", ts(11), lego_store_code="X1")])
    ids = spark.createDataFrame([(8,), (8,), (None,)], "member_detail_id long")
    assert _split(tx.offsite_sales_with_offsite_cohort(orders, table("campaigns", calendar_rows()), ids)) == {(OFF, "S1", "A", "1", 10, 10, 0), (OFF, "S1", "B", "0", 10, 0, 10)}


def test_orders_without_the_effective_mark_can_be_dropped_or_masked(table):
    orders = table("order_lines", [line("A", "7", ts(11)), line("B", "7", ts(10), if_eff_order_tag=False), line("C", "7", ts(10), if_eff_order_tag=None)])
    cal = calendar(table("campaigns", calendar_rows()[:1]), CFG)
    get = lambda **how: {(r.original_order_id, r.crm_member_id, r.initial_order_paid_time, r.sales) for r in registrations.campaign_orders(orders, cal, **how).collect()}
    assert get(effective_only=True) == {("A", "7", d(11), Decimal(10))}
    assert get() == {("A", "7", d(11), Decimal(10)), (None, None, d(11), Decimal(20))}


def test_channels_of_contact_adds(spark, table):
    adds = [("u1", "m", ts(11), "r1", "qr", "code", " t1"), ("u1", "m", ts(11), "r1", "qr", "code", "T1 "), ("u2", None, ts(11), "r1", "qr", "code", "T1"), (None, None, ts(12), "r1", "qr", None, "other"), ("u3", None, ts(15), "r1", "qr", "code", "t1")]
    adds = spark.createDataFrame(adds, "unionId string, crm_member_id string, event_time timestamp, store_codes string, add_way string, code_name string, latest_wecom_channel_source string")
    cal = calendar(table("campaigns", calendar_rows()), CFG)
    assert rows(contacts.contact_add_channel_mix(adds, cal)) == {("S1", "qr", "code", 2, 2), ("S1", "qr", None, 1, 0), ("S2", "qr", None, 1, 0)}
    assert rows(quality.channel_tag_mismatch(adds, cal)) == {("S1", "T1", " t1", 1), ("S1", "T1", "T1 ", 1)}


def test_offsite_rows_that_no_order_reaches(spark, table):
    lost = ("E", "S3", OFF, "T3", d(10), d(12), None, "O1", "R1")
    orders = table("order_lines", [line("A", None, ts(11), lego_store_code="X1")])
    found = spark.createDataFrame([("S3",), ("S3",), ("S1",)], "sub_event_name string")
    got = rows(history.offsite_rows_without_sales(orders, table("campaigns", calendar_rows([lost, lost])), found, found.limit(0)))
    assert got == {("E", "S2", "X1", "O1", False, 0, 0), ("E", "S3", None, "O1", True, 2, 0)}


def test_new_members_join_inside_the_window_at_the_store(table):
    got = campaign_new_members(_members(table), calendar(table("campaigns", calendar_rows()), CFG).venue(IN)).collect()
    assert [(r.sub_event_name, r.member_detail_id, r.join_date) for r in got] == [("S1", 7, d(10))]


def test_all_reports_are_refreshed_and_counted(spark, data_dir, tmp_path):
    inputs = Inputs(spark, str(data_dir / "sf0.001"))
    got = {r.target: r.row_count for r in refresh.refresh_reports(inputs, str(tmp_path)).collect()}
    assert got == {name: refresh.report(name, inputs, CFG).count() for name in refresh.REPORTS}


def test_transactions_merge_equals_full_refresh(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    refresh.run_in_chunks(lambda a, b: refresh.transactions_merge(Inputs(spark, root), str(tmp_path), a, b), datetime(2023, 1, 1, tzinfo=timezone.utc).date(), datetime(2024, 12, 31, tzinfo=timezone.utc).date(), 370)
    merged = read_parts(spark, str(tmp_path))
    full = jobs.transaction_campaign(spark, root).select(*merged.columns)
    assert merged.exceptAll(full).isEmpty() and full.exceptAll(merged).isEmpty()
