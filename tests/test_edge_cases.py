"""The reports' tricky rules, on small made-up rows built by each test.

All ids, codes, tags and payloads below are invented for the tests. Days are
in January 2024; both calendars hold S1 and S2 at both venues.
"""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from campaignlens.config import RunConfig
from campaignlens.plans import contacts, registrations as reg, traffic, transactions as tx
from campaignlens.sources.tables import SCHEMAS

IN, OFF = "内场", "外场"
LATE = RunConfig(datetime(2024, 12, 20, 8, 30, tzinfo=timezone.utc))


def d(day: int) -> date:
    return date(2024, 1, day)


def ts(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)


def epoch(day: int, hour: int = 0) -> int:
    return int(ts(day, hour).timestamp())


def calendar_rows(extra=()):
    base = [
        ("E", "S1", IN, "T1", d(10), d(12), "L1", "O1", "R1"),
        ("E", "S1", OFF, "T1", d(10), d(12), "X1", "O1", "R1"),
        ("E", "S2", IN, "T2", d(12), d(14), "L1", "O1", "R1"),
        ("E", "S2", OFF, "T2", d(12), d(14), "X1", "O1", "R1"),
    ] + list(extra)
    return [dict(zip(["event_name", "sub_event_name", "event_store_type", "wecom_tag", "event_start_dt", "event_end_dt",
                      "lego_store_code", "original_store_code", "reg_store_code"], r), city_cn="C", distributor_name="D") for r in base]


@pytest.fixture
def table(spark):
    def make(name, rows):
        fields = [f.name for f in SCHEMAS[name].fields]
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])

    return make


# traffic -----------------------------------------------------------------------


def _traffic(table, rows, cal=None):
    store = table("store_daily", [dict(agg_type="LEGO", distributor="DIST", **r) for r in rows])
    out = traffic.traffic_daily(store, table("campaigns", cal or calendar_rows()), LATE)
    return sorted((r.sub_event_name or "", r.event_store_type, r.lego_store_code, r.traffic) for r in out.collect())


def test_traffic_matches_original_code_ignoring_case_and_keeps_fact_spelling(table):
    rows = [dict(lego_store_code="o1", date_id=d(10), traffic_amt=3), dict(lego_store_code="o1", date_id=d(10), traffic_amt=4)]
    assert _traffic(table, rows) == [("S1", IN, "o1", 7.0)]


def test_traffic_day_in_two_windows_counts_in_both(table):
    assert _traffic(table, [dict(lego_store_code="O1", date_id=d(12), traffic_amt=5)]) == [("S1", IN, "O1", 5.0), ("S2", IN, "O1", 5.0)]


def test_traffic_unmatched_day_kept_with_null_campaign(table):
    assert _traffic(table, [dict(lego_store_code="L1", date_id=d(10), traffic_amt=2)]) == [("", IN, "L1", 2.0)]


def test_traffic_null_distributor_and_lbr_dropped(spark, table):
    store = table("store_daily", [
        dict(lego_store_code="O1", date_id=d(10), agg_type="LEGO", distributor=None, traffic_amt=3),
        dict(lego_store_code="O1", date_id=d(10), agg_type="LEGO", distributor="LBR", traffic_amt=3),
        dict(lego_store_code="O1", date_id=d(10), agg_type="OTHER", distributor="DIST", traffic_amt=3),
    ])
    assert traffic.traffic_daily(store, table("campaigns", calendar_rows()), LATE).count() == 0


def test_traffic_repeated_calendar_row_multiplies(table):
    cal = calendar_rows([("E", "S1", IN, "T1", d(10), d(12), "L1", "O1", "R1")])
    assert _traffic(table, [dict(lego_store_code="O1", date_id=d(10), traffic_amt=3)], cal) == [("S1", IN, "O1", 6.0)]


# transactions -------------------------------------------------------------------

LINES = [(3, "100.00"), (-1, "30.00"), (-1, "-20.00"), (0, "999.00")]


def _transactions(table, lines=LINES, member="007", eff=True, join_day=10, cal=None, legacy=None):
    members = table("members", [dict(member_detail_id=7, join_time=ts(join_day, 10), eff_reg_store="r1")])
    order = table("order_lines", [
        dict(original_order_id="A", crm_member_id=member, lego_store_code="L1", original_store_code="O1", date_id=d(11),
             order_paid_time=ts(11, 9), if_eff_order_tag=eff, is_rrp_sales_type=1, sales_qty=q,
             order_rrp_amt=None if a is None else Decimal(a), line_no=n, sku_code="K")
        for n, (q, a) in enumerate(lines)
    ])
    out = tx.transaction_campaign(order, members, table("campaigns", cal or calendar_rows()), table("campaigns_legacy", legacy or calendar_rows()), LATE)
    return [r.asDict() for r in out.collect()]


def test_new_member_sales_net_of_returns(table):
    (row,) = _transactions(table)
    assert (row["event_store_type"], row["sub_event_name"]) == (IN, "S1")
    assert (row["sales"], row["mbr_sales"], row["new_mbr_sales"], row["existing_mbr_sales"]) == (Decimal(50), Decimal(50), Decimal(50), Decimal(0))
    assert (row["pieces"], row["ttl_member_shopper"], row["is_new_member"], row["join_time"]) == (1, 1, "1", d(10))


def test_guest_lines_only_count_in_sales(table):
    (row,) = _transactions(table, member=None)
    assert row["sales"] == Decimal(50) and row["mbr_sales"] == 0 and row["pieces"] == 0 and row["is_member"] == "0"


def test_unknown_effective_tag_is_not_a_shopper(table):
    (row,) = _transactions(table, eff=None)
    assert row["sales"] == Decimal(50) and row["ttl_member_shopper"] == 0


def test_null_amounts(table):
    assert _transactions(table, lines=[(1, None)])[0]["sales"] is None
    assert _transactions(table, lines=[(1, None), (-1, None)])[0]["sales"] == 0


def test_instore_needs_the_legacy_calendar(table):
    legacy = [r for r in calendar_rows() if r["sub_event_name"] != "S1"]
    assert _transactions(table, legacy=legacy) == []


def test_second_instore_row_multiplies_new_member_sales(table):
    cal = calendar_rows([("E", "S1", IN, "T1", d(10), d(12), "L2", "O1", "R1")])
    (row,) = _transactions(table, cal=cal)
    assert row["sales"] == Decimal(100) and row["pieces"] == 2


def test_member_joining_after_purchase_is_still_new(table):
    (row,) = _transactions(table, join_day=12)
    assert row["is_new_member"] == "1"


# contact adds -------------------------------------------------------------------


def _adds(table, events, tags=(("u1", "T1"),), members=(("g1", "11"),), as_of=LATE):
    ev = table("app_events", [dict(event_key="external_user_add", gio_id="g1", ingest_time=ts(20), **e) for e in events])
    ids = table("identities", [dict(gio_id=g, prop_key="id_CRM_memberid", prop_value=m) for g, m in members])
    ct = table("contact_tags", [dict(union_id=u, wecom_channel_source=c, external_user_id="x", updated_at=ts(1)) for u, c in tags])
    out = contacts.contact_adds(ev, ids, ct, table("campaigns", calendar_rows()), as_of)
    return sorted((r.sub_event_name, r.event_store_type, r.unionid, r.crm_member_id) for r in out.collect())


def payload(**kv):
    return json.dumps(kv)


def test_offsite_contact_in_one_sub_campaign_stays_instore_in_another(table):
    got = _adds(table, [dict(event_time=epoch(12, 9), attributes=payload(store_codes="r1", unionId="u1"))])
    assert got == [("S1", OFF, "u1", "11"), ("S2", IN, "u1", "11")]


def test_channel_compares_case_sensitively(table):
    got = _adds(table, [dict(event_time=epoch(11, 9), attributes=payload(store_codes="r1", unionId="u1"))], tags=(("u1", "t1"),))
    assert got == [("S1", IN, "u1", "11")]


def test_any_matching_tag_row_makes_the_contact_offsite(table):
    got = _adds(table, [dict(event_time=epoch(11, 9), attributes=payload(store_codes="r1", unionId="u1"))], tags=(("u1", "T1"), ("u1", "other")))
    assert got == [("S1", OFF, "u1", "11")]


def test_missing_union_id_stays_instore(table):
    got = _adds(table, [dict(event_time=epoch(11, 9), attributes=payload(store_codes="r1"))])
    assert got == [("S1", IN, None, "11")]


def test_joined_store_codes_and_broken_payloads_match_nothing(table):
    events = [
        dict(event_time=epoch(11, 9), attributes=payload(store_codes="R1,R2", unionId="u1")),
        dict(event_time=epoch(11, 9), attributes='{"store_codes":"r1","unionId":"u1"'),
        dict(event_time=epoch(11, 9), attributes="{'store_codes':'r1'}"),
        dict(event_time=epoch(11, 9), attributes='{"store_codes":"r1"} trailing'),
        dict(event_time=epoch(11, 9), attributes=None),
    ]
    assert _adds(table, events) == []


def test_events_from_today_wait_for_tomorrow(table):
    as_of = RunConfig(datetime(2024, 1, 11, 15, tzinfo=timezone.utc))
    assert _adds(table, [dict(event_time=epoch(11, 0), attributes=payload(store_codes="r1", unionId="u1"))], as_of=as_of) == []


def test_two_member_ids_on_one_tracker_give_two_rows(table):
    got = _adds(table, [dict(event_time=epoch(11, 9), attributes=payload(store_codes="r1", unionId="u1"))], tags=(("u1", "t1"),), members=(("g1", "11"), ("g1", "12")))
    assert got == [("S1", IN, "u1", "11"), ("S1", IN, "u1", "12")]


# registrations ------------------------------------------------------------------


def _registrations(table, join=(10, 10), events=(), orders=(), as_of=LATE):
    members = table("members", [dict(member_detail_id=7, join_time=ts(*join), eff_reg_store="r1")])
    ev = table("app_events", [dict(event_key="registerSuccess", gio_id="g7", event_time=t, attributes="{}", ingest_time=ts(20)) for t in events])
    ids = table("identities", [dict(gio_id="g7", prop_key="id_CRM_memberid", prop_value="0007"), dict(gio_id="g7", prop_key="id_WMP_unionid", prop_value="u7")])
    ct = table("contact_tags", [dict(union_id="u7", wecom_channel_source="T1", external_user_id="x", updated_at=ts(1))])
    ol = table("order_lines", [
        dict(original_order_id="A", crm_member_id="7", lego_store_code="X1", original_store_code="O1", date_id=d(day),
             order_paid_time=ts(paid, 12), if_eff_order_tag=eff, is_rrp_sales_type=1, sales_qty=1, order_rrp_amt=Decimal("40.00"), line_no=1, sku_code="K")
        for day, paid, eff in orders
    ])
    out = reg.registrations(ev, ids, ct, members, ol, table("campaigns", calendar_rows()), as_of)
    return sorted(
        ((r.sub_event_name, r.event_store_type, r.join_time, r.sales, r.is_event_new_member, r.is_0_1_shopper) for r in out.collect()),
        key=repr,
    )


def test_registrant_without_events_is_instore_from_midnight(table):
    assert _registrations(table) == [("S1", IN, datetime(2024, 1, 10), None, 1, 0)]


def test_offsite_registration_removes_member_from_every_instore_row(table):
    got = _registrations(table, join=(12, 10), events=[epoch(12, 11)])
    assert [(s, v) for s, v, *_ in got] == [("S1", OFF)]


def test_older_member_registering_offsite_is_not_new_there(table):
    got = _registrations(table, join=(5, 10), events=[epoch(11, 9)])
    assert [(s, v, n) for s, v, _, _, n, _ in got] == [("S1", OFF, 0)]


def test_offsite_order_converts_an_instore_registrant(table):
    assert _registrations(table, orders=[(11, 11, True)]) == [("S1", IN, datetime(2024, 1, 10), Decimal(40), 1, 1)]


def test_payment_after_the_window_does_not_convert(table):
    assert _registrations(table, orders=[(11, 13, True)]) == [("S1", IN, datetime(2024, 1, 10), Decimal(40), 1, 0)]


def test_non_effective_order_never_attaches(table):
    assert _registrations(table, orders=[(11, 11, False)]) == [("S1", IN, datetime(2024, 1, 10), None, 1, 0)]


def test_two_register_events_repeat_the_order_unless_equal(table):
    two = _registrations(table, join=(5, 10), events=[epoch(11, 9), epoch(11, 10)], orders=[(11, 11, True)])
    assert len(two) == 2 and all(r[3] == Decimal(40) for r in two)
    one = _registrations(table, join=(5, 10), events=[epoch(11, 9), epoch(11, 9)], orders=[(11, 11, True)])
    assert len(one) == 1


def test_registration_from_today_leaves_member_instore(table):
    as_of = RunConfig(datetime(2024, 1, 12, 15, tzinfo=timezone.utc))
    got = _registrations(table, join=(12, 10), events=[epoch(12, 11)], as_of=as_of)
    assert [(s, v) for s, v, *_ in got] == [("S1", IN), ("S2", IN)]
