"""Member registrations attributed to sub-campaigns and venues, with their
sub-campaign orders and a registration-to-purchase flag."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import EVENT_REGISTER, INSTORE, OFFSITE, RunConfig
from campaignlens.functions.columns import (
    add_audit_columns,
    code_eq,
    in_window,
    member_id,
    net_amount,
    typed_null,
    utc_day,
    utc_midnight,
)
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.operators.cohorts import campaign_registrants
from campaignlens.operators.identity import attach_by_tracker, channel_lookup, member_lookup, union_lookup
from campaignlens.operators.joins import left_join_sparse
from campaignlens.plans.common import calendar, header
from campaignlens.plans.contacts import events_before_today
from campaignlens.plans.transactions import attach_by_member, venue_lines
from campaignlens.sources.workspace import Scratch, materialize

REGISTRATION_COLUMNS = [
    "event_store_type",
    "event_name",
    "sub_event_name",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "event_lego_store_code",
    "event_original_store_code",
    "event_reg_store_code",
    "union_id",
    "member_detail_id",
    "join_time",
    "event_time",
    "eff_reg_store",
    "latest_wecom_channel_source",
    "is_member",
    "is_event_new_member",
]


def registration_events(
    app_events: DataFrame, identities: DataFrame, contact_tags: DataFrame, members: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Registration events before today, resolved to chat id, channel and member.

    Both identity lookups key on the tracker id and are attached together,
    with hot tracker ids split off; the channel and member joins follow on
    their own keys, with events that have none dealt out. Every match adds a row.
    """
    events = events_before_today(app_events, EVENT_REGISTER, cfg).select(
        "event_key", "gio_id", F.timestamp_seconds("event_time").alias("event_time")
    )
    with_ids = attach_by_tracker(events, [union_lookup(identities), member_lookup(identities, "member_id_text")])
    with_channel = left_join_sparse(with_ids, channel_lookup(contact_tags, "__union"), "union_id", "__union").drop("__union")
    keyed = with_channel.withColumn("__mid", member_id("member_id_text"))
    resolved = left_join_sparse(keyed, members.select("member_detail_id", "join_time", "eff_reg_store"), "__mid", "member_detail_id")
    return resolved.select(
        "event_key",
        "event_time",
        "union_id",
        "gio_id",
        "latest_wecom_channel_source",
        "eff_reg_store",
        "join_time",
        "member_detail_id",
    )


def registrations_offsite(reg_events: DataFrame, campaigns: Calendar) -> DataFrame:
    """Registrations matched to off-site rows on the member's store, the
    event day and the channel tag; one row per pair, not deduplicated."""
    dated = reg_events.withColumn("event_day", utc_day("event_time"))
    matched = match_calendar(
        dated,
        campaigns.venue(OFFSITE),
        codes=[("eff_reg_store", "reg_store_code")],
        day="event_day",
        channel="latest_wecom_channel_source",
    )
    new_here = in_window(utc_day("join_time"), cal("event_start_dt"), cal("event_end_dt")) & code_eq(
        "eff_reg_store", cal("reg_store_code")
    )
    return matched.select(
        *header(OFFSITE, reg_store=True),
        "union_id",
        "member_detail_id",
        "join_time",
        "event_time",
        "eff_reg_store",
        "latest_wecom_channel_source",
        F.when(F.col("member_detail_id").isNotNull(), 1).otherwise(0).alias("is_member"),
        F.when(new_here, 1).otherwise(0).alias("is_event_new_member"),
    )


def registrations_instore(registrants: DataFrame, offsite: DataFrame) -> DataFrame:
    """The joining cohort less every member registered off-site in any
    sub-campaign (an anti join on member id alone)."""
    off_members = offsite.select("member_detail_id").where(F.col("member_detail_id").isNotNull()).distinct()
    kept = registrants.join(off_members, "member_detail_id", "left_anti")
    new_here = in_window("join_time", "event_start_dt", "event_end_dt") & code_eq("eff_reg_store", "event_reg_store_code")
    return kept.select(
        F.lit(INSTORE).alias("event_store_type"),
        "event_name",
        "sub_event_name",
        "wecom_tag",
        "event_start_dt",
        "event_end_dt",
        "event_lego_store_code",
        "event_original_store_code",
        "event_reg_store_code",
        typed_null("string").alias("union_id"),
        "member_detail_id",
        utc_midnight("join_time").alias("join_time"),
        typed_null("timestamp").alias("event_time"),
        "eff_reg_store",
        typed_null("string").alias("latest_wecom_channel_source"),
        F.when(F.col("member_detail_id").isNotNull(), 1).otherwise(0).alias("is_member"),
        F.when(new_here, 1).otherwise(0).alias("is_event_new_member"),
    )


def _effective(col: str) -> F.Column:
    return F.when(F.col("if_eff_order_tag").eqNullSafe(True), F.col(col))


def first_paid_date(order_lines: DataFrame, campaigns: Calendar, *, effective_only: bool = False) -> DataFrame:
    """Earliest paid day per sub-campaign and effective buyer, over list-price
    lines at either venue. Ids of non-effective orders are masked to NULL and
    form one group."""
    return _first_paid(_paid_lines(order_lines, campaigns, effective_only))


def _paid_lines(order_lines: DataFrame, campaigns: Calendar, effective_only: bool) -> DataFrame:
    lines = order_lines.where(F.col("if_eff_order_tag").eqNullSafe(True)) if effective_only else order_lines
    return venue_lines(lines, campaigns, extra=["order_paid_time"])


def _first_paid(matched: DataFrame) -> DataFrame:
    return matched.groupBy(
        cal("sub_event_name").alias("sub_event_name"), _effective("crm_member_id").alias("crm_member_id")
    ).agg(utc_day(F.min("order_paid_time")).alias("initial_order_paid_time"))


ORDER_GROUP = [
    "event_name",
    "sub_event_name",
    "event_store_type",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "event_lego_store_code",
    "event_original_store_code",
    "event_reg_store_code",
    "crm_member_id",
    "original_order_id",
    "original_store_code",
    "lego_store_code",
    "order_paid_time",
    "initial_order_paid_time",
]


def campaign_orders(order_lines: DataFrame, campaigns: Calendar, *, effective_only: bool = False, paid_at: bool = False) -> DataFrame:
    """Net list-price sales per calendar row, effective member order, store
    and paid day, with the member's first paid day in the sub-campaign.

    Member and order ids of non-effective orders are masked to NULL (or, with
    ``effective_only``, such orders are dropped first). The first paid day is
    attached on sub-campaign and the unmasked member id read as an integer.
    ``paid_at`` adds the earliest time of payment within the row's day.

    Lines are read and matched with the calendar once; what matched, a small
    part of all lines, is written and serves both the first paid day and the sales.
    """
    times = [F.min("order_paid_time").alias("paid_at")] if paid_at else []
    matched = Scratch(order_lines.sparkSession, "orders").write(_paid_lines(order_lines, campaigns, effective_only))
    first = (
        _first_paid(matched)
        .where(F.col("crm_member_id").isNotNull())
        .select(
            F.col("sub_event_name").alias("fp_sub_event_name"),
            member_id("crm_member_id").alias("fp_mid"),
            "initial_order_paid_time",
        )
    )
    lines_with_first = attach_by_member(matched, first, "fp_mid", [("cal_sub_event_name", "fp_sub_event_name")]).drop(
        "fp_mid", "fp_sub_event_name"
    )
    return lines_with_first.groupBy(
        cal("event_name").alias("event_name"),
        cal("sub_event_name").alias("sub_event_name"),
        cal("event_store_type").alias("event_store_type"),
        cal("wecom_tag").alias("wecom_tag"),
        cal("event_start_dt").alias("event_start_dt"),
        cal("event_end_dt").alias("event_end_dt"),
        cal("lego_store_code").alias("event_lego_store_code"),
        cal("original_store_code").alias("event_original_store_code"),
        cal("reg_store_code").alias("event_reg_store_code"),
        _effective("crm_member_id").alias("crm_member_id"),
        _effective("original_order_id").alias("original_order_id"),
        "original_store_code",
        "lego_store_code",
        utc_day("order_paid_time").alias("order_paid_time"),
        "initial_order_paid_time",
    ).agg(net_amount("order_rrp_amt", "sales_qty").alias("sales"), *times)


CONVERSION_COLUMNS = [
    "event_store_type",
    "event_name",
    "sub_event_name",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "event_lego_store_code",
    "event_original_store_code",
    "union_id",
    "member_detail_id",
    "join_time",
    "event_time",
    "eff_reg_store",
    "original_order_id",
    "order_paid_time",
    "initial_order_paid_time",
    "sales",
    "is_member",
    "is_event_new_member",
    "is_0_1_shopper",
]


def registrant_conversion(registrations: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach each registrant's orders in that sub-campaign, from either
    venue, and flag registrants who paid inside the window.

    Orders match on sub-campaign and member id (order side read as an
    integer); masked non-effective orders never match. A registrant without
    orders stays once with NULL order columns. Output rows are distinct.
    """
    o = orders.select(
        F.col("sub_event_name").alias("o_sub_event_name"),
        member_id("crm_member_id").alias("o_mid"),
        "original_order_id",
        "order_paid_time",
        "initial_order_paid_time",
        "sales",
    ).where(F.col("o_mid").isNotNull())
    joined = registrations.join(
        o,
        (registrations["member_detail_id"] == o["o_mid"]) & (registrations["sub_event_name"] == o["o_sub_event_name"]),
        "left",
    )
    bought = F.col("o_mid").isNotNull() & in_window("order_paid_time", "event_start_dt", "event_end_dt")
    return joined.select(
        *CONVERSION_COLUMNS[:13],
        "original_order_id",
        "order_paid_time",
        "initial_order_paid_time",
        "sales",
        "is_member",
        "is_event_new_member",
        F.when(bought, 1).otherwise(0).alias("is_0_1_shopper"),
    ).distinct()


class RegistrationPlan:
    """The registration report's intermediate relations for one run.

    Off-site registrations feed both the in-store subtraction (every member
    registered off-site anywhere) and the final union; they are materialized
    once, on first use, so the event scan and identity joins behind them run
    once.
    """

    def __init__(self, app_events, identities, contact_tags, members, order_lines, campaigns, cfg: RunConfig = RunConfig()):
        self.cfg = cfg
        self.calendar = calendar(campaigns, cfg)
        self._event_inputs = (app_events, identities, contact_tags, members)
        self.members = members
        self.registrants = campaign_registrants(members, self.calendar.venue(INSTORE))
        self.order_lines = order_lines

    @cached_property
    def events(self) -> DataFrame:
        return registration_events(*self._event_inputs, self.cfg)

    @cached_property
    def offsite(self) -> DataFrame:
        return materialize(registrations_offsite(self.events, self.calendar))

    @cached_property
    def instore(self) -> DataFrame:
        return registrations_instore(self.registrants, self.offsite)

    def orders(self, effective_only: bool = False, paid_at: bool = False) -> DataFrame:
        return campaign_orders(self.order_lines, self.calendar, effective_only=effective_only, paid_at=paid_at)

    def conversion(self, part: Calendar | None = None) -> DataFrame:
        """Registrants with their orders, of all sub-campaigns or those in a part
        of the calendar; only these are matched with members and order lines."""
        if part is None:
            return registrant_conversion(self.instore.unionByName(self.offsite), self.orders())
        subs = part.rows.select(cal("sub_event_name").alias("sub_event_name")).distinct()
        instore = registrations_instore(campaign_registrants(self.members, part.venue(INSTORE)), self.offsite)
        offsite = self.offsite.join(subs, "sub_event_name", "left_semi").select(*self.offsite.columns)
        return registrant_conversion(instore.unionByName(offsite), campaign_orders(self.order_lines, part))


def registrations(
    app_events: DataFrame,
    identities: DataFrame,
    contact_tags: DataFrame,
    members: DataFrame,
    order_lines: DataFrame,
    campaigns: DataFrame,
    cfg: RunConfig = RunConfig(),
) -> DataFrame:
    """The registration report: registrant conversion plus audit columns."""
    plan = RegistrationPlan(app_events, identities, contact_tags, members, order_lines, campaigns, cfg)
    return add_audit_columns(plan.conversion(), cfg)
