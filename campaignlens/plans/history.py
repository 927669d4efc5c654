"""Member and campaign histories built across the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import INSTORE, OFFSITE, RunConfig
from campaignlens.functions.columns import member_id, net_amount, utc_day
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.operators.joins import latest_before
from campaignlens.plans.common import calendar
from campaignlens.plans.transactions import list_price_lines


def member_campaign_history(new_members: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per member: sub-campaigns counting them new, registered off-site or
    in-store, and converted."""
    nm = new_members.select("member_detail_id", "sub_event_name", F.lit("new").alias("kind"))
    venue_kind = F.when(F.col("event_store_type") == OFFSITE, "offsite").when(F.col("event_store_type") == INSTORE, "instore")
    reg = registrations.select("member_detail_id", "sub_event_name", venue_kind.alias("kind"))
    conv = registrations.where(F.col("is_0_1_shopper") == 1).select("member_detail_id", "sub_event_name", F.lit("converted").alias("kind"))
    facts = nm.unionByName(reg).unionByName(conv).where(F.col("member_detail_id").isNotNull()).distinct()

    def n(kind: str) -> F.Column:
        return F.count_distinct(F.when(F.col("kind") == kind, F.col("sub_event_name"))).alias(
            {"new": "new_in", "offsite": "registered_offsite_in", "instore": "registered_instore_in", "converted": "converted_in"}[kind]
        )

    return facts.groupBy("member_detail_id").agg(n("new"), n("offsite"), n("instore"), n("converted"))


def cross_campaign_repeat_buyers(new_members: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each campaign new member's first effective purchase on a day after the
    sub-campaign's last day, at any store.

    Purchases are reduced to distinct (member, paid day) pairs before they
    meet the cohort, so a heavy buyer adds only their distinct days.
    """
    cohort = new_members.select("sub_event_name", "member_detail_id", "event_end_dt").distinct()
    buys = (
        order_lines.where(
            (F.col("sales_qty") > 0) & (F.col("is_rrp_sales_type") == 1) & F.col("if_eff_order_tag").eqNullSafe(True)
        )
        .select(member_id("crm_member_id").alias("b_mid"), utc_day("order_paid_time").alias("paid_day"))
        .where(F.col("b_mid").isNotNull() & F.col("paid_day").isNotNull())
        .distinct()
    )
    joined = cohort.join(
        buys, (cohort["member_detail_id"] == buys["b_mid"]) & (buys["paid_day"] > cohort["event_end_dt"]), "left"
    )
    agg = joined.groupBy("sub_event_name", "member_detail_id", "event_end_dt").agg(F.min("paid_day").alias("next_paid_day"))
    return agg.withColumn("days_after", F.datediff("next_paid_day", "event_end_dt").cast("int"))


def _lift_rows(lines: DataFrame, venue_calendar: Calendar, label: str) -> DataFrame:
    """Net sales of each calendar row's window and of the equally long period
    before it. The row's window is stretched back by its length, so one
    broadcast join pairs a line with both periods; the periods are split by
    the original start day. Repeated calendar rows pair each line again."""
    valid = venue_calendar.rows.where(
        cal("event_start_dt").isNotNull() & cal("event_end_dt").isNotNull() & (cal("event_start_dt") <= cal("event_end_dt"))
    )
    length = F.datediff(cal("event_end_dt"), cal("event_start_dt")) + 1
    stretched = Calendar(
        valid.withColumn("cal_window_start", cal("event_start_dt")).withColumn(
            "cal_event_start_dt", F.date_sub(cal("event_start_dt"), length)
        ),
        venue_calendar.broadcastable,
    )
    matched = match_calendar(
        lines,
        stretched,
        codes=[("lego_store_code", "lego_store_code"), ("original_store_code", "original_store_code")],
        day="date_id",
    )
    now = F.col("date_id") >= F.col("cal_window_start")
    row_keys = [c for c in stretched.rows.columns]
    # grouped by period first, as a period without any amount has no sum
    per_period = matched.groupBy(*row_keys, now.alias("now")).agg(net_amount("order_rrp_amt", "sales_qty").alias("net"), F.count(F.lit(1)).alias("lines"))
    of = lambda period, value: F.sum(F.when(period, F.col(value)))
    per_row = per_period.groupBy(*row_keys).agg(
        of(F.col("now"), "net").alias("w"), of(~F.col("now"), "net").alias("p"), of(F.col("now"), "lines").alias("w_lines"), of(~F.col("now"), "lines").alias("p_lines")
    )
    present = valid.select(cal("sub_event_name").alias("sub_event_name"), F.lit(None).cast("decimal(38,2)").alias("w"), F.lit(None).cast("decimal(38,2)").alias("p"), F.lit(0).cast("bigint").alias("w_lines"), F.lit(0).cast("bigint").alias("p_lines"))
    sold = per_row.select(cal("sub_event_name").alias("sub_event_name"), "w", "p", "w_lines", "p_lines")
    return present.unionByName(sold).select(F.lit(label).alias("event_store_type"), "sub_event_name", "w", "p", "w_lines", "p_lines")


def campaign_sales_lift(order_lines: DataFrame, campaigns: DataFrame, campaigns_legacy: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Window sales against the equally long period just before, per venue and sub-campaign:
    0 without lines, NULL if no line has an amount."""
    lines = list_price_lines(order_lines)
    parts = _lift_rows(lines, calendar(campaigns, cfg).venue(OFFSITE), OFFSITE).unionByName(
        _lift_rows(lines, calendar(campaigns_legacy, cfg).venue(INSTORE), INSTORE)
    )
    zero = F.lit(0).cast("decimal(38,2)")
    agg = parts.groupBy("event_store_type", "sub_event_name").agg(
        F.when(F.sum("w_lines") > 0, F.sum("w")).otherwise(zero).cast("decimal(38,2)").alias("window_sales"),
        F.when(F.sum("p_lines") > 0, F.sum("p")).otherwise(zero).cast("decimal(38,2)").alias("prior_sales"),
    )
    lift = F.when(F.col("prior_sales") > 0, F.col("window_sales").cast("double") / F.col("prior_sales").cast("double") - 1)
    return agg.withColumn("lift", lift)


def offsite_rows_without_sales(
    order_lines: DataFrame, campaigns: DataFrame, offsite_registrations: DataFrame, offsite_adds: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Off-site calendar rows no order line reaches, with the adds and
    registrations they still collect."""
    offsite = calendar(campaigns, cfg).venue(OFFSITE)
    keys = ["event_name", "sub_event_name", "lego_store_code", "original_store_code"]
    rows = offsite.rows.select(*[cal(k).alias(k) for k in keys]).distinct()
    reached = (
        match_calendar(
            list_price_lines(order_lines),
            offsite,
            codes=[("lego_store_code", "lego_store_code"), ("original_store_code", "original_store_code")],
            day="date_id",
        )
        .select(*[cal(k).alias(k) for k in keys])
        .distinct()
    )
    cond = [rows[k].eqNullSafe(reached[k]) for k in keys]
    idle = rows.join(reached, cond, "left_anti")
    regs = offsite_registrations.groupBy("sub_event_name").agg(F.count(F.lit(1)).alias("registrations"))
    adds = offsite_adds.groupBy("sub_event_name").agg(F.count(F.lit(1)).alias("contact_adds"))
    out = idle.join(regs, "sub_event_name", "left").join(adds, "sub_event_name", "left")
    return out.select(
        *keys,
        (F.col("lego_store_code").isNull() | F.col("original_store_code").isNull()).alias("missing_codes"),
        F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
        F.coalesce("contact_adds", F.lit(0)).cast("bigint").alias("contact_adds"),
    )


def order_last_contact_add(order_lines: DataFrame, adds: DataFrame) -> DataFrame:
    """Every effective member order, at any store, with the last staff-chat add
    that the member made before paying, however long ago.

    ``adds`` are contact-add events with their member id. Of adds at the same
    time, the smallest store counts, then the smallest QR code name, those
    without one last. Orders without an add stay."""
    bought = list_price_lines(order_lines, ["order_paid_time"]).where(F.col("if_eff_order_tag").eqNullSafe(True) & F.col("crm_member_id").isNotNull())
    orders = bought.groupBy("original_order_id", member_id("crm_member_id").alias("member_id")).agg(
        F.min("order_paid_time").alias("paid_time"), net_amount("order_rrp_amt", "sales_qty").alias("sales")
    )
    last = lambda c: F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value"))
    found = latest_before(
        orders,
        adds.select(member_id("crm_member_id").alias("member_id"), "event_time", "store_codes", "code_name"),
        key="member_id",
        fact_time="paid_time",
        event_time="event_time",
        choose=F.struct(last("store_codes").alias("store"), last("code_name").alias("code")),
    )
    return found.select(
        *orders.columns,
        F.col("found.time").alias("add_time"),
        F.col("found.choice.store.value").alias("add_store_codes"),
        F.col("found.choice.code.value").alias("add_code_name"),
    )


def member_cohort_retention(members: DataFrame, new_members: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Buyers and sales per month after joining, of members whom a campaign
    gained and of all others.

    ``members`` has one row for each member. The size of a cohort counts all
    who joined in that month, whether they ever buy. A month without a purchase
    row of the cohort has no row."""
    joined = members.where("join_time is not null").select("member_detail_id", utc_day("join_time").alias("join_date"))
    gained = new_members.select("member_detail_id", "join_date").distinct().withColumn("gained", F.lit(True))
    cohort = joined.join(gained, ["member_detail_id", "join_date"], "left").select(
        "member_detail_id", "join_date", F.date_format("join_date", "yyyy-MM").alias("join_month"), F.when(F.col("gained"), "campaign").otherwise("other").alias("origin")
    )
    sizes = cohort.groupBy("join_month", "origin").agg(F.count(F.lit(1)).alias("members"))
    # a busy buyer's lines shrink to one row for each day before they meet the member
    bought = list_price_lines(order_lines, ["order_paid_time"]).where(F.col("if_eff_order_tag").eqNullSafe(True))
    bought = bought.groupBy(member_id("crm_member_id").alias("buyer"), utc_day("order_paid_time").alias("paid_day")).agg(
        net_amount("order_rrp_amt", "sales_qty").alias("net"), F.coalesce(F.max(F.col("sales_qty") > 0), F.lit(False)).alias("sale")
    )
    months = lambda day: F.year(day) * 12 + F.month(day)
    paid = cohort.join(bought, (F.col("member_detail_id") == F.col("buyer")) & (F.col("paid_day") >= F.col("join_date")))
    paid = paid.withColumn("month_no", (months("paid_day") - months("join_date")).cast("int"))
    result = paid.groupBy("join_month", "origin", "month_no").agg(
        F.count_distinct(F.when(F.col("sale"), F.col("member_detail_id"))).alias("buyers"), F.sum("net").cast("decimal(38,2)").alias("sales")
    )
    return result.join(F.broadcast(sizes), ["join_month", "origin"]).select(  # two rows for each month
        "join_month", "origin", "month_no", "members", "buyers", "sales", (F.col("buyers") / F.col("members")).alias("retention")
    )
