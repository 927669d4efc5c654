"""Campaign sales per order, split into members, new members and existing
members, for both venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.config import INSTORE, OFFSITE, RunConfig
from campaignlens.functions.columns import add_audit_columns, member_id
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.operators.cohorts import campaign_new_members
from campaignlens.operators.measures import segment_measures
from campaignlens.plans.common import calendar, header

LINE_COLUMNS = [
    "original_order_id",
    "crm_member_id",
    "lego_store_code",
    "original_store_code",
    "date_id",
    "distributor_name",
    "if_eff_order_tag",
    "sales_qty",
    "order_rrp_amt",
]

ORDER_KEYS = [
    "lego_store_code",
    "original_store_code",
    "date_id",
    "crm_member_id",
    "distributor_name",
    "if_eff_order_tag",
    "original_order_id",
]


def list_price_lines(order_lines: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Order lines sold at list price, the only ones campaign sales count."""
    return order_lines.where(F.col("is_rrp_sales_type") == 1).select(*LINE_COLUMNS, *extra)


def venue_lines(order_lines: DataFrame, venue_calendar: Calendar, extra: list[str] = ()) -> DataFrame:
    """List-price lines paired with every calendar row sharing both store
    codes (case ignored) whose window holds the booking day."""
    return match_calendar(
        list_price_lines(order_lines, extra),
        venue_calendar,
        codes=[("lego_store_code", "lego_store_code"), ("original_store_code", "original_store_code")],
        day="date_id",
    )


GUEST_SPREAD = 64


def attach_by_member(
    lines: DataFrame, other: DataFrame, member_col: str, line_keys: list[tuple[str, str]], how: str = "left"
) -> DataFrame:
    """Left-join ``other`` to lines whose member id text, read as an integer,
    equals ``other[member_col]`` and whose ``line_keys`` columns match.

    Guest lines (no readable member id, about a third of all lines) can never
    match. A spread key, 0 for members and a hash of the line for guests,
    joins the other keys, so guest lines scatter over many partitions instead
    of the one their NULL key hashes to; the lines are still read once.
    """
    mid = member_id("crm_member_id")
    spread = F.when(
        mid.isNull(), F.pmod(F.xxhash64("original_order_id", "crm_member_id", "date_id"), F.lit(GUEST_SPREAD)) + 1
    ).otherwise(F.lit(0))
    keyed = lines.withColumns({"__mid": mid, "__spread": spread})
    right = other.withColumn("__spread_r", F.lit(0))
    cond = [keyed["__mid"] == right[member_col], keyed["__spread"] == right["__spread_r"]]
    cond += [keyed[a] == right[b] for a, b in line_keys]
    return keyed.join(right, cond, how).drop("__mid", "__spread", "__spread_r")


def order_sales(
    order_lines: DataFrame,
    venue_calendar: Calendar,
    new_members: DataFrame,
    venue: str | None,
    *,
    same_store: bool = False,
    same_day: bool = False,
) -> DataFrame:
    """Sales per venue calendar row and order with the eight segment measures.

    ``venue`` labels the rows; ``None`` takes each calendar row's own venue.

    A buyer is new when attached to the sub-campaign's new-member cohort
    (every cohort row attaches, so repeats multiply). ``same_store`` and
    ``same_day`` narrow that attachment to purchases at the registration
    store and on the join day.
    """
    cohort = new_members.select(
        F.col("sub_event_name").alias("nm_sub_event_name"),
        F.col("member_detail_id").alias("nm_member_detail_id"),
        F.col("join_date").alias("nm_join_date"),
        F.col("eff_reg_store").alias("nm_eff_reg_store"),
    )
    keys = [("cal_sub_event_name", "nm_sub_event_name")]
    if same_store:
        keys.append(("lego_store_code", "nm_eff_reg_store"))
    if same_day:
        keys.append(("date_id", "nm_join_date"))
    lines = attach_by_member(venue_lines(order_lines, venue_calendar), cohort, "nm_member_detail_id", keys)
    is_member = F.col("crm_member_id").isNotNull()
    is_new = F.col("nm_member_detail_id").isNotNull()
    group: list[str | Column] = header(venue) + ORDER_KEYS + [
        F.col("nm_join_date").alias("join_time"),
        F.when(is_member, "1").otherwise("0").alias("is_member"),
        F.when(is_new, "1").otherwise("0").alias("is_new_member"),
    ]
    return segment_measures(lines, group, is_member, is_new)


def offsite_order_sales(order_lines: DataFrame, members: DataFrame, campaigns: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    current = calendar(campaigns, cfg)
    return order_sales(order_lines, current.venue(OFFSITE), campaign_new_members(members, current.venue(INSTORE)), OFFSITE)


def instore_order_sales(
    order_lines: DataFrame, members: DataFrame, campaigns: DataFrame, campaigns_legacy: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """In-store sales read the legacy calendar for matching lines, while the
    new-member cohort still comes from the current calendar."""
    cohort = campaign_new_members(members, calendar(campaigns, cfg).venue(INSTORE))
    return order_sales(order_lines, calendar(campaigns_legacy, cfg).venue(INSTORE), cohort, INSTORE)


def sales_calendar(current: Calendar, legacy: Calendar) -> Calendar:
    """The rows that campaign sales match: off-site ones of the current calendar
    and in-store ones of the legacy calendar."""
    rows = current.venue(OFFSITE).rows.unionByName(legacy.venue(INSTORE).rows)
    return Calendar(rows, current.broadcastable and legacy.broadcastable)


def campaign_sales(
    order_lines: DataFrame,
    members: DataFrame,
    campaigns: DataFrame,
    campaigns_legacy: DataFrame,
    cfg: RunConfig = RunConfig(),
    *,
    same_store: bool = False,
    same_day: bool = False,
) -> DataFrame:
    """Both venues, without audit columns.

    Off-site rows of the current calendar and in-store rows of the legacy
    calendar are stacked into one calendar, so the order lines are scanned,
    matched, joined to the cohort and grouped once for both venues. Each
    row carries its venue, and the venues never share a group.
    """
    current = calendar(campaigns, cfg)
    both = sales_calendar(current, calendar(campaigns_legacy, cfg))
    cohort = campaign_new_members(members, current.venue(INSTORE))
    return order_sales(order_lines, both, cohort, None, same_store=same_store, same_day=same_day)


def transaction_campaign(
    order_lines: DataFrame, members: DataFrame, campaigns: DataFrame, campaigns_legacy: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """The transaction report: both venues plus audit columns."""
    return add_audit_columns(campaign_sales(order_lines, members, campaigns, campaigns_legacy, cfg), cfg)


def sales_reconciliation(order_lines: DataFrame, report: DataFrame, campaigns: DataFrame, campaigns_legacy: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """All list-price sales per month and store, tied to the transaction ``report``:
    what sold in campaigns and outside, and what the report counts again, since
    windows overlap and calendar or cohort rows repeat.

    Lines with the same codes and day reach the same campaigns, so they are added
    up before they meet the calendar."""
    qty, amt = F.col("sales_qty"), F.col("order_rrp_amt")
    net = F.sum(F.when(qty > 0, amt).when(qty < 0, -F.abs(amt)))
    zero = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(38,2)")
    codes = ["lego_store_code", "original_store_code"]
    days = order_lines.where("is_rrp_sales_type = 1").groupBy(*(F.upper(c).alias(c) for c in codes), "date_id").agg(zero(net).alias("net"))
    matched = match_calendar(days, sales_calendar(calendar(campaigns, cfg), calendar(campaigns_legacy, cfg)), codes=[(c, c) for c in codes], day="date_id", how="left")
    days = matched.groupBy(*codes, "date_id").agg(F.first("net").alias("all_sales"), F.max(cal("event_store_type").isNotNull()).alias("in_campaign"))
    lines = days.select("date_id", "original_store_code", "all_sales", F.when(F.col("in_campaign"), F.col("all_sales")).alias("campaign_sales"))
    rows = lines.unionByName(report.select("date_id", "original_store_code", F.col("sales").alias("reported_sales")), allowMissingColumns=True)
    sums = rows.groupBy(F.date_format("date_id", "yyyy-MM").alias("month"), F.upper("original_store_code").alias("store_code")).agg(
        *(zero(F.sum(c)).alias(c) for c in ("all_sales", "campaign_sales", "reported_sales"))
    )
    less = lambda a, b: (F.col(a) - F.col(b)).cast("decimal(38,2)")
    return sums.select(
        "month", "store_code", "all_sales", "campaign_sales", less("all_sales", "campaign_sales").alias("outside_sales"),
        "reported_sales", less("reported_sales", "campaign_sales").alias("counted_again"),
    )


def returns_by_campaign(order_lines: DataFrame, campaigns: DataFrame, campaigns_legacy: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Return lines booked inside each sub-campaign at its venues: off-site on
    the current calendar, in-store on the legacy one, as the sales report pairs them."""
    returns = order_lines.where(F.col("sales_qty") < 0)
    venues = [(OFFSITE, calendar(campaigns, cfg).venue(OFFSITE)), (INSTORE, calendar(campaigns_legacy, cfg).venue(INSTORE))]
    parts = [
        venue_lines(returns, cal_rows).select(F.lit(label).alias("event_store_type"), cal("sub_event_name").alias("sub_event_name"), "sales_qty", "order_rrp_amt")
        for label, cal_rows in venues
    ]
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("event_store_type", "sub_event_name")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.sum(-F.col("sales_qty")).cast("bigint").alias("returned_pieces"),
            F.sum(F.abs("order_rrp_amt")).cast("decimal(38,2)").alias("returned_amount"),
        )
    )


def sales_by_distributor_month(order_lines: DataFrame) -> DataFrame:
    """Net list-price sales, pieces and orders per distributor and month."""
    lines = order_lines.where((F.col("is_rrp_sales_type") == 1) & F.col("date_id").isNotNull())
    qty, amt = F.col("sales_qty"), F.col("order_rrp_amt")
    plus = F.coalesce(F.sum(F.when(qty > 0, amt)), F.lit(0))
    minus = F.coalesce(F.sum(F.when(qty < 0, F.abs(amt))), F.lit(0))
    return lines.groupBy("distributor_name", F.date_format("date_id", "yyyy-MM").alias("month")).agg(
        (plus - minus).cast("decimal(38,2)").alias("sales"),
        F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("pieces"),
        F.count_distinct("original_order_id").alias("orders"),
    )


def offsite_sales_with_offsite_cohort(order_lines: DataFrame, campaigns: DataFrame, offsite_member_ids: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Off-site sales where a buyer is new only if registered off-site (in any
    sub-campaign). ``offsite_member_ids`` holds ``member_detail_id`` values;
    each line attaches at most once."""
    ids = offsite_member_ids.select(F.col("member_detail_id").alias("oc_mid")).where(F.col("oc_mid").isNotNull()).distinct()
    lines = attach_by_member(venue_lines(order_lines, calendar(campaigns, cfg).venue(OFFSITE)), ids, "oc_mid", [])
    is_member = F.col("crm_member_id").isNotNull()
    is_new = F.col("oc_mid").isNotNull()
    group = header(OFFSITE) + ORDER_KEYS + [
        F.when(is_member, "1").otherwise("0").alias("is_member"),
        F.when(is_new, "1").otherwise("0").alias("is_new_member"),
    ]
    return segment_measures(lines, group, is_member, is_new)
