"""Analyses read off the four campaign reports.

Each function takes report DataFrames (audit columns, if present, are
ignored) and aggregates them; all work is grouped and shuffled by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import INSTORE, OFFSITE
from campaignlens.functions.columns import member_id

_SALES = "decimal(38,2)"


def _month(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyy-MM")


def distinct_member_count(registrations: DataFrame) -> DataFrame:
    """Distinct registered members and report rows per sub-campaign and venue."""
    return registrations.groupBy("sub_event_name", "event_store_type").agg(
        F.count_distinct("member_detail_id").alias("members"), F.count(F.lit(1)).alias("row_count")
    )


def conversion_funnel(registrations: DataFrame) -> DataFrame:
    """Registrants, converted registrants and their ratio per sub-campaign and venue."""
    converted = F.when(F.col("is_0_1_shopper") == 1, F.col("member_detail_id"))
    agg = registrations.groupBy("sub_event_name", "event_store_type").agg(
        F.count_distinct("member_detail_id").alias("registrants"),
        F.count_distinct(converted).alias("converted"),
    )
    rate = F.when(F.col("registrants") > 0, F.col("converted").cast("double") / F.col("registrants"))
    return agg.withColumn("conversion_rate", rate)


def member_order_count(transactions: DataFrame) -> DataFrame:
    """Distinct effective member orders, and all orders, per venue and sub-campaign."""
    effective = F.col("if_eff_order_tag").eqNullSafe(True) & F.col("crm_member_id").isNotNull()
    return transactions.groupBy("event_store_type", "sub_event_name").agg(
        F.count_distinct(F.when(effective, F.col("original_order_id"))).alias("mbr_order_cnt"),
        F.count_distinct("original_order_id").alias("orders"),
    )


def campaign_sales_summary(transactions: DataFrame) -> DataFrame:
    """Sub-campaign totals with true distinct counts of member shoppers."""
    shopper = F.col("ttl_member_shopper") == 1
    mid = member_id("crm_member_id")
    return transactions.groupBy("event_store_type", "sub_event_name").agg(
        *[F.sum(c).cast(_SALES).alias(c) for c in ("sales", "mbr_sales", "new_mbr_sales", "existing_mbr_sales")],
        F.sum("pieces").cast("bigint").alias("pieces"),
        F.count_distinct(F.when(shopper, mid)).alias("member_shoppers"),
        F.count_distinct(F.when(shopper & (F.col("is_new_member") == "1"), mid)).alias("new_member_shoppers"),
    )


def new_vs_existing_sales_daily(transactions: DataFrame) -> DataFrame:
    """Daily sales per sub-campaign and venue: new members, existing members, guests."""
    guest = F.col("is_member") == "0"
    agg = transactions.groupBy("event_store_type", "sub_event_name", "date_id").agg(
        F.sum("sales").cast(_SALES).alias("sales"),
        F.sum("new_mbr_sales").cast(_SALES).alias("new_mbr_sales"),
        F.sum("existing_mbr_sales").cast(_SALES).alias("existing_mbr_sales"),
        F.sum(F.when(guest, F.col("sales"))).cast(_SALES).alias("__guest_sales"),
        F.max(guest.cast("int")).alias("__has_guest"),
    )
    non_member = F.when(F.col("__has_guest") == 1, F.col("__guest_sales")).otherwise(F.lit(0).cast(_SALES))
    return agg.withColumn("non_member_sales", non_member).drop("__guest_sales", "__has_guest")


def top_sub_campaigns_by_sales(transactions: DataFrame, top: int = 3) -> DataFrame:
    """The best-selling sub-campaigns of each campaign (a top-k report)."""
    totals = (
        transactions.groupBy("event_name", "sub_event_name")
        .agg(F.sum("sales").cast(_SALES).alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    order = Window.partitionBy("event_name").orderBy(F.col("sales").desc(), F.col("sub_event_name").asc())
    ranked = totals.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= top)
    return ranked.select("event_name", "rank_no", "sub_event_name", "sales")


def top_stores_by_new_members(new_members: DataFrame, top: int = 10) -> DataFrame:
    """Registration stores with the most campaign new members (a top-k report)."""
    per_store = (
        new_members.where(F.col("eff_reg_store").isNotNull())
        .groupBy(F.upper("eff_reg_store").alias("store_code"))
        .agg(F.count_distinct("member_detail_id").alias("new_members"))
    )
    order = [F.col("new_members").desc(), F.col("store_code").asc()]
    best = per_store.orderBy(*order).limit(top)
    # Only the top rows remain, so numbering them in one window is cheap.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "store_code", "new_members")


def campaign_traffic_summary(traffic: DataFrame) -> DataFrame:
    """Traffic per in-store sub-campaign window at its store."""
    agg = (
        traffic.where(F.col("sub_event_name").isNotNull())
        .groupBy("sub_event_name", "event_start_dt", "event_end_dt", "event_original_store_code")
        .agg(
            F.sum("traffic").alias("traffic"),
            F.count_distinct(F.when(F.col("traffic").isNotNull(), F.col("date_id"))).alias("days_with_traffic"),
        )
    )
    return agg.select(
        "sub_event_name",
        "event_start_dt",
        "event_end_dt",
        "event_original_store_code",
        "traffic",
        "days_with_traffic",
        (F.datediff("event_end_dt", "event_start_dt") + 1).cast("bigint").alias("window_days"),
        F.when(F.col("days_with_traffic") > 0, F.col("traffic") / F.col("days_with_traffic")).alias("avg_daily_traffic"),
    )


def unattributed_traffic(traffic: DataFrame) -> DataFrame:
    """Traffic outside every campaign window, per store and month."""
    return (
        traffic.where(F.col("sub_event_name").isNull())
        .groupBy(F.upper("lego_store_code").alias("store_code"), _month("date_id").alias("month"))
        .agg(F.count_distinct("date_id").alias("days"), F.sum("traffic").alias("traffic"))
    )


def traffic_rollup(traffic: DataFrame) -> DataFrame:
    """Attributed traffic by city, distributor and month, with subtotals by
    city and month, by month, and a grand total (one grouping-sets pass)."""
    attributed = traffic.where(F.col("sub_event_name").isNotNull()).withColumn("month", _month("date_id"))
    city, dist, month = "event_store_city", "event_store_distributor_name", "month"
    agg = attributed.groupingSets([[city, dist, month], [city, month], [month], []], city, dist, month).agg(
        F.sum("traffic").alias("traffic"),
        F.count_distinct("lego_store_code", "date_id").alias("store_days"),
        F.grouping_id(city, dist, month).alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, "city_distributor_month")
        .when(F.col("__gid") == 2, "city_month")
        .when(F.col("__gid") == 6, "month")
        .otherwise("total")
    )
    return agg.select(level.alias("level"), city, dist, month, "traffic", "store_days")


def traffic_sales_ratio(traffic: DataFrame, transactions: DataFrame) -> DataFrame:
    """In-store sales per visitor for each sub-campaign day."""
    visits = (
        traffic.where(F.col("sub_event_name").isNotNull())
        .groupBy("sub_event_name", "date_id")
        .agg(F.sum("traffic").alias("traffic"))
    )
    sales = (
        transactions.where(F.col("event_store_type") == INSTORE)
        .groupBy("sub_event_name", "date_id")
        .agg(F.sum("sales").cast(_SALES).alias("instore_sales"))
    )
    both = visits.join(sales, ["sub_event_name", "date_id"], "full_outer")
    ratio = F.when(F.col("traffic") != 0, F.col("instore_sales").cast("double") / F.col("traffic"))
    return both.select("sub_event_name", "date_id", "traffic", "instore_sales", ratio.alias("sales_per_visitor"))


def campaign_scorecard(
    campaigns: DataFrame, traffic: DataFrame, transactions: DataFrame, adds: DataFrame, registrations: DataFrame
) -> DataFrame:
    """One line per sub-campaign across all four reports."""
    keys = ["event_name", "sub_event_name"]
    pairs = campaigns.select(*keys).distinct()
    t = traffic.groupBy(*keys).agg(F.sum("traffic").alias("traffic"))
    s = transactions.groupBy(*keys).agg(
        F.sum("sales").cast(_SALES).alias("sales"), F.sum("new_mbr_sales").cast(_SALES).alias("new_mbr_sales")
    )
    a = adds.groupBy(*keys).agg(
        F.count_distinct("unionid").alias("contact_adds"),
        F.count_distinct(F.when(F.col("event_store_type") == OFFSITE, F.col("unionid"))).alias("offsite_adds"),
    )
    r = registrations.groupBy(*keys).agg(
        F.count_distinct("member_detail_id").alias("registrants"),
        F.count_distinct(F.when(F.col("is_0_1_shopper") == 1, F.col("member_detail_id"))).alias("zero_one_shoppers"),
    )
    out = pairs.join(t, keys, "left").join(s, keys, "left").join(a, keys, "left").join(r, keys, "left")
    counts = ["contact_adds", "offsite_adds", "registrants", "zero_one_shoppers"]
    return out.select(*keys, "traffic", "sales", "new_mbr_sales", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def shopper_rank(orders: DataFrame) -> DataFrame:
    """Numbers each effective buyer's orders within a sub-campaign by paid day
    then order id."""
    rows = orders.where(F.col("crm_member_id").isNotNull()).select(
        "sub_event_name", "crm_member_id", "original_order_id", "order_paid_time"
    ).distinct()
    order = Window.partitionBy("sub_event_name", "crm_member_id").orderBy("order_paid_time", "original_order_id")
    return rows.withColumn("shopper_rank", F.dense_rank().over(order).cast("int"))


def repeat_shoppers(orders: DataFrame) -> DataFrame:
    """Every order of members who paid on a day other than their first paid day."""
    repeaters = (
        orders.where(
            F.col("crm_member_id").isNotNull()
            & F.col("order_paid_time").isNotNull()
            & F.col("initial_order_paid_time").isNotNull()
            & (F.col("order_paid_time") != F.col("initial_order_paid_time"))
        )
        .select("crm_member_id")
        .distinct()
    )
    return orders.join(repeaters, "crm_member_id", "left_semi").select(*orders.columns)


def member_first_purchase_lag(new_members: DataFrame, first_paid: DataFrame) -> DataFrame:
    """Days from joining in a sub-campaign to the first effective purchase in it."""
    cohort = new_members.select("sub_event_name", "member_detail_id", "join_date").distinct()
    fp = first_paid.select(
        F.col("sub_event_name").alias("fp_sub"),
        member_id("crm_member_id").alias("fp_mid"),
        "initial_order_paid_time",
    ).where(F.col("fp_mid").isNotNull())
    joined = cohort.join(
        fp, (cohort["sub_event_name"] == fp["fp_sub"]) & (cohort["member_detail_id"] == fp["fp_mid"]), "left"
    )
    agg = joined.groupBy("sub_event_name", "member_detail_id", "join_date").agg(
        F.min("initial_order_paid_time").alias("first_paid_day")
    )
    return agg.withColumn("lag_days", F.datediff("first_paid_day", "join_date").cast("int"))
