"""Approximate dashboard measures: sketches that merge per task, so they cost
one small aggregation buffer per group instead of a shuffle of every id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import utc_day_of_epoch
from campaignlens.sources.workspace import materialize

# HyperLogLog++ relative standard deviation: 1% uses 2^14 registers per
# group and keeps estimates well inside a few percent.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly: a dense sketch
# can merge two ids of a small group into one register, and small counts are
# promised exact. At 1% error, a true count under 100 never estimates this high.
EXACT_RECOUNT_BELOW = 120
# Rank accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def sketched_distinct(df: DataFrame, keys: list[str], value: str, name: str, extra=()) -> DataFrame:
    """Distinct non-NULL ``value`` per group: a HyperLogLog++ estimate, with
    groups estimated below ``EXACT_RECOUNT_BELOW`` recounted exactly.

    The recount reads only the rows of those small groups (a semi join on
    their keys), so it shuffles at most a few hundred ids per small group;
    large groups never leave the sketch.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias("__est"), *extra)
    small = est.where(F.col("__est") < EXACT_RECOUNT_BELOW).select(*keys)
    exact = df.join(small, keys, "left_semi").groupBy(*keys).agg(F.count_distinct(value).alias("__exact"))
    out = est.join(exact, keys, "left")
    return out.withColumn(name, F.coalesce("__exact", "__est").cast("bigint")).drop("__est", "__exact")


def approx_campaign_reach(contact_adds: DataFrame) -> DataFrame:
    """Approximate distinct contacts per sub-campaign and venue. The report
    is materialized once, since the sketch and the recount both read it."""
    adds = materialize(contact_adds.select("sub_event_name", "event_store_type", "unionid"))
    return sketched_distinct(adds, ["sub_event_name", "event_store_type"], "unionid", "reach")


def approx_daily_active_trackers(app_events: DataFrame) -> DataFrame:
    """Events and approximate distinct tracker ids per UTC day."""
    days = app_events.where(F.col("event_time").isNotNull()).select(
        utc_day_of_epoch("event_time").alias("event_day"), "gio_id"
    )
    out = sketched_distinct(days, ["event_day"], "gio_id", "trackers", extra=[F.count(F.lit(1)).alias("events")])
    return out.select("event_day", "events", "trackers")


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order sales per sub-campaign."""
    rows = orders.where(F.col("sales").isNotNull() & F.col("original_order_id").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("sub_event_name").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "sub_event_name",
        "orders",
        F.col("q")[0].cast("decimal(38,2)").alias("p50"),
        F.col("q")[1].cast("decimal(38,2)").alias("p90"),
    )
