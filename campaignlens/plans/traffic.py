"""Daily store traffic attributed to in-store sub-campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import INSTORE, TRAFFIC_AGG_TYPE, TRAFFIC_EXCLUDED_DISTRIBUTOR, TRAFFIC_FIRST_DAY, RunConfig
from campaignlens.functions.columns import add_audit_columns
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.plans.common import calendar

TRAFFIC_KEYS = [
    "event_name",
    "sub_event_name",
    "event_store_type",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "event_lego_store_code",
    "event_original_store_code",
    "event_store_city",
    "event_store_distributor_name",
    "date_id",
    "lego_store_code",
]


def kept_store_days(store_daily: DataFrame) -> DataFrame:
    """Store days the traffic report counts: LEGO aggregates of every
    distributor except LBR (a NULL distributor is dropped too), from 2023 on.
    All three tests are plain column comparisons, so they reach the scan."""
    return store_daily.where(
        (F.col("agg_type") == TRAFFIC_AGG_TYPE)
        & (F.col("distributor") != TRAFFIC_EXCLUDED_DISTRIBUTOR)
        & (F.col("date_id") >= F.lit(TRAFFIC_FIRST_DAY))
    ).select("lego_store_code", "date_id", "traffic_amt")


def attributed_traffic(store_daily: DataFrame, campaigns: Calendar) -> DataFrame:
    """Traffic per in-store campaign row, store and day, without audit columns.

    The fact's store code (an original store code) is matched to the
    calendar's original code. Days in no window are kept once with NULL
    campaign columns, still labelled in-store.
    """
    matched = match_calendar(
        kept_store_days(store_daily),
        campaigns.venue(INSTORE),
        codes=[("lego_store_code", "original_store_code")],
        day="date_id",
        how="left",
    )
    return matched.groupBy(
        cal("event_name").alias("event_name"),
        cal("sub_event_name").alias("sub_event_name"),
        F.lit(INSTORE).alias("event_store_type"),
        cal("wecom_tag").alias("wecom_tag"),
        cal("event_start_dt").alias("event_start_dt"),
        cal("event_end_dt").alias("event_end_dt"),
        cal("lego_store_code").alias("event_lego_store_code"),
        cal("original_store_code").alias("event_original_store_code"),
        cal("city_cn").alias("event_store_city"),
        cal("distributor_name").alias("event_store_distributor_name"),
        "date_id",
        "lego_store_code",
    ).agg(F.sum("traffic_amt").cast("double").alias("traffic"))


def traffic_daily(store_daily: DataFrame, campaigns: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """The traffic report: attributed traffic plus audit columns."""
    return add_audit_columns(attributed_traffic(store_daily, calendar(campaigns, cfg)), cfg)


def campaign_traffic_uplift(store_daily: DataFrame, campaigns: Calendar) -> DataFrame:
    """Visitors of each in-store sub-campaign and store beyond the usual.

    A store's usual traffic is its mean on the same weekday, over days that lie
    in no campaign. Campaign days on a weekday without such days are left out of
    all three sums, and so are days without a known count. Overlapping campaigns
    each count their shared days; repeated calendar rows change nothing."""
    days = kept_store_days(store_daily).groupBy(F.upper("lego_store_code").alias("store_code"), "date_id").agg(F.sum("traffic_amt").cast("double").alias("traffic"))
    matched = match_calendar(days.where("traffic is not null"), campaigns.venue(INSTORE), codes=[("store_code", "original_store_code")], day="date_id", how="left")
    matched = matched.select(cal("sub_event_name").alias("sub_event_name"), "store_code", "date_id", F.weekday("date_id").alias("weekday"), "traffic").distinct()
    usual = matched.where("sub_event_name is null").groupBy("store_code", "weekday").agg(F.avg("traffic").alias("usual"))
    own = matched.where("sub_event_name is not null").join(usual, ["store_code", "weekday"], "left")
    sums = own.groupBy("sub_event_name", "store_code").agg(
        F.count("usual").alias("days"), F.sum(F.when(F.col("usual").isNotNull(), F.col("traffic"))).alias("traffic"), F.sum("usual").alias("expected")
    )
    return sums.withColumn("uplift", F.when(F.col("expected") != 0, F.col("traffic") / F.col("expected") - 1))
