"""Member cohorts: who joined at a sub-campaign's registration store inside
its window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import utc_day
from campaignlens.operators.attribution import Calendar, cal, match_calendar


def _members_in_windows(members: DataFrame, instore: Calendar) -> DataFrame:
    joined_on = members.withColumn("join_date", utc_day("join_time"))
    return match_calendar(joined_on, instore, codes=[("eff_reg_store", "reg_store_code")], day="join_date")


def campaign_new_members(members: DataFrame, instore: Calendar) -> DataFrame:
    """The transaction report's new-member cohort.

    Members paired with in-store calendar rows (non-NULL original store code)
    whose registration store matches theirs and whose window holds their UTC
    join day; distinct on all ten output columns.
    """
    return (
        _members_in_windows(members, instore)
        .where(cal("original_store_code").isNotNull())
        .select(
            cal("event_name").alias("event_name"),
            cal("sub_event_name").alias("sub_event_name"),
            cal("wecom_tag").alias("wecom_tag"),
            cal("event_start_dt").alias("event_start_dt"),
            cal("event_end_dt").alias("event_end_dt"),
            cal("lego_store_code").alias("event_lego_store_code"),
            cal("original_store_code").alias("event_original_store_code"),
            "member_detail_id",
            "join_date",
            "eff_reg_store",
        )
        .distinct()
    )


def campaign_registrants(members: DataFrame, instore: Calendar) -> DataFrame:
    """Everyone who joined at an in-store row's registration store inside its
    window, with the registration store code; distinct on eleven columns."""
    return (
        _members_in_windows(members, instore)
        .select(
            cal("event_name").alias("event_name"),
            cal("sub_event_name").alias("sub_event_name"),
            cal("wecom_tag").alias("wecom_tag"),
            cal("event_start_dt").alias("event_start_dt"),
            cal("event_end_dt").alias("event_end_dt"),
            cal("lego_store_code").alias("event_lego_store_code"),
            cal("original_store_code").alias("event_original_store_code"),
            cal("reg_store_code").alias("event_reg_store_code"),
            "member_detail_id",
            F.col("join_date").alias("join_time"),
            "eff_reg_store",
        )
        .distinct()
    )
