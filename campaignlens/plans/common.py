"""Pieces shared by the report jobs: calendars and calendar header columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.config import RunConfig
from campaignlens.operators.attribution import Calendar, cal


def calendar(df: DataFrame, cfg: RunConfig) -> Calendar:
    return Calendar.of(df, cfg.calendar_broadcast_rows)


def header(venue: str | Column | None = None, *, reg_store: bool = False) -> list[Column]:
    """The eight venue header columns, taken from an attached calendar row.

    ``venue`` labels the rows (a literal); ``None`` keeps the calendar's own
    venue. ``reg_store`` appends ``event_reg_store_code``.
    """
    label = cal("event_store_type") if venue is None else (F.lit(venue) if isinstance(venue, str) else venue)
    cols = [
        label.alias("event_store_type"),
        cal("event_name").alias("event_name"),
        cal("sub_event_name").alias("sub_event_name"),
        cal("wecom_tag").alias("wecom_tag"),
        cal("event_start_dt").alias("event_start_dt"),
        cal("event_end_dt").alias("event_end_dt"),
        cal("lego_store_code").alias("event_lego_store_code"),
        cal("original_store_code").alias("event_original_store_code"),
    ]
    if reg_store:
        cols.append(cal("reg_store_code").alias("event_reg_store_code"))
    return cols
