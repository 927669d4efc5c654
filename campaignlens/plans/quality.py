"""Load checks and data-quality audits of the input tables.

They find the dirty rows that silently change report results (repeated
rows, untidy store codes, conflicting identities, unusable payloads) so a
load can be judged before the reports run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.config import EVENT_CONTACT_ADD, EVENT_REGISTER, ID_MEMBER, ID_UNION, INSTORE, OFFSITE
from campaignlens.functions.columns import json_object, member_id, utc_day
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.sources.sink import read_report, write_report

_WS_EDGE = r"^\s|\s$"


def _trim_ws(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _canonical_text(field: T.StructField) -> F.Column:
    """A text form that is equal exactly when two values are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table.

    The table is unpivoted to (column, value) pairs and counted per value in
    one shuffle, with map-side partial counts, so a frequent value costs no
    more than a rare one.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), _canonical_text(f).alias("v")) for f in df.schema.fields])
    )
    per_value = df.select(pairs.alias("p")).select("p.*").groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.count("v").cast("bigint").alias("distinct_values"),
    ).select(F.lit(name).alias("table_name"), F.lower("column_name").alias("column_name"), "row_count", "null_rows", "distinct_values")


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def latest_contact_tag(contact_tags: DataFrame) -> DataFrame:
    """One current channel per chat contact: the latest row, preferring a
    non-NULL channel, then the greatest channel. An aggregate of a max over an
    ordered struct rather than a window, so it combines partially per task."""
    chosen = F.max(
        F.struct(
            F.col("updated_at").alias("u"),
            F.col("wecom_channel_source").isNotNull().alias("has"),
            F.col("wecom_channel_source").alias("ch"),
            F.col("external_user_id").alias("ext"),
        )
    )
    agg = contact_tags.groupBy("union_id").agg(
        chosen.alias("best"),
        (F.count_distinct("wecom_channel_source") + F.max(F.col("wecom_channel_source").isNull().cast("int"))).alias("tag_rows"),
    )
    return agg.select(
        "union_id",
        F.col("best.ch").alias("wecom_channel_source"),
        F.col("best.ext").alias("external_user_id"),
        F.col("best.u").alias("updated_at"),
        F.col("tag_rows").cast("bigint"),
    )


def identity_conflicts(identities: DataFrame) -> DataFrame:
    """Tracker ids resolving to several member ids or several chat ids."""
    members = F.when(F.col("prop_key") == ID_MEMBER, member_id("prop_value"))
    unions = F.when(F.col("prop_key") == ID_UNION, F.col("prop_value"))
    agg = identities.groupBy("gio_id").agg(
        F.count_distinct(members).alias("member_ids"),
        F.count_distinct(unions).alias("union_ids"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.where((F.col("member_ids") > 1) | (F.col("union_ids") > 1))


def order_lines_dedup(order_lines: DataFrame) -> DataFrame:
    """Order lines loaded more than once (equal in every column)."""
    groups = order_lines.groupBy(*order_lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "original_order_id", "line_no", "sku_code", "sales_qty", "date_id", "copies"
    )


def members_current(members: DataFrame) -> DataFrame:
    """One record per member: earliest known join time, then smallest store
    (NULL last); ``versions`` counts the distinct records of the id."""
    chosen = F.min(
        F.struct(
            F.col("join_time").isNull().alias("no_time"),
            F.col("join_time").alias("t"),
            F.col("eff_reg_store").isNull().alias("no_store"),
            F.col("eff_reg_store").alias("s"),
        )
    )
    agg = members.groupBy("member_detail_id").agg(
        chosen.alias("best"), F.count_distinct(F.struct("join_time", "eff_reg_store")).alias("versions")
    )
    return agg.select(
        "member_detail_id", F.col("best.t").alias("join_time"), F.col("best.s").alias("eff_reg_store"), F.col("versions").cast("bigint")
    )


_CODES = ("lego_store_code", "original_store_code", "reg_store_code")


def calendar_quality_check(campaigns: DataFrame) -> DataFrame:
    """Calendar rows that lose or double facts, one row per issue and sub-campaign venue."""
    cols = campaigns.columns
    copies = campaigns.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    instore_versions = (
        campaigns.where(F.col("event_store_type") == INSTORE)
        .distinct()
        .groupBy("sub_event_name")
        .agg(F.count(F.lit(1)).alias("__versions"))
    )
    # Both helper tables are at most as large as the (small) calendar itself.
    rows = copies.join(instore_versions, "sub_event_name", "left")
    checks = {
        "bad_window": F.col("event_start_dt").isNull()
        | F.col("event_end_dt").isNull()
        | (F.col("event_end_dt") < F.col("event_start_dt")),
        "repeated_row": F.col("__copies") > 1,
        "untrimmed_code": reduce(lambda a, b: a | b, [F.coalesce(F.col(c).rlike(_WS_EDGE), F.lit(False)) for c in _CODES]),
        "lower_case_code": reduce(lambda a, b: a | b, [F.coalesce(F.col(c) != F.upper(c), F.lit(False)) for c in _CODES]),
        "offsite_no_codes": (F.col("event_store_type") == OFFSITE)
        & (F.col("lego_store_code").isNull() | F.col("original_store_code").isNull()),
        "second_instore_row": (F.col("event_store_type") == INSTORE) & (F.col("__versions") > 1),
    }
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    flagged = rows.select("event_name", "sub_event_name", "event_store_type", "__copies", F.explode(issues).alias("issue"))
    return flagged.groupBy("issue", "event_name", "sub_event_name", "event_store_type").agg(
        F.sum("__copies").cast("bigint").alias("row_count")
    )


_DIFF_COLS = ["event_store_type", "sub_event_name", "event_start_dt", "event_end_dt", "lego_store_code", "original_store_code"]


def campaign_calendar_diff(campaigns: DataFrame, campaigns_legacy: DataFrame) -> DataFrame:
    """Calendar tuples present in only one of the current and legacy calendars."""
    cur = campaigns.groupBy(*_DIFF_COLS).agg(F.count(F.lit(1)).alias("row_count"))
    leg = campaigns_legacy.groupBy(*_DIFF_COLS).agg(F.count(F.lit(1)).alias("row_count"))

    def only(a: DataFrame, b: DataFrame, side: str) -> DataFrame:
        cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in _DIFF_COLS])
        return a.join(b, cond, "left_anti").select(F.lit(side).alias("side"), *_DIFF_COLS, "row_count")

    return only(cur, leg, "current_only").unionByName(only(leg, cur, "legacy_only"))


def _calendar_codes(campaigns: DataFrame) -> DataFrame:
    return (
        campaigns.select(F.explode(F.array(*[F.col(c) for c in _CODES])).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def store_code_match_audit(sources: dict[str, DataFrame], campaigns: DataFrame, calendar_is_small: bool) -> DataFrame:
    """Fact store codes that meet a calendar code only after case folding
    ('case') or also trimming ('trim'); ``sources`` maps a source label to a
    one-column DataFrame of raw codes."""
    codes = _calendar_codes(campaigns)
    if calendar_is_small:
        codes = F.broadcast(codes)
    parts = []
    for label, values in sources.items():
        raw = values.toDF("raw_code").where(F.col("raw_code").isNotNull()).groupBy("raw_code").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        inexact = raw.join(codes, raw["raw_code"] == codes["code"], "left_anti")
        by_case = (
            inexact.join(codes, F.upper(inexact["raw_code"]) == F.upper(codes["code"]))
            .groupBy("raw_code", "row_count")
            .agg(F.min("code").alias("calendar_code"))
            .withColumn("fix", F.lit("case"))
        )
        rest = inexact.join(by_case.select("raw_code"), "raw_code", "left_anti")
        by_trim = (
            rest.join(codes, F.upper(_trim_ws(rest["raw_code"])) == F.upper(_trim_ws(codes["code"])))
            .groupBy("raw_code", "row_count")
            .agg(F.min("code").alias("calendar_code"))
            .withColumn("fix", F.lit("trim"))
        )
        parts.append(by_case.unionByName(by_trim).select(F.lit(label).alias("source"), "raw_code", "calendar_code", "fix", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def channel_tag_mismatch(adds: DataFrame, campaigns: Calendar) -> DataFrame:
    """Adds that miss off-site attribution only through the channel's case or spacing."""
    dated = adds.withColumn("event_day", utc_day("event_time"))
    pairs = match_calendar(dated, campaigns.venue(OFFSITE), codes=[("store_codes", "reg_store_code")], day="event_day")
    ch, tag = F.col("latest_wecom_channel_source"), cal("wecom_tag")
    near = ch.isNotNull() & (ch != tag) & (F.upper(_trim_ws(ch)) == F.upper(_trim_ws(tag)))
    return (
        pairs.where(near)
        .groupBy(cal("sub_event_name").alias("sub_event_name"), tag.alias("wecom_tag"), ch.alias("latest_wecom_channel_source"))
        .agg(F.count_distinct(F.struct("unionId", "event_time")).alias("adds"))
    )


def event_payload_keys(app_events: DataFrame) -> DataFrame:
    """Top-level JSON keys per event kind, with how often each holds text.

    Each payload is parsed once into a map of typed values; every distinct
    key of a row then counts once, as text when any of its values is a JSON
    string.
    """
    parsed = app_events.select("event_key", json_object("attributes", "variant").alias("obj"))
    entries = F.map_entries("obj")
    per_key = F.transform(
        F.array_distinct(F.map_keys("obj")),
        lambda k: F.struct(
            k.alias("json_key"),
            F.exists(entries, lambda e: (e["key"] == k) & (F.schema_of_variant(e["value"]) == "STRING")).alias("is_text"),
        ),
    )
    unusable = F.array(F.struct(F.lit(None).cast("string").alias("json_key"), F.lit(False).alias("is_text")))
    keyed = parsed.select("event_key", F.explode(F.when(F.col("obj").isNotNull(), per_key).otherwise(unusable)).alias("k"))
    return keyed.groupBy("event_key", F.col("k.json_key").alias("json_key")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("k.is_text").cast("bigint")).alias("text_values")
    )


CLEAN, REJECTED = "clean", "rejected"


def judged_payload_events(app_events: DataFrame) -> DataFrame:
    """Every event with ``reason``, why its payload is unusable, if it is a
    contact add or registration that has no JSON object, and with ``table``,
    clean or rejected. Payloads are parsed once for both tables."""
    needs_payload = F.col("event_key").isin(EVENT_CONTACT_ADD, EVENT_REGISTER)
    reason = F.when(F.col("attributes").isNull(), "null_payload").when(json_object("attributes").isNull(), "invalid_json")
    judged = app_events.withColumn("reason", F.when(needs_payload, reason))
    return judged.withColumn("table", F.when(F.col("reason").isNull(), CLEAN).otherwise(REJECTED))


def write_checked_events(app_events: DataFrame, location: str) -> None:
    """Write usable events and those set aside for review to two tables below
    ``location``, in one pass. Both are replaced together."""
    write_report(judged_payload_events(app_events), location, partition_by=("table",))


def clean_payload_events(spark: SparkSession, location: str) -> DataFrame:
    """The events that the report jobs may read, as last written."""
    return read_report(spark, location).where(F.col("table") == CLEAN).drop("table", "reason")


def payload_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Contact-add and registration events whose payload is unusable, with the
    reason, as last written."""
    return read_report(spark, location).where(F.col("table") == REJECTED).drop("table")


_ORDER_CHECKS = [
    "null_date_id",
    "null_sales_qty",
    "null_amount",
    "null_eff_tag",
    "member_id_not_integer",
    "lower_case_code",
    "repeated_row",
    "return_positive_amount",
]


def order_line_failures(order_lines: DataFrame) -> DataFrame:
    """Order lines failing a load check, one row per line and failed check.

    Copies beyond the first of a repeated line are numbered within their group
    of identical rows; only the extra copies fail 'repeated_row'.
    """
    cols = order_lines.columns
    grouped = order_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    # One row per copy: copy 0 is the first, the rest are repeats.
    copies = grouped.select("*", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("__copy")).drop("__n")
    not_integer = F.col("crm_member_id").isNotNull() & ~F.trim(F.col("crm_member_id")).rlike(r"^[0-9]+$")
    lower = F.coalesce(F.col("lego_store_code") != F.upper("lego_store_code"), F.lit(False)) | F.coalesce(
        F.col("original_store_code") != F.upper("original_store_code"), F.lit(False)
    )
    checks = {
        "null_date_id": F.col("date_id").isNull(),
        "null_sales_qty": F.col("sales_qty").isNull(),
        "null_amount": F.col("order_rrp_amt").isNull(),
        "null_eff_tag": F.col("if_eff_order_tag").isNull(),
        "member_id_not_integer": not_integer,
        "lower_case_code": lower,
        "repeated_row": F.col("__copy") > 0,
        "return_positive_amount": F.coalesce((F.col("sales_qty") < 0) & (F.col("order_rrp_amt") > 0), F.lit(False)),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
    return copies.select(*cols, F.explode(failed).alias("check_name"))


def order_line_checks(failures: DataFrame) -> DataFrame:
    """Failing rows per check, all eight checks listed."""
    counts = failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("failing_rows"))
    spark = failures.sparkSession
    names = spark.createDataFrame([(n,) for n in _ORDER_CHECKS], "check_name string")
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows")
    )


def late_event_report(app_events: DataFrame) -> DataFrame:
    """How late events arrive, per UTC arrival day."""
    lag = (F.unix_seconds("ingest_time") - F.col("event_time")).alias("lag")
    rows = app_events.where(F.col("event_time").isNotNull()).select(utc_day("ingest_time").alias("ingest_day"), lag)
    return rows.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("lag") > 259200, 1)).alias("late_3d"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    )


def campaign_overlap(campaigns: DataFrame) -> DataFrame:
    """Sub-campaign pairs sharing days at one store and venue.

    Each valid calendar row is expanded to its days and joined to itself on
    (venue, store, day): windows are short and the calendar small, so the
    expansion stays proportional to the calendar, and pairs only form where
    windows really share a day.
    """
    valid = campaigns.where(
        F.col("event_start_dt").isNotNull()
        & F.col("event_end_dt").isNotNull()
        & (F.col("event_start_dt") <= F.col("event_end_dt"))
        & F.col("original_store_code").isNotNull()
    ).select(
        "event_store_type",
        F.upper("original_store_code").alias("store_code"),
        "sub_event_name",
        "event_start_dt",
        "event_end_dt",
    ).distinct()
    days = valid.withColumn("day", F.explode(F.sequence("event_start_dt", "event_end_dt")))
    a, b = days.alias("a"), days.alias("b")
    pairs = a.join(
        b,
        (F.col("a.event_store_type") == F.col("b.event_store_type"))
        & (F.col("a.store_code") == F.col("b.store_code"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.sub_event_name") < F.col("b.sub_event_name")),
    )
    shared = pairs.groupBy(
        F.col("a.event_store_type").alias("event_store_type"),
        F.col("a.store_code").alias("store_code"),
        F.col("a.sub_event_name").alias("sub_event_a"),
        F.col("b.sub_event_name").alias("sub_event_b"),
        F.col("a.event_start_dt"),
        F.col("a.event_end_dt"),
        F.col("b.event_start_dt").alias("b_start"),
        F.col("b.event_end_dt").alias("b_end"),
    ).agg(F.count(F.lit(1)).alias("days"))
    return shared.groupBy("event_store_type", "store_code", "sub_event_a", "sub_event_b").agg(
        F.max("days").cast("bigint").alias("overlap_days")
    )
