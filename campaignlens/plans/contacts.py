"""Staff-chat contact adds attributed to sub-campaigns and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import ALL_VENUES, EVENT_CONTACT_ADD, INSTORE, OFFSITE, RunConfig
from campaignlens.functions.columns import add_audit_columns, json_fields, utc_day
from campaignlens.operators.attribution import Calendar, match_calendar
from campaignlens.operators.identity import attach_by_tracker, channel_lookup, member_lookup
from campaignlens.operators.joins import left_join_sparse
from campaignlens.plans.common import calendar, header

PAYLOAD_KEYS = ["store_codes", "unionId", "external_userId", "add_way", "code_name"]

ADD_COLUMNS = ["unionid", "crm_member_id", "event_time", "store_codes"]


def events_before_today(app_events: DataFrame, event_key: str, cfg: RunConfig) -> DataFrame:
    """Events of one kind stamped before as_of's UTC midnight.

    The cutoff compares the raw epoch seconds with a constant, so Parquet
    row groups are skipped by their statistics.
    """
    return app_events.where((F.col("event_key") == event_key) & (F.col("event_time") < F.lit(cfg.cutoff_epoch_seconds)))


def decoded_contact_adds(app_events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Contact-add events with their payload fields, before enrichment."""
    fields = json_fields("attributes", PAYLOAD_KEYS)
    return events_before_today(app_events, EVENT_CONTACT_ADD, cfg).select(
        "event_key",
        "gio_id",
        F.timestamp_seconds("event_time").alias("event_time"),
        *[fields[k].alias(k) for k in PAYLOAD_KEYS],
    )


def contact_adds_with_member(app_events: DataFrame, identities: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Add events before today, once for every member id of their tracker id."""
    return attach_by_tracker(decoded_contact_adds(app_events, cfg), [member_lookup(identities)])


def contact_add_events(app_events: DataFrame, identities: DataFrame, contact_tags: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Add events before today with payload fields, every member id of the
    tracker id and every channel row of the contact (repeats multiply)."""
    with_member = contact_adds_with_member(app_events, identities, cfg)
    enriched = left_join_sparse(with_member, channel_lookup(contact_tags, "__union"), "unionId", "__union")
    return enriched.select(
        "event_key",
        "event_time",
        *PAYLOAD_KEYS,
        "crm_member_id",
        "latest_wecom_channel_source",
    )


def _attributed(adds: DataFrame, venue_calendar: Calendar, label: str, channel: str | None) -> DataFrame:
    dated = adds.withColumn("event_day", utc_day("event_time"))
    matched = match_calendar(dated, venue_calendar, codes=[("store_codes", "reg_store_code")], day="event_day", channel=channel)
    return matched.select(
        *header(label), F.col("unionId").alias("unionid"), "crm_member_id", "event_time", "store_codes"
    ).distinct()


def contact_adds_all(adds: DataFrame, campaigns: Calendar) -> DataFrame:
    """Adds matched to in-store rows on store and day alone, any channel."""
    return _attributed(adds, campaigns.venue(INSTORE), ALL_VENUES, None)


def contact_adds_offsite(adds: DataFrame, campaigns: Calendar) -> DataFrame:
    """Adds matched to off-site rows on store, day and the campaign's channel tag."""
    return _attributed(adds, campaigns.venue(OFFSITE), OFFSITE, "latest_wecom_channel_source")


def contact_adds_instore(all_adds: DataFrame, offsite: DataFrame) -> DataFrame:
    """All adds less contacts counted off-site in the same sub-campaign.

    An anti join on (unionid, sub-campaign): a NULL unionid never matches,
    so such adds always stay in-store.
    """
    off_keys = offsite.select("unionid", "sub_event_name").distinct()
    kept = all_adds.join(off_keys, ["unionid", "sub_event_name"], "left_anti")
    # Rows of all_adds are distinct, and relabelling keeps them so.
    return kept.select(F.lit(INSTORE).alias("event_store_type"), *[c for c in all_adds.columns if c != "event_store_type"])


def attributed_contact_adds(
    app_events: DataFrame, identities: DataFrame, contact_tags: DataFrame, campaigns: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Both venues, without audit columns, in one pass over the events.

    In-store rows (any channel, labelled 'all' for now) and off-site rows
    (channel must equal the tag) are stacked into one calendar and matched
    by a single broadcast join. A contact is then dropped from the in-store
    side of a sub-campaign when any off-site pair of the same contact and
    sub-campaign exists: a window over (unionid, sub-campaign) instead of a
    second pass and an anti join.
    """
    cal = calendar(campaigns, cfg)
    adds = contact_add_events(app_events, identities, contact_tags, cfg).withColumn("event_day", utc_day("event_time"))
    stacked = Calendar(
        cal.venue(INSTORE).rows.withColumn("cal_needs_channel", F.lit(False)).unionByName(
            cal.venue(OFFSITE).rows.withColumn("cal_needs_channel", F.lit(True))
        ),
        cal.broadcastable,
    )
    matched = match_calendar(adds, stacked, codes=[("store_codes", "reg_store_code")], day="event_day")
    matched = matched.where(~F.col("cal_needs_channel") | (F.col("latest_wecom_channel_source") == F.col("cal_wecom_tag")))
    label = F.when(F.col("cal_needs_channel"), F.lit(OFFSITE)).otherwise(F.lit(ALL_VENUES))
    pairs = matched.select(
        *header(label), F.col("unionId").alias("unionid"), "crm_member_id", "event_time", "store_codes"
    ).distinct()
    is_off = (F.col("event_store_type") == OFFSITE).cast("int")
    # Adds without a chat id never have an off-site pair; a hash spreads them
    # over many window partitions instead of the one a NULL key would fill.
    spread = F.when(F.col("unionid").isNull(), F.xxhash64("event_time", "store_codes", "crm_member_id")).otherwise(F.lit(0))
    scope = Window.partitionBy("unionid", "sub_event_name", "__spread")
    flagged = pairs.withColumn("__spread", spread).withColumn("__off_here", F.max(is_off).over(scope))
    kept = flagged.where((F.col("event_store_type") == OFFSITE) | (F.col("__off_here") == 0)).drop("__spread")
    relabel = F.when(F.col("event_store_type") == ALL_VENUES, F.lit(INSTORE)).otherwise(F.col("event_store_type"))
    return kept.withColumn("event_store_type", relabel).drop("__off_here")


def contact_adds(
    app_events: DataFrame, identities: DataFrame, contact_tags: DataFrame, campaigns: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """The contact-adds report: both venues plus audit columns."""
    return add_audit_columns(attributed_contact_adds(app_events, identities, contact_tags, campaigns, cfg), cfg)


def contact_add_channel_mix(adds: DataFrame, campaigns: Calendar) -> DataFrame:
    """Adds and contacts per sub-campaign, add method and QR code name, over
    adds paired with in-store rows on store and day."""
    dated = adds.withColumn("event_day", utc_day("event_time"))
    matched = match_calendar(dated, campaigns.venue(INSTORE), codes=[("store_codes", "reg_store_code")], day="event_day")
    add_key = F.struct("unionId", "crm_member_id", "event_time", "store_codes")
    return matched.groupBy(F.col("cal_sub_event_name").alias("sub_event_name"), "add_way", "code_name").agg(
        F.count_distinct(add_key).alias("adds"), F.count_distinct("unionId").alias("contacts")
    )


def decoded_contact_adds_all_time(app_events: DataFrame) -> DataFrame:
    """Every contact-add event with its payload fields, with no day cutoff."""
    fields = json_fields("attributes", PAYLOAD_KEYS)
    return app_events.where(F.col("event_key") == EVENT_CONTACT_ADD).select(*[fields[k].alias(k) for k in PAYLOAD_KEYS])
