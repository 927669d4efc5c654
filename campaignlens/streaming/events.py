"""Event jobs kept current from the event table read as a stream.

Every stream is processed in micro-batches with ``foreachBatch``: each batch
is enriched and attributed with ordinary batch joins against the static
tables, and its partial result is written to a fresh folder
``<output>/batch_id=<n>/attempt=<id>``. The checkpoint records progress, and
a batch replayed after a failure writes another attempt; readers take one
committed attempt per batch, so a restarted run neither loses nor repeats
events, and nothing is overwritten or deleted. The current
result is a read over all batches that combines the partial results;
combining is order-independent, so events arriving late, in any order, give
the same final table.

Every ``FAN_IN`` batches are combined into one folder,
``batch_id=<first>-<last>``, every ``FAN_IN`` of those into a larger one, and so
on. Readers take the largest that are complete, so a stream of a million batches
is read from a few dozen folders, and each row is rewritten only a few times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import ALL_VENUES, OFFSITE, RunConfig
from campaignlens.functions.columns import utc_day_of_epoch
from campaignlens.plans import contacts, registrations
from campaignlens.plans.common import calendar
from campaignlens.sources.sink import read_report, write_report
from campaignlens.sources.tables import Inputs, is_directory, stream_table


# Files read per micro-batch, so catching up on a large backlog runs as many
# bounded batches rather than one batch over everything.
MAX_FILES_PER_BATCH = 1000

# Neighbouring batch results that are combined into one.
FAN_IN = 16

# Batches keep every event; what counts as today is decided when a result is read.
KEEP_ALL = RunConfig(datetime(9999, 1, 1, tzinfo=timezone.utc))


def _before_today(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df.where(F.unix_timestamp("event_time") < cfg.cutoff_epoch_seconds)


def events_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "app_events", max_files_per_trigger=MAX_FILES_PER_BATCH)


def run_batches(
    events: DataFrame,
    batch: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    *,
    combine: Callable[[DataFrame], DataFrame] = lambda parts: parts,
    fan_in: int = FAN_IN,
    until_caught_up: bool = True,
):
    """Run a stream through ``batch`` into ``output``; with ``until_caught_up``
    it processes what is available now and stops, else it keeps running.

    ``combine`` turns the rows of several results into those of one, with the
    same columns; without it, all rows are kept as they are."""

    def write(result: DataFrame, batches: str) -> None:
        result.write.mode("errorifexists").parquet(f"{output}/batch_id={batches}/attempt={uuid.uuid4().hex}")

    def handle(df: DataFrame, batch_id: int) -> None:
        result = batch(df)
        write(result, str(batch_id))
        width = fan_in
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            parts = committed_attempts(df.sparkSession, output, first, batch_id)
            write(combine(df.sparkSession.read.schema(result.schema).parquet(*parts)), f"{first}-{batch_id}")
            width *= fan_in

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def committed_attempts(spark: SparkSession, output: str, first: int = 0, last: int | None = None) -> list[str]:
    """Folders that together hold every batch from ``first`` to ``last`` once:
    combined results where there are any, and of each the first committed
    attempt by name."""
    if not is_directory(spark, output):
        return []
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(output)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ranges = []
    for folder in fs.listStatus(base):
        kind, _, batches = folder.getPath().getName().partition("=")
        if folder.isDirectory() and kind == "batch_id":
            start, _, end = batches.partition("-")
            ranges.append((int(start), -int(end or start), folder.getPath()))
    chosen, following = [], first
    for start, end, path in sorted(ranges, key=lambda r: r[:2]):  # the widest first
        if start < following or (last is not None and -end > last):
            continue
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(path)
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if done:
            chosen.append(done[0])
            following = 1 - end
    return chosen


def _read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All batch results written so far (an empty table before the first)."""
    paths = committed_attempts(spark, output)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _updated_table(result: DataFrame, location: str) -> DataFrame:
    """Replace the stream's table by its current result and read that."""
    write_report(result, location)
    return read_report(result.sparkSession, location)


# contact adds -----------------------------------------------------------------

_PAIR_SCHEMA = (
    "event_store_type string, event_name string, sub_event_name string, wecom_tag string, event_start_dt date, "
    "event_end_dt date, event_lego_store_code string, event_original_store_code string, unionid string, "
    "crm_member_id string, event_time timestamp, store_codes string"
)


def contact_add_pairs(events: DataFrame, inputs: Inputs) -> DataFrame:
    """A batch of events turned into its attributed pairs: any-channel
    in-store pairs labelled 'all' and channel-matched off-site pairs."""
    adds = contacts.contact_add_events(events, inputs.identities, inputs.contact_tags, KEEP_ALL)
    cal = calendar(inputs.campaigns, KEEP_ALL)
    return contacts.contact_adds_all(adds, cal).unionByName(contacts.contact_adds_offsite(adds, cal))


def contact_adds_from_pairs(pairs: DataFrame) -> DataFrame:
    """The contact-adds result from all pairs seen so far."""
    all_adds = pairs.where(F.col("event_store_type") == ALL_VENUES).distinct()
    offsite = pairs.where(F.col("event_store_type") == OFFSITE).distinct()
    return contacts.contact_adds_instore(all_adds, offsite).unionByName(offsite)


def contact_adds_stream(spark: SparkSession, root: str, output: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Attributed contact adds as they arrive. Every run brings the table below
    ``output`` up to date, which other jobs read with ``read_report``."""
    inputs = Inputs(spark, root)
    run_batches(
        events_stream(spark, root), lambda b: contact_add_pairs(b, inputs), f"{output}/pairs", f"{output}/_checkpoint", combine=DataFrame.distinct
    )
    pairs = _before_today(_read_batches(spark, f"{output}/pairs", _PAIR_SCHEMA), cfg)
    return _updated_table(contact_adds_from_pairs(pairs), f"{output}/table")


# registration events ------------------------------------------------------------

_REG_SCHEMA = (
    "event_key string, event_time timestamp, union_id string, gio_id string, latest_wecom_channel_source string, "
    "eff_reg_store string, join_time timestamp, member_detail_id bigint"
)


def registration_events_stream(spark: SparkSession, root: str, output: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Registration events resolved as they arrive, appended batch by batch."""
    i = Inputs(spark, root)

    def resolve(batch: DataFrame) -> DataFrame:
        return registrations.registration_events(batch, i.identities, i.contact_tags, i.members, KEEP_ALL)

    run_batches(events_stream(spark, root), resolve, f"{output}/events", f"{output}/_checkpoint")
    return _before_today(_read_batches(spark, f"{output}/events", _REG_SCHEMA), cfg)


# running counts -----------------------------------------------------------------


def event_counts_stream(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Daily counts per event type; batches keep per-tracker partial counts so
    distinct trackers stay exact when batches are combined."""

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_day_of_epoch("event_time").alias("event_day"), "event_key", "gio_id").agg(
            F.count(F.lit(1)).alias("n")
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("event_day", "event_key", "gio_id").agg(F.sum("n").alias("n"))

    run_batches(events_stream(spark, root), partial, f"{output}/partials", f"{output}/_checkpoint", combine=combine)
    parts = _read_batches(spark, f"{output}/partials", "event_day date, event_key string, gio_id string, n bigint")
    return parts.groupBy("event_day", "event_key").agg(
        F.sum("n").cast("bigint").alias("events"), F.count_distinct("gio_id").alias("trackers")
    )


_DEDUP_KEYS = ["event_key", "event_time", "gio_id", "attributes"]


def app_events_dedup_stream(spark: SparkSession, root: str, output: str) -> DataFrame:
    """One row per distinct event with its first arrival time and copy count,
    written to a table below ``output`` that every run brings up to date."""

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_DEDUP_KEYS).agg(F.min("ingest_time").alias("first_ingest_time"), F.count(F.lit(1)).alias("copies"))

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*_DEDUP_KEYS).agg(F.min("first_ingest_time").alias("first_ingest_time"), F.sum("copies").alias("copies"))

    run_batches(events_stream(spark, root), partial, f"{output}/partials", f"{output}/_checkpoint", combine=combine)
    parts = _read_batches(
        spark,
        f"{output}/partials",
        "event_key string, event_time bigint, gio_id string, attributes string, first_ingest_time timestamp, copies bigint",
    )
    return _updated_table(combine(parts), f"{output}/table")
