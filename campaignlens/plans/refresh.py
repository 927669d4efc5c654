"""Writing the reports: full refreshes, a drop-and-recreate variant and
incremental merges by day or by sub-campaign.

Every write goes through the versioned sink, so a reader sees a complete
old or new table and a rerun with the same inputs leaves the same table.
Merges compute and write only the days or sub-campaigns that they touch; the
next version shares all other files with the last one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.config import INSTORE, OFFSITE, RunConfig
from campaignlens.operators.attribution import Calendar
from campaignlens.operators.cohorts import campaign_new_members
from campaignlens.operators.joins import left_join_sparse
from campaignlens.plans import contacts, registrations as reg, traffic, transactions as tx
from campaignlens.plans.common import calendar
from campaignlens.sources.sink import current_version, live_folders, merge_parts, publish_folders, publish_table, read_parts, replace_table, write_report
from campaignlens.sources.tables import Inputs
from campaignlens.sources.workspace import materialize

REPORTS = ("traffic_daily", "transaction_campaign", "contact_adds", "registrations")


def report(name: str, inputs: Inputs, cfg: RunConfig) -> DataFrame:
    i = inputs
    if name == "traffic_daily":
        return traffic.traffic_daily(i.store_daily, i.campaigns, cfg)
    if name == "transaction_campaign":
        return tx.transaction_campaign(i.order_lines, i.members, i.campaigns, i.campaigns_legacy, cfg)
    if name == "contact_adds":
        return contacts.contact_adds(i.app_events, i.identities, i.contact_tags, i.campaigns, cfg)
    if name == "registrations":
        return reg.registrations(i.app_events, i.identities, i.contact_tags, i.members, i.order_lines, i.campaigns, cfg)
    raise KeyError(name)


def refresh_report(name: str, inputs: Inputs, location: str, cfg: RunConfig) -> str:
    """Replace the whole report at ``location``; returns the new version's folder."""
    return write_report(report(name, inputs, cfg), location)


def refresh_reports(
    inputs: Inputs, location: str, cfg: RunConfig = RunConfig(), names=REPORTS, table_prefix: str | None = None
) -> DataFrame:
    """Replace every report under ``location/<name>`` with one shared as_of;
    returns each report's name and the rows its live table holds. With
    ``table_prefix``, each report is also published as the catalog table
    ``<table_prefix><name>``."""
    spark = inputs.spark
    counts = []
    for name in names:
        path = refresh_report(name, inputs, f"{location}/{name}", cfg)
        if table_prefix is not None:
            publish_table(spark, f"{table_prefix}{name}", f"{location}/{name}")
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "target string, row_count bigint")


def recreate_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Drop the catalog table and create it from the result, schema included.
    The result is complete before the old table goes, and a failure while
    creating brings that one back."""
    return replace_table(df.sparkSession, table, write_report(df, location))


def row_changes(before: DataFrame, after: DataFrame, by: list[str], ignore: list[str] = ()) -> DataFrame:
    """How two versions of a table differ in each group: rows_before,
    rows_after, added and removed.

    Rows are compared on all columns but ``ignore``, NULLs as equal, and count as
    often as they come: a row that was there twice and is there once now is
    removed once. So rows_after = rows_before + added - removed."""
    columns = [c for c in after.columns if c not in ignore]
    marked = before.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(after.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("a")))
    rows = marked.groupBy(*columns).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    over = lambda x, y: F.sum(F.greatest(F.col(x) - F.col(y), F.lit(0)))
    return rows.groupBy(*by).agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"), over("a", "b").alias("added"), over("b", "a").alias("removed"))


def refresh_changes(inputs: Inputs, location: str, earlier: RunConfig, later: RunConfig) -> DataFrame:
    """Refresh all reports as of two moments, into the same tables, and count
    per report and sub-campaign which rows the later refresh changed. Each
    refresh is a version of its table, so readers see the old or the new one."""
    read, changes = inputs.spark.read.parquet, []
    for name in REPORTS:
        versions = [read(refresh_report(name, inputs, f"{location}/{name}", cfg)) for cfg in (earlier, later)]
        changed = row_changes(*versions, by=["event_store_type", "sub_event_name"], ignore=["dl_batch_date", "dl_load_time"])
        changes.append(changed.select(F.lit(name).alias("target"), "*"))
    return reduce(DataFrame.unionByName, changes)


def report_checks(reports: dict[str, DataFrame]) -> DataFrame:
    """The rules that the four reports must keep, with what was checked and what
    failed: every report has rows, member sales are those of new and existing
    members, and no contact or registered member counts at both venues."""

    def one_venue(name: str, *keys: str) -> DataFrame:
        people = reports[name].where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(F.count_distinct("event_store_type").alias("venues"))
        return people.select((F.col("venues") > 1).alias("failed"))

    split = F.col("mbr_sales") != F.col("new_mbr_sales") + F.col("existing_mbr_sales")
    facts = {
        ("transaction_campaign", "member_split"): reports["transaction_campaign"].select(split.alias("failed")),  # NULL where a part is
        ("contact_adds", "one_venue"): one_venue("contact_adds", "sub_event_name", "unionid"),
        ("registrations", "one_venue"): one_venue("registrations", "member_detail_id"),
    }
    sums = [F.count("failed").alias("checked"), F.count(F.when(F.col("failed"), 1)).alias("failed")]
    lines = [df.agg(*sums).select(F.lit(target).alias("target"), F.lit(check).alias("check_name"), "*") for (target, check), df in facts.items()]
    for name, df in reports.items():
        rows = df.agg(F.count(F.lit(1)).alias("checked"))
        lines.append(rows.select(F.lit(name).alias("target"), F.lit("has_rows").alias("check_name"), "checked", (F.col("checked") == 0).cast("bigint").alias("failed")))
    return reduce(DataFrame.unionByName, lines)


def publish_checked_reports(inputs: Inputs, location: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Write all reports aside, check them as written, and publish them together
    if every check passes; returns the checks and whether it did.

    One list of folders says which reports are live, and a single commit
    replaces it. So a failed check, or a run that stops, leaves all reports as
    they were, and :func:`published_reports` never mixes two runs."""
    spark, run = inputs.spark, f"{location}/runs/{uuid.uuid4().hex}"
    folders = {name: refresh_report(name, inputs, f"{run}/{name}", cfg) for name in REPORTS}
    checks = materialize(report_checks({name: spark.read.parquet(path) for name, path in folders.items()}))
    passed = checks.where("failed > 0").isEmpty()
    if passed:
        publish_folders(spark, folders, f"{location}/published")
    return checks.withColumn("published", F.lit(passed))


def published_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The reports that :func:`publish_checked_reports` published last, all of one run."""
    return {name: spark.read.parquet(path) for name, path in live_folders(spark, f"{location}/published").items()}


def distributor_extracts(inputs: Inputs, location: str, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Write every distributor's copy of the reports, with the sub-campaigns at
    its stores; returns the rows and sub-campaigns in each.

    A sub-campaign with several distributors is in the extracts of each. Rows of
    no distributor, such as traffic outside campaigns, have an extract with a NULL
    name. Every run replaces all extracts at once; :func:`read_extract` reads one
    from folders that hold nothing of the others."""
    owners = inputs.campaigns.where("distributor_name is not null").select(F.col("sub_event_name").alias("owned"), F.col("distributor_name").alias("owner")).distinct()
    folders, counts = {}, []
    for name in REPORTS:
        dealt = left_join_sparse(report(name, inputs, cfg), owners, "sub_event_name", "owned").drop("owned")
        # a name can be empty or NULL, a folder's name can't
        dealt = dealt.withColumn("extract", _extract("owner")).drop("owner")
        folders[name] = write_report(dealt.hint("rebalance", "extract"), f"{location}/{name}", partition_by=("extract",))
        written = inputs.spark.read.schema(dealt.schema).parquet(folders[name])
        sums = written.groupBy("extract").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("sub_event_name").alias("sub_campaigns"))
        owner = F.when(F.col("extract") != NOBODY, F.substring("extract", 4, 1_000_000))
        counts.append(sums.select(owner.alias("distributor_name"), F.lit(name).alias("target"), "row_count", "sub_campaigns"))
    publish_folders(inputs.spark, folders, f"{location}/published")
    return reduce(DataFrame.unionByName, counts)


NOBODY = "nobody"


def _extract(owner: str | Column) -> Column:
    return F.coalesce(F.concat(F.lit("of "), owner), F.lit(NOBODY))


def read_extract(spark: SparkSession, location: str, target: str, distributor: str | None) -> DataFrame:
    """One distributor's extract of a report; with None, the rows of no distributor."""
    rows = spark.read.option("basePath", path := live_folders(spark, f"{location}/published")[target]).parquet(path)
    return rows.where(F.col("extract") == _extract(F.lit(distributor).cast("string"))).drop("extract")


# incremental merges ---------------------------------------------------------------


def _active(cal: Calendar, first: date, last: date) -> DataFrame:
    c = cal.rows
    return c.where((F.col("cal_event_start_dt") <= F.lit(last)) & (F.col("cal_event_end_dt") >= F.lit(first)))


def _restrict(cal: Calendar, subs: DataFrame) -> Calendar:
    return Calendar(cal.rows.join(subs.select(F.col("sub_event_name").alias("cal_sub_event_name")), "cal_sub_event_name", "left_semi"), cal.broadcastable)


def traffic_merge(inputs: Inputs, location: str, first: date, last: date, cfg: RunConfig = RunConfig()) -> None:
    """Recompute the attributed traffic of the days first..last and merge it
    in by day; the day filter reaches the store_daily scan."""
    days = inputs.store_daily.where(F.col("date_id").between(F.lit(first), F.lit(last)))
    fresh = traffic.attributed_traffic(days, calendar(inputs.campaigns, cfg))
    touched = inputs.spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_id"))
    merge_parts(fresh, location, ["date_id"], touched)


def transactions_merge(inputs: Inputs, location: str, first: date, last: date, cfg: RunConfig = RunConfig()) -> None:
    """Recompute the venue and sub-campaign pairs active on first..last and
    merge them in: off-site pairs from the current calendar, in-store pairs
    from the legacy calendar."""
    current, legacy = calendar(inputs.campaigns, cfg), calendar(inputs.campaigns_legacy, cfg)
    off = _active(current.venue(OFFSITE), first, last).select(F.lit(OFFSITE).alias("event_store_type"), F.col("cal_sub_event_name").alias("sub_event_name"))
    ins = _active(legacy.venue(INSTORE), first, last).select(F.lit(INSTORE).alias("event_store_type"), F.col("cal_sub_event_name").alias("sub_event_name"))
    touched = off.unionByName(ins).distinct()
    subs = touched.select("sub_event_name").distinct()
    cohort = campaign_new_members(inputs.members, _restrict(current, subs).venue(INSTORE))
    fresh = tx.order_sales(inputs.order_lines, _restrict(current, subs).venue(OFFSITE), cohort, OFFSITE).unionByName(
        tx.order_sales(inputs.order_lines, _restrict(legacy, subs).venue(INSTORE), cohort, INSTORE)
    )
    merge_parts(fresh, location, ["event_store_type", "sub_event_name"], touched)


def _as_of_after(day: date) -> RunConfig:
    return RunConfig(datetime.combine(day + timedelta(days=1), time(0), tzinfo=timezone.utc))


def contact_adds_merge(inputs: Inputs, location: str, first: date, last: date) -> None:
    """Recompute the sub-campaigns active on first..last, as of the midnight
    after ``last``, and merge them in by sub-campaign."""
    cfg = _as_of_after(last)
    cal = calendar(inputs.campaigns, cfg)
    subs = _active(cal, first, last).select(F.col("cal_sub_event_name").alias("sub_event_name")).distinct()
    adds = contacts.contact_add_events(inputs.app_events, inputs.identities, inputs.contact_tags, cfg)
    scoped = _restrict(cal, subs)
    offsite = contacts.contact_adds_offsite(adds, scoped)
    fresh = contacts.contact_adds_instore(contacts.contact_adds_all(adds, scoped), offsite).unionByName(offsite)
    merge_parts(fresh, location, ["sub_event_name"], subs)


def registrations_merge(inputs: Inputs, location: str, first: date, last: date) -> None:
    """Recompute the registrations of the sub-campaigns active on first..last,
    as of the midnight after ``last``, and merge them in by sub-campaign.
    A member who has registered off-site by then leaves the in-store rows of all
    sub-campaigns, those not rerun included, so nobody is under both venues."""
    cfg = _as_of_after(last)
    i = inputs
    plan = reg.RegistrationPlan(i.app_events, i.identities, i.contact_tags, i.members, i.order_lines, i.campaigns, cfg)
    subs = _active(plan.calendar, first, last).select(F.col("cal_sub_event_name").alias("sub_event_name")).distinct()
    fresh = plan.conversion(_restrict(plan.calendar, subs))
    if current_version(inputs.spark, location) is None:
        merge_parts(fresh, location, ["sub_event_name"], subs)
        return
    others = read_parts(inputs.spark, location).join(subs, "sub_event_name", "left_anti").select(*fresh.columns)
    offsite = plan.offsite.select(F.lit(INSTORE).alias("event_store_type"), "member_detail_id").distinct()
    members = ["event_store_type", "member_detail_id"]
    moved = materialize(others.join(offsite, members, "left_semi").select("sub_event_name").distinct())
    corrected = others.join(moved, "sub_event_name", "left_semi").join(offsite, members, "left_anti")
    merge_parts(fresh.unionByName(corrected), location, ["sub_event_name"], subs.unionByName(moved))


def run_in_chunks(step: Callable[[date, date], None], first: date, last: date, days_per_run: int) -> None:
    """Run a merge ``step(first, last)`` over consecutive day ranges; with
    ``days_per_run`` = 1 this is the daily schedule."""
    while first <= last:
        step(first, min(last, first + timedelta(days=days_per_run - 1)))
        first += timedelta(days=days_per_run)
