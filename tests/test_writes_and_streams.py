"""The versioned sink, the streaming jobs and the incremental merges."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.catalog import Catalog

from campaignlens import jobs
from campaignlens.config import RunConfig
from campaignlens.plans import refresh
from campaignlens.sources.sink import merge_parts, read_parts, read_report, write_report
from campaignlens.sources.tables import Inputs
from campaignlens.streaming import events as streams


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_failed_refresh_leaves_previous_table(spark, tmp_path):
    loc = str(tmp_path / "report")
    write_report(spark.range(3), loc)
    with pytest.raises(Exception):
        write_report(spark.range(5).select(F.raise_error(F.lit("stop")).alias("id")), loc)
    assert sorted(r.id for r in read_report(spark, loc).collect()) == [0, 1, 2]
    write_report(spark.range(2), loc)
    assert read_report(spark, loc).count() == 2


def test_contact_adds_stream_equals_batch_and_resumes(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "cp"))
    out = str(tmp_path / "stream")
    first = streams.contact_adds_stream(spark, root, out)
    expected = bag(jobs.contact_adds(spark, root).drop("dl_batch_date", "dl_load_time"))
    assert bag(first) == expected
    again = streams.contact_adds_stream(spark, root, out)
    assert bag(again) == expected


def test_registration_events_stream_keeps_multiplicities(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    out = str(tmp_path / "stream")
    assert bag(streams.registration_events_stream(spark, root, out)) == bag(jobs.registration_events(spark, root))
    assert bag(streams.registration_events_stream(spark, root, out)) == bag(jobs.registration_events(spark, root))


def test_event_counts_and_dedup_streams(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    ev = Inputs(spark, root).app_events
    day = F.date_from_unix_date(F.floor(F.col("event_time") / 86400).cast("int"))
    expected = bag(ev.groupBy(day.alias("event_day"), "event_key").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("gio_id").alias("trackers")))
    assert bag(streams.event_counts_stream(spark, root, str(tmp_path / "counts"))) == expected
    keys = ["event_key", "event_time", "gio_id", "attributes"]
    dedup = streams.app_events_dedup_stream(spark, root, str(tmp_path / "dedup"))
    assert bag(dedup) == bag(ev.groupBy(*keys).agg(F.min("ingest_time").alias("first_ingest_time"), F.count(F.lit(1)).alias("copies")))


def test_stream_combines_its_batches(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(11):
        spark.range(n, n + 2, numPartitions=1).write.mode("append").parquet(source)
    events = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    count = lambda df: df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    combine = lambda parts: parts.groupBy("id").agg(F.sum("n").alias("n"))
    streams.run_batches(events, count, out, str(tmp_path / "cp"), combine=combine, fan_in=3)
    held = lambda: [p.split("batch_id=")[1].split("/")[0] for p in streams.committed_attempts(spark, out)]
    expected = Counter((n, 1 if n in (0, 11) else 2) for n in range(12))
    assert held() == ["0-8", "9", "10"]
    assert bag(combine(spark.read.schema("id long, n long").parquet(*streams.committed_attempts(spark, out)))) == expected
    for done in (tmp_path / "out" / "batch_id=0-8").rglob("_SUCCESS"):
        done.unlink()  # as if the run had stopped while it combined
    assert held() == ["0-2", "3-5", "6-8", "9", "10"]
    assert bag(combine(spark.read.schema("id long, n long").parquet(*streams.committed_attempts(spark, out)))) == expected


def test_traffic_merge_by_day_equals_full_refresh_and_is_idempotent(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    inputs, loc = Inputs(spark, root), str(tmp_path / "traffic")
    refresh.run_in_chunks(lambda a, b: refresh.traffic_merge(inputs, loc, a, b), date(2023, 1, 1), date(2024, 12, 31), 183)
    full = bag(jobs.traffic_daily(spark, root).drop("dl_batch_date", "dl_load_time"))
    assert bag(read_parts(spark, loc)) == full
    refresh.traffic_merge(inputs, loc, date(2023, 10, 14), date(2023, 10, 14))
    assert bag(read_parts(spark, loc)) == full


def test_contact_adds_merge_equals_full_refresh(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    inputs, loc = Inputs(spark, root), str(tmp_path / "adds")
    refresh.run_in_chunks(lambda a, b: refresh.contact_adds_merge(inputs, loc, a, b), date(2023, 1, 1), date(2024, 12, 19), 240)
    assert bag(read_parts(spark, loc)) == bag(jobs.contact_adds(spark, root).drop("dl_batch_date", "dl_load_time"))


def test_registrations_merge_equals_full_refresh(spark, data_dir, tmp_path):
    """A member who registers off-site leaves the in-store rows of all earlier
    sub-campaigns, so after every run nobody is under both venues."""
    root = str(data_dir / "sf0.01")
    inputs, loc = Inputs(spark, root), str(tmp_path / "regs")

    def merge(first, last):
        refresh.registrations_merge(inputs, loc, first, last)
        venues = read_parts(spark, loc).where("member_detail_id is not null").groupBy("member_detail_id").agg(F.count_distinct("event_store_type").alias("venues"))
        assert venues.where("venues > 1").isEmpty()

    refresh.run_in_chunks(merge, date(2023, 1, 1), date(2024, 12, 19), 240)
    merged = read_parts(spark, loc)
    full = jobs.registrations(spark, root).drop("dl_batch_date", "dl_load_time")
    touched = merged.select("sub_event_name").distinct()
    assert bag(merged) == bag(full.join(touched, "sub_event_name", "left_semi").select(*merged.columns))


def test_published_table_switches_between_whole_versions(spark, tmp_path):
    from campaignlens.sources.sink import publish_table

    loc = str(tmp_path / "published")
    write_report(spark.range(3), loc)
    publish_table(spark, "published_report_test", loc)
    assert spark.table("published_report_test").count() == 3
    write_report(spark.range(7), loc)
    assert spark.table("published_report_test").count() == 3
    publish_table(spark, "published_report_test", loc)
    assert spark.table("published_report_test").count() == 7
    spark.sql("DROP TABLE published_report_test")


def test_stream_keeps_events_for_a_later_as_of(spark, data_dir, tmp_path):
    root, out = str(data_dir / "sf0.001"), str(tmp_path / "stream")
    early, late = (RunConfig(datetime(year, 12, 20, tzinfo=timezone.utc)) for year in (2023, 2024))
    for cfg in (early, late):
        assert bag(streams.registration_events_stream(spark, root, out, cfg)) == bag(jobs.registration_events(spark, root, cfg))


def test_refreshes_of_two_days_share_one_table(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("campaignlens.jobs.job_location", lambda spark, job, *rest: f"{tmp_path}/{job}")
    days = [RunConfig(datetime(2024, 12, day, tzinfo=timezone.utc)) for day in (19, 20)]
    for cfg in days:
        written = jobs.refresh_traffic_daily(spark, str(data_dir / "sf0.001"), cfg)
    assert {r.dl_batch_date for r in written.select("dl_batch_date").distinct().collect()} == {"20241220"}
    assert len(list((tmp_path / "reports").iterdir())) == 1


def test_recreated_table_takes_the_new_schema(spark, tmp_path):
    refresh.recreate_table(spark.range(3), "recreated", str(tmp_path / "t"))
    refresh.recreate_table(spark.range(2).withColumn("more", F.lit("x")), "recreated", str(tmp_path / "t"))
    assert spark.table("recreated").columns == ["id", "more"]
    assert spark.table("recreated").count() == 2
    spark.sql("DROP TABLE recreated")


def test_failure_while_creating_leaves_the_old_table(spark, tmp_path, monkeypatch):
    refresh.recreate_table(spark.range(3), "swapped", str(tmp_path / "t"))
    create = Catalog.createTable

    def failing(self, name, path=None, **options):
        if path.endswith("v000002"):
            raise RuntimeError("no space for new tables")
        return create(self, name, path=path, **options)

    monkeypatch.setattr(Catalog, "createTable", failing)
    with pytest.raises(RuntimeError):
        refresh.recreate_table(spark.range(5).withColumn("more", F.lit("x")), "swapped", str(tmp_path / "t"))
    assert spark.table("swapped").columns == ["id"] and spark.table("swapped").count() == 3
    spark.sql("DROP TABLE swapped")


def test_row_changes_respect_repeated_rows(spark):
    before = [("a", 1, 1), ("a", 1, 1), ("a", 2, 1), (None, None, 1), ("c", 5, 1)]
    after = [("a", 1, 2), ("a", 3, 2), ("a", 3, 2), (None, None, 2), ("b", 4, 2)]
    frames = (spark.createDataFrame(rows, "part string, value int, run int") for rows in (before, after))
    got = {r.part: tuple(r)[1:] for r in refresh.row_changes(*frames, by=["part"], ignore=["run"]).collect()}
    assert got == {"a": (3, 3, 2, 2), None: (1, 1, 0, 0), "b": (0, 1, 1, 0), "c": (1, 0, 0, 1)}


def test_refresh_changes_add_up_and_leave_the_later_reports(spark, data_dir, tmp_path):
    earlier, later = (RunConfig(datetime(2024, month, 20, tzinfo=timezone.utc)) for month in (8, 12))
    inputs = Inputs(spark, str(data_dir / "sf0.001"))
    rows = refresh.refresh_changes(inputs, str(tmp_path), earlier, later).collect()
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in rows)
    assert {r.target for r in rows if r.added} == {"contact_adds", "registrations"}
    for name in refresh.REPORTS:
        table = read_report(spark, str(tmp_path / name))
        assert table.count() == sum(r.rows_after for r in rows if r.target == name)
        assert {r.dl_batch_date for r in table.select("dl_batch_date").distinct().collect()} == {"20241220"}


def test_merge_writes_only_touched_parts(spark, tmp_path):
    loc = str(tmp_path / "table")

    def merge(rows, touched):
        frames = spark.createDataFrame(rows, "k string, v int"), spark.createDataFrame([(k,) for k in touched], "k string")
        files = set((tmp_path / "table").rglob("parts/**/*.parquet"))
        merge_parts(frames[0], loc, ["k"], frames[1])
        return bag(read_parts(spark, loc)), len(set((tmp_path / "table").rglob("parts/**/*.parquet")) - files)

    assert merge([], ["a"])[0] == Counter()
    start = [("a", 1), ("a", 1), ("", 2), (None, 3), ("甲/乙", 4)]
    assert merge(start, ["a", "", None, "甲/乙", "none"])[0] == Counter(start)
    changed = [("a", 1), ("a", 1), ("", 5), ("甲/乙", 4)]
    for _ in range(2):  # a repeated run changes nothing
        assert merge([("", 5), ("a", 9)], ["", None]) == (Counter(changed), 1)


def test_failed_merge_leaves_the_table(spark, tmp_path):
    loc, keys = str(tmp_path / "table"), spark.range(3)
    merge_parts(keys.withColumn("v", F.lit(1)), loc, ["id"], keys)
    with pytest.raises(Exception):
        merge_parts(keys.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("int")).otherwise(2)), loc, ["id"], keys)
    assert bag(read_parts(spark, loc)) == Counter({(0, 1): 1, (1, 1): 1, (2, 1): 1})
