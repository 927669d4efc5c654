"""Days are UTC days whatever the session time zone."""

from pyspark.sql import functions as F

from campaignlens import jobs


def _instants(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_reports_do_not_depend_on_session_time_zone(spark, data_dir):
    root = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_instants(jobs.contact_adds(spark, root)), _instants(jobs.registration_events(spark, root)), _instants(jobs.late_event_report(spark, root))]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        shanghai = [_instants(jobs.contact_adds(spark, root)), _instants(jobs.registration_events(spark, root)), _instants(jobs.late_event_report(spark, root))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shanghai
