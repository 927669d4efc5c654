"""Input tables with their declared column types.

Each table lives at ``<root>/<name>.parquet``. Reading with a declared schema
skips footer-based schema inference (which touches every file of a large
table) and pins the types the jobs rely on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _TS, _L, _I, _B = T.StringType(), T.DateType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CALENDAR = _schema(
    ("event_name", _S), ("sub_event_name", _S), ("event_store_type", _S), ("wecom_tag", _S),
    ("event_start_dt", _D), ("event_end_dt", _D), ("lego_store_code", _S),
    ("original_store_code", _S), ("reg_store_code", _S), ("city_cn", _S), ("distributor_name", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "campaigns": _CALENDAR,
    "campaigns_legacy": _CALENDAR,
    "store_daily": _schema(
        ("lego_store_code", _S), ("date_id", _D), ("agg_type", _S), ("distributor", _S), ("traffic_amt", _L),
    ),
    "members": _schema(("member_detail_id", _L), ("join_time", _TS), ("eff_reg_store", _S)),
    "order_lines": _schema(
        ("original_order_id", _S), ("crm_member_id", _S), ("lego_store_code", _S),
        ("original_store_code", _S), ("date_id", _D), ("order_paid_time", _TS),
        ("distributor_name", _S), ("if_eff_order_tag", _B), ("is_rrp_sales_type", _I),
        ("sales_qty", _L), ("order_rrp_amt", T.DecimalType(18, 2)), ("line_no", _I), ("sku_code", _S),
    ),
    "app_events": _schema(
        ("event_key", _S), ("event_time", _L), ("gio_id", _S), ("attributes", _S), ("ingest_time", _TS),
    ),
    "identities": _schema(("gio_id", _S), ("prop_key", _S), ("prop_value", _S)),
    "contact_tags": _schema(
        ("union_id", _S), ("wecom_channel_source", _S), ("external_user_id", _S), ("updated_at", _TS),
    ),
}

INPUT_TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``<root>/<name>.parquet`` with its declared types."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @cached_property
    def campaigns_legacy(self) -> DataFrame:
        return self.table("campaigns_legacy")

    @cached_property
    def store_daily(self) -> DataFrame:
        return self.table("store_daily")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def app_events(self) -> DataFrame:
        return self.table("app_events")

    @cached_property
    def identities(self) -> DataFrame:
        return self.table("identities")

    @cached_property
    def contact_tags(self) -> DataFrame:
        return self.table("contact_tags")


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of its files, with its declared types.

    A table stored as a folder of Parquet files is streamed file by file as
    files land; a table stored as one file is picked out of its folder.
    """
    base = root.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
