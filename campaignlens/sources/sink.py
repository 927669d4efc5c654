"""Full-refresh report sink.

A report is a folder of numbered versions, ``v000001``, ``v000002``, ...
A refresh writes the complete new table as the next version; Spark marks a
version committed (``_SUCCESS``) only after every file is in place, and
readers take the newest committed version. So readers see the old table or
the new one, never a mix, and a run that stops midway leaves the previous
table live. Rerunning with the same inputs and ``as_of`` writes an identical
version. Nothing is renamed or deleted; two writers racing for one version
number make the second fail rather than mix.

A table that is kept up to date by merges is a report of parts: its rows lie in
folders by the values of a few keys, and a version lists the folders that are
live. A merge writes the parts it touches; versions share all the others.

File operations go through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6,})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, base: str) -> list[tuple[int, bool]]:
    """(number, committed) of every version folder under ``base``."""
    fs, jbase, jvm = _fs(spark, base)
    if not fs.exists(jbase):
        return []
    out = []
    for status in fs.listStatus(jbase):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m:
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), committed))
    return sorted(out)


def write_report(df: DataFrame, location: str, partition_by: tuple[str, ...] = ()) -> str:
    """Replace the report at ``location`` with ``df``; returns the new version
    folder, which has folders of its own for the values of ``partition_by``."""
    base = location.rstrip("/")
    versions = _versions(df.sparkSession, base)
    number = (versions[-1][0] if versions else 0) + 1
    target = f"{base}/v{number:06d}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return target


def current_version(spark: SparkSession, location: str) -> str | None:
    base = location.rstrip("/")
    committed = [n for n, ok in _versions(spark, base) if ok]
    return f"{base}/v{committed[-1]:06d}" if committed else None


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the live version of a report written by :func:`write_report`."""
    path = current_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no committed report at {location}")
    return spark.read.parquet(path)


def publish_folders(spark: SparkSession, folders: dict[str, str], location: str) -> None:
    """Make a list of named folders the live version at ``location``, all at once."""
    write_report(spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1), location)


def live_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """The named folders published last at ``location``; none before the first."""
    path = current_version(spark, location)
    return {r.part: r.folder for r in spark.read.parquet(path).collect()} if path else {}


def merge_parts(fresh: DataFrame, location: str, keys: list[str], touched: DataFrame) -> None:
    """Replace the rows whose ``keys`` are in ``touched`` by the fresh rows with
    those keys; :func:`read_parts` reads the whole table.

    Only the touched parts are written, each to a folder of its own below
    ``location/parts``. One list of folders then becomes the next version, so
    readers see the merge whole or not at all, and a repeated run changes
    nothing. Choose keys with few values, such as days or campaigns: the list
    passes through the driver. NULL keys are values like any other, and keys
    without fresh rows leave the table."""
    spark, base = fresh.sparkSession, location.rstrip("/")
    part = F.sha1(F.to_json(F.struct(*keys))).alias("part")
    live = live_folders(spark, base)
    run = f"{base}/parts/{uuid.uuid4().hex}"
    if not live:  # holds the columns of a table that has no rows yet
        fresh.limit(0).write.parquet(f"{run}-columns")
        live = {"": f"{run}-columns"}
    gone = touched.select(part).distinct()
    rows = fresh.select("*", part).join(gone, "part", "left_semi")
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(run)
    for row in gone.collect():
        live.pop(row.part, None)
    fs, folder, _ = _fs(spark, run)
    written = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().startswith("part=")]
    live |= {path.getName().removeprefix("part="): path.toString() for path in written}
    publish_folders(spark, live, base)


def read_parts(spark: SparkSession, location: str) -> DataFrame:
    """Read the live version of a table written by :func:`merge_parts`."""
    live = live_folders(spark, location)
    if not live:
        raise FileNotFoundError(f"no committed table at {location}")
    return spark.read.parquet(*live.values())


def table_path(spark: SparkSession, table: str) -> str | None:
    """The folder that a catalog table reads, None without such a table."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def replace_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Drop the external table ``table`` and create it from the files at
    ``path``, schema included. If that fails, the old table is there again,
    as its files were never touched."""
    before = table_path(spark, table)
    if before is not None:
        spark.sql(f"DROP TABLE {table}")
    try:
        return spark.catalog.createTable(table, path=path, source="parquet")
    except Exception:
        if before is not None:
            spark.catalog.createTable(table, path=before, source="parquet")
        raise


def publish_table(spark: SparkSession, table: str, location: str) -> None:
    """Point the catalog table ``table`` at the live version of ``location``.

    The first call creates an external Parquet table; later calls move its
    location, a single catalog update, so readers of ``spark.table(table)``
    also switch from the complete old version to the complete new one.
    """
    path = current_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no committed report at {location}")
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(path).schema:
        escaped = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped}'")
        spark.catalog.refreshTable(table)
    else:
        replace_table(spark, table, path)
