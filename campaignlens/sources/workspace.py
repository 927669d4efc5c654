"""Where jobs keep the tables, stream checkpoints and report versions they own.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor and a restarted driver see
it. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def base_location(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="campaignlens-")
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def job_location(spark: SparkSession, job: str, *identity: str) -> str:
    """A folder for one job over one input folder and parameter set; reruns
    with the same inputs find their earlier progress there."""
    digest = hashlib.sha1("\x00".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{base_location(spark)}/campaignlens/{job}/{digest}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds several branches of a job, so
    the inputs behind it are scanned and joined once; it also cuts lineage,
    so a lost executor recomputes from the checkpoint, not from the inputs.
    """
    base_location(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one job, written as Parquet to the shared folder.

    A written table cuts lineage like a checkpoint does, and also keeps column
    pruning and true sizes, so Spark can choose join strategies by them. Every
    instance writes below a new folder of its own; ``drop`` removes a table
    that this instance wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self.folder = f"{base_location(spark)}/campaignlens/scratch/{job}-{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._written)}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        path = next(p for t, p in self._written if t is table)
        jpath = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
