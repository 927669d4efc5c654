"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.sources.workspace import materialize


def equal_share_score(df: DataFrame, column: str, groups: int = 5) -> Column:
    """A score from 1 to ``groups`` by how many rows have a lower value:
    1 + the whole part of groups * (rows below) / (all rows). Equal values score
    alike; a NULL value scores NULL, and rows that have it don't count.

    The column fits ``df`` and every table with the same meaning of ``column``.
    Distinct values are dealt into ranges. Running sums within each range, and one
    row per range for what lies below it, give the rank of every value; only the
    lowest value of each score then reaches the plan, as a constant."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # written once, as a range could start elsewhere when it is computed again
    ranged = materialize(counts.repartitionByRange("value").withColumn("piece", F.spark_partition_id()))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("piece").agg(F.sum("n").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    pieces = pieces.select("piece", F.coalesce(F.sum("size").over(earlier(Window.orderBy("piece"))), F.lit(0)).alias("before"), total.alias("total"))
    within = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("piece").orderBy("value"))), F.lit(0))
    ranked = ranged.withColumn("within", within).join(pieces, "piece")
    score = F.expr(f"1 + {groups} * (before + within) div total").cast("int")
    lowest = ranked.groupBy(score.alias("score")).agg(F.min("value").alias("value")).collect()
    result = F.when(F.col(column).isNull(), F.lit(None).cast("int"))
    for row in sorted(lowest, reverse=True):
        result = result.when(F.col(column) >= F.lit(row.value), row.score)
    return result
