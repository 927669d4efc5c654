"""Joins that keep single keys from filling one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks over which rows without a key are dealt.
NULL_SPREAD = 64


def left_join_sparse(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left-join ``right`` on one equal key where many left rows have none.

    A NULL key matches nothing, but a shuffle sends all rows that have it to one
    task. Here a second key, 0 for rows with a key and a hash of the row for the
    others, deals them out; ``right`` has 0 throughout, so no match changes."""
    spread = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in left.columns)), F.lit(NULL_SPREAD)) + 1).otherwise(0)
    keyed, other = left.withColumn("__spread", spread), right.withColumn("__spread_r", F.lit(0).cast("long"))
    joined = keyed.join(other, (keyed[left_key] == other[right_key]) & (keyed["__spread"] == other["__spread_r"]), "left")
    return joined.drop("__spread", "__spread_r")


def latest_before(facts: DataFrame, events: DataFrame, *, key: str, fact_time: str, event_time: str, choose: Column) -> DataFrame:
    """Each fact with ``found``: of the events with its key, the latest at or before its time.

    ``choose`` orders events of the same key and time; the smallest counts. It
    becomes ``found.choice``, beside ``found.time``. Facts without such an event
    keep a NULL, and facts without a key or time do too.

    Facts and events never meet in pairs. Both stand in one row by time, and a
    running maximum finds the latest event. It runs within single days first;
    what earlier days bring comes from one row for each key and day. So the
    longest row to run over is one day of a key, or its days, and not all that
    a busy key holds."""
    day = lambda time: F.floor(F.unix_seconds(time) / 86_400)
    known = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    known = known.groupBy(F.col(key).alias("key"), F.col(event_time).alias("time")).agg(F.min(choose).alias("choice"))  # repeats end here
    known = known.select("key", "time", F.struct("time", "choice").alias("event"))
    asked = facts.select(F.col(key).alias("key"), F.col(fact_time).alias("time"), F.struct("*").alias("fact"))
    line = asked.unionByName(known, allowMissingColumns=True).withColumn("day", day("time"))
    # facts without a key find nothing, so they may lie anywhere
    line = line.withColumn("spread", F.when(F.col("key").isNull(), F.pmod(F.xxhash64("fact"), F.lit(NULL_SPREAD))).otherwise(0))
    same_day = Window.partitionBy("key", "day", "spread").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("today", F.max("event").over(same_day)).where("fact is not null")
    days = line.where("key is not null").groupBy("key", "day").agg(F.max("event").alias("last"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("key").alias("day_key"), F.col("day").alias("day_day"), F.max("last").over(earlier).alias("before")).where("before is not null")
    joined = found.join(days, (F.col("key") == F.col("day_key")) & (F.col("day") == F.col("day_day")), "left")
    return joined.select("fact.*", F.coalesce("today", "before").alias("found"))
