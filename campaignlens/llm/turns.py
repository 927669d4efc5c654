"""The places of turns in their conversations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.workspace import Scratch


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each row's place among its conversation's rows there."""
    shard = TaskContext.get().partitionId()
    last, next_place = object(), 0
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id")
        values, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        fresh = np.append(True, (values[1:] != values[:-1]) | (missing[1:] != missing[:-1]))
        starts = np.flatnonzero(fresh)
        place = np.arange(len(batch)) - np.repeat(starts, np.diff(starts, append=len(batch)))
        if ids[0].as_py() == last:
            place[: starts[1] if len(starts) > 1 else len(batch)] += next_place
        last, next_place = ids[-1].as_py(), int(place[-1]) + 1
        yield batch.append_column("shard", pa.array(np.full(len(batch), shard))).append_column("place", pa.array(place))


def number_turns(turns: DataFrame, order: list[str | Column], scratch: Scratch) -> DataFrame:
    """``turns`` with the column place, 0 for the first row of each conv_id in
    ``order``; NULLs come first.

    Rows are dealt to tasks by ranges of conversation and order, so one
    conversation can fill many tasks. Each task counts its own rows; all but the
    first conversation in it begin there, so few sums are left to add."""
    by = [F.col("conv_id").asc_nulls_first(), *(F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order)]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema)
    dealt = scratch.write(turns.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_number, f"{kinds}, shard long, place long"))
    parts = dealt.groupBy("conv_id", "shard").agg((F.max("place") + 1).alias("rows"))
    split = parts.groupBy("conv_id").agg(F.collect_list(F.struct("shard", "rows")).alias("parts")).where(F.size("parts") > 1)
    # a task continues at most one conversation, so these rows are no more than the tasks
    split = split.select("conv_id", "parts", F.explode("parts").alias("own")).select(
        F.col("conv_id").alias("own_id"), F.col("own.shard").alias("own_shard"), F.aggregate(F.filter("parts", lambda p: p.shard < F.col("own.shard")), F.lit(0).cast("long"), lambda n, p: n + p.rows).alias("before")
    )
    own = F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("shard") == F.col("own_shard"))
    return dealt.join(F.broadcast(split), own, "left").select(*turns.columns, (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"))
