"""The tree of shared beginnings of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.turns import number_turns
from campaignlens.sources.workspace import Scratch, materialize

#: Turns in a row of the matrix; longer conversations take several rows.
WIDTH = 16
#: Conversation ids from so wide a range are joined to one text at a time.
_CHUNK = 1 << 16

_PAD = np.iinfo(np.int64).min
_NODE = {
    "depth": pa.int64(), "key1": pa.int64(), "key2": pa.int64(), "parent1": pa.int64(), "parent2": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "whole": pa.bool_(),
}
#: What a row of a long conversation adds to the nodes above it.
_ROW = {"row_conv": pa.int64(), "stretch": pa.int64(), "path1": pa.list_(pa.int64()), "path2": pa.list_(pa.int64())}
_FOUND = pa.schema(_NODE | _ROW)
_FOUND_SQL = (
    "depth long, key1 long, key2 long, parent1 long, parent2 long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, whole boolean, "
    "row_conv long, stretch long, path1 array<long>, path2 array<long>"
)


def _records(**columns) -> pa.RecordBatch:
    """A batch with the given columns, all others NULL."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _FOUND], schema=_FOUND)


def _lists(column: pa.ChunkedArray, lengths: np.ndarray, width: int, pad: int) -> np.ndarray:
    """A matrix of lists, the short ones padded."""
    matrix = np.full((len(lengths), width), pad, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pa.concat_arrays(column.chunks).flatten().to_numpy() if len(lengths) else []
    return matrix


def _find_nodes(last_rows: dict[int, dict]):
    """Nodes of one shard. ``last_rows`` has the last row of every shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if table is None:
            return
        # the row before the shard's first one tells which nodes began earlier
        shard = table["shard"][0].as_py()
        earlier = [s for s in last_rows if s < shard]
        table = table.drop(["shard"])
        if earlier:
            table = pa.concat_tables([pa.Table.from_pylist([last_rows[max(earlier)]], table.schema), table])
        lead = len(earlier) > 0
        stretch, key1, key2, conv = (table[c].to_numpy() for c in ("stretch", "before1", "before2", "conv_id"))
        more = table["more"].to_numpy().astype(bool)
        length = table["length"].to_numpy()
        ids = np.stack([_lists(table[c], length, WIDTH, _PAD) for c in ("ids1", "ids2")])
        sizes = _lists(table["sizes"], length, WIDTH, 0)
        order = np.lexsort([conv, more, *(ids[k, :, j] for j in reversed(range(WIDTH)) for k in (1, 0)), key2, key1, stretch])
        if lead:  # stays in front
            order = np.append(0, order[order != 0])
        stretch, key1, key2, conv, more, length, sizes, ids = (a[order] for a in (stretch, key1, key2, conv, more, length, sizes, ids.transpose(1, 0, 2)))

        # where a row parts from the one above it, it parts for good
        new_group = np.append(True, (stretch[1:] != stretch[:-1]) | (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1]))
        changed = np.ones((len(conv), WIDTH), bool)
        changed[1:] = (ids[1:] != ids[:-1]).any(1)
        changed[:, 0] |= new_group
        changed = np.logical_or.accumulate(changed, 1)
        known = np.minimum((~changed).sum(1), length)  # turns that the row above has too
        above = np.append(-1, length[:-1])
        extends = ~new_group & (known > 0) & (known == above) & ~np.append(False, more[:-1]) & ((length > known) | more)
        ends = ~more & (length > known)  # the first to end at its last node
        sums = np.hstack([np.zeros((len(conv), 1), np.int64), np.cumsum(sizes, 1)])
        repeated = np.take_along_axis(sums, known[:, None], 1)[:, 0]
        paths = np.stack([key1, key2], 1)[:, :, None] ^ np.bitwise_xor.accumulate(np.where(ids == _PAD, 0, ids), 2)
        paths = np.concatenate([np.stack([key1, key2], 1)[:, :, None], paths], 2)

        rows = np.arange(lead, len(conv))
        node_conv, node_whole = np.zeros(len(conv), np.int64), np.zeros(len(conv), bool)
        for depth in range(WIDTH + 1):
            rows = rows[length[rows] >= depth]
            if not len(rows):
                break
            fresh = new_group[rows] if depth == 0 else changed[rows, depth - 1]
            fresh[0] = True
            starts = np.flatnonzero(fresh)
            total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
            top = rows[starts]
            place = stretch[top] * WIDTH + depth
            children = total((known[rows] <= depth) & (length[rows] > depth))
            if depth == 0:  # the root, or the last node of the stretch before, which is counted there
                inner = stretch[top] > 0
                n_convs = np.where(inner, 0, np.diff(starts, append=len(rows)))
                smallest = np.minimum.reduceat(conv[rows], starts)
                leaves, saved = (np.where(inner, 0, total(v)) for v in (ends[rows].astype(np.int64) - extends[rows], repeated[rows]))
                yield _records(
                    depth=place, key1=key1[top], key2=key2[top], conv_id=pa.array(smallest, mask=inner), n_convs=n_convs, n_children=children, n_leaves=leaves, saved=saved, whole=np.zeros(len(top), bool)
                )
                continue
            smallest = np.minimum.reduceat(conv[rows], starts)
            whole = ~np.logical_or.reduceat(more[rows], starts)
            whole[np.searchsorted(starts, np.flatnonzero(np.isin(rows, (lead, len(conv) - 1))), "right") - 1] = False  # may go on in the next shard
            n_convs = np.diff(starts, append=len(rows))
            leaves = total(ends[rows].astype(np.int64) - (extends[rows] & (known[rows] >= depth)))
            saved = total(repeated[rows] - sums[rows, np.minimum(depth - 1, known[rows])])
            yield _records(
                depth=place, key1=paths[top, 0, depth], key2=paths[top, 1, depth], parent1=paths[top, 0, depth - 1], parent2=paths[top, 1, depth - 1],
                conv_id=smallest, parent_conv_id=pa.array(node_conv[top], mask=~node_whole[top]), n_convs=n_convs, n_children=children, n_leaves=leaves, saved=saved, whole=whole,
            )
            node_conv[rows], node_whole[rows] = np.repeat(smallest, n_convs), np.repeat(whole, n_convs)
        long = np.flatnonzero(more | (stretch > 0))
        long = long[long >= lead]
        cut = lambda k: [paths[i, k, int(stretch[i] > 0) : length[i] + 1].tolist() for i in long]
        yield _records(row_conv=conv[long], stretch=stretch[long], n_leaves=ends[long].astype(np.int64) - extends[long], saved=repeated[long], path1=cut(0), path2=cut(1))

    return run


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each node as its sorted chunks stream by."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, chunks in groupby(rows, key=lambda row: row[:3]):
        total = hashlib.sha256()
        for k, (*_, text) in enumerate(chunks):
            total.update(("," * (k > 0) + text).encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("depth", "key1", "key2", "ends_sha256"), (*key, total.hexdigest())))])


def _stretches(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation: their ids and sizes,
    the key of the node before them, and whether more turns follow."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).alias("size"))
    placed = number_turns(hashed.where("conv_id is not null"), ["turn", "role", "a", "b"], scratch)
    # ids differ by depth, so that the turns on a path have one combined key
    placed = placed.select("conv_id", (F.col("place") / WIDTH).cast("long").alias("stretch"), F.struct("place", F.xxhash64("place", "a", "b").alias("id1"), F.xxhash64("b", "a", "place").alias("id2"), "size").alias("t"))
    rows = placed.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("t")).alias("t"), F.bit_xor("t.id1").alias("all1"), F.bit_xor("t.id2").alias("all2"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(placed.select("conv_id"), "conv_id", "left_anti")
        rows = rows.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("stretch"), F.lit(0).cast("long").alias("all1"), F.lit(0).cast("long").alias("all2")), allowMissingColumns=True)
    own = Window.partitionBy("conv_id").orderBy("stretch")
    before = lambda c: F.coalesce(F.bit_xor(c).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
    rows = rows.withColumns({"before1": before("all1"), "before2": before("all2"), "more": F.lead("stretch").over(own).isNotNull(), "t": F.coalesce("t", F.expr("array()"))})
    return scratch.write(
        rows.select("conv_id", "stretch", "before1", "before2", "more", F.size("t").alias("length"), F.col("t.id1").alias("ids1"), F.col("t.id2").alias("ids2"), F.col("t.size").alias("sizes"), "all1", "all2")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of all beginnings of conversations.

    ``turns`` has conv_id, turn, role and text. Turns follow the column turn, NULL
    first; those with equal numbers follow their role, then a hash of their text.
    Every different sequence of first turns is a node, from the root without
    turns on, and the conversations that begin with it are its members.
    ``conversations`` may list further conv_ids, which have no turns.

    Returns for each node: conv_id (smallest member), depth, parent_conv_id (the
    parent's conv_id, NULL for the root), n_convs (members), n_children,
    n_leaves (nodes without children at or below it), saved_tokens (bytes of text
    that a cache of shared beginnings saves at or below it) and ends_sha256
    (digest of the ids of the conversations that end here, ascending, joined by
    commas).

    NULL roles and texts count as empty, repeated rows are turns of their own, and
    rows without conv_id are left out. Texts shrink to hashes of 128 bits before
    anything moves, so their length doesn't matter. Other columns are ignored,
    and no conversations give no nodes.

    Rows of up to 16 turns are dealt to tasks by ranges of their ids, so a common
    beginning may fill many tasks. Each task sorts its matrix and finds all nodes
    in it. Nodes that may go on in another task, or that longer conversations go
    on from, come as parts and are added up afterwards.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    rows = _stretches(turns, conversations, scratch)
    sequence = ["stretch", "before1", "before2", F.arrays_zip("ids1", "ids2"), "more", "conv_id"]
    columns = ["conv_id", "stretch", "before1", "before2", "more", "length", "ids1", "ids2", "sizes"]
    shards = materialize(rows.repartitionByRange(*sequence).select(*columns, F.spark_partition_id().alias("shard")))
    last = shards.groupBy("shard").agg(F.max_by(F.struct(*columns), F.struct(*sequence)).alias("row")).collect()  # one row for each task
    found = scratch.write(shards.mapInArrow(_find_nodes({r.shard: r.row.asDict() for r in last}), _FOUND_SQL))

    below = Window.partitionBy("row_conv").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    carried = found.where("row_conv is not null").withColumns({"n_leaves": F.sum("n_leaves").over(below), "saved": F.sum("saved").over(below)}).where("saved is not null")
    step = F.explode(F.arrays_zip(F.sequence(F.lit(0), F.size("path1") - 1).alias("at"), "path1", "path2")).alias("p")
    carried = carried.select("stretch", "n_leaves", "saved", step).select(
        (F.col("stretch") * WIDTH + F.col("p.at") + (F.col("stretch") > 0).cast("int")).alias("depth"), F.col("p.path1").alias("key1"), F.col("p.path2").alias("key2"), "n_leaves", "saved"
    )
    node = ["depth", "key1", "key2"]
    parts = found.where("not whole").unionByName(carried, allowMissingColumns=True)
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    joined = scratch.write(parts.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.max("parent1").alias("parent1"), F.max("parent2").alias("parent2"), *sums))

    # only a node that was in parts can have children that don't know its smallest member
    parents = joined.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    kept = [*node, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    whole = found.where("whole")
    open_nodes = whole.where("parent_conv_id is null").drop("parent_conv_id").unionByName(joined, allowMissingColumns=True)
    nodes = whole.where("parent_conv_id is not null").select(*kept).unionByName(open_nodes.join(parents, ["depth", "parent1", "parent2"], "left").select(*kept))

    ended = rows.where("not more").select("conv_id", (F.col("stretch") * WIDTH + F.col("length")).alias("depth"), F.col("before1").bitwiseXOR(F.col("all1")).alias("key1"), F.col("before2").bitwiseXOR(F.col("all2")).alias("key2"))
    chunks = ended.groupBy(*node, F.floor(F.col("conv_id") / _CHUNK).alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = chunks.repartition(*node).sortWithinPartitions(*node, "chunk").select(*node, "ids").mapInArrow(_digest_ends, "depth long, key1 long, key2 long, ends_sha256 string")
    return nodes.join(digests, node, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", (F.col("n_children") == 0).cast("long")).alias("n_leaves"),  # a root alone is a leaf
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
