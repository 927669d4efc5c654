"""Near-duplicate embeddings through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.graph import connected_components
from campaignlens.sources.workspace import Scratch

#: Most vectors that meet in one task as members of a cell, and as its visitors.
MEMBERS, VISITORS = 4096, 16384


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of huge and tiny components finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _k_means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    centres = points[np.random.default_rng(5).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = _distances(points, centres).argmin(1)
        for k in range(count):
            if len(mine := points[own == k]):
                centres[k] = mine.mean(0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


@dataclass
class MultiIndex:
    """A codebook for each half of the vectors; a pair of codes is a cell."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, cosine: float, recall: float) -> MultiIndex:
        """Codebooks by k-means. ``reach`` is set so that a vector at exactly
        the least cosine from a sample vector, in a random direction, lies in a
        visited cell with the probability ``recall``; closer ones more often."""
        middle = sample.shape[1] // 2
        index = cls(tuple(_k_means(half, min(codes, len(sample))) for half in (sample[:, :middle], sample[:, middle:])))
        aside = np.random.default_rng(6).normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        norms = np.linalg.norm(aside, axis=1, keepdims=True)
        near = cosine * sample + np.sqrt(1 - cosine**2) * aside / np.where(norms, norms, 1)
        steps = index._steps(sample)
        needed = sum(np.take_along_axis(s, c[:, None], 1)[:, 0] for s, c in zip(steps, index._codes(near)))
        index.reach = float(np.quantile(needed, recall)) + 1e-9
        return index

    @classmethod
    def single(cls, length: int) -> MultiIndex:
        """One cell for all vectors."""
        return cls((np.zeros((1, length // 2)), np.zeros((1, length - length // 2))))

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        middle = self.halves[0].shape[1]
        return [_distances(part, book) for part, book in zip((vectors[:, :middle], vectors[:, middle:]), self.halves)]

    def _codes(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [d.argmin(1) for d in self._split(vectors)]

    def _steps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """How much further each code of a half is than the nearest one."""
        return [d - d.min(1, keepdims=True) for d in self._split(vectors)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._codes(vectors)
        return first * len(self.halves[1]) + second

    def visits(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Each vector's cells by the multi-sequence order: both codebooks'
        codes sorted by distance, pairs taken by their sum up to the reach."""
        first, second = self._steps(vectors)
        orders = first.argsort(1), second.argsort(1)
        for a, b, i, j in zip(first, second, *orders):
            ends = np.searchsorted(b[j], self.reach - a[i], "right")  # for each first code, how many second ones are near enough
            rows = np.repeat(np.arange(len(i)), ends)
            columns = np.arange(ends.sum()) - np.repeat(np.cumsum(ends) - ends, ends)
            yield i[rows] * len(j) + j[columns]


def _read(column: pa.Array) -> np.ndarray:
    """Vectors of one length from a binary column of float32."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; NULL for those that can't be compared."""
    for batch in batches:
        packed = []
        for vector in batch.column(1):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float32) + np.float32(0) if vector.is_valid else np.zeros(0)
            usable = len(values) and not (vector.values.null_count or not np.isfinite(values).all() or not values.any())
            packed.append(values.tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _link(cosine: float):
    """Compare the visitors of a cell with its members, on full vectors."""

    def run(table: pa.Table) -> pa.Table:
        visiting = table["visitor"].to_numpy().astype(bool)
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        vectors = _unit(_read(table["vector"]))
        members, member_ids = vectors[~visiting], ids[~visiting]
        homes, home = np.unique(table["home"].to_numpy()[visiting], return_inverse=True)
        visits = pa.concat_arrays(table["visits"].chunks).filter(pa.array(~visiting))
        owner, visited = np.repeat(np.arange(len(visits)), pc.list_value_length(visits).to_numpy()), visits.flatten().to_numpy()
        goes = np.zeros((len(visits), len(homes)), bool)  # whether a member visits a visitor's own cell
        known = np.isin(visited, homes)
        goes[owner[known], np.searchsorted(homes, visited[known])] = True
        found = []
        for start in range(0, int(visiting.sum()), 1024):
            own = ids[visiting][start : start + 1024]
            near = (vectors[visiting][start : start + 1024] @ members.T >= cosine) & (own[:, None] != member_ids)
            rows = np.flatnonzero(near.any(1))
            columns = np.flatnonzero(near.any(0))
            near = near[np.ix_(rows, columns)]
            counts = near @ copies[~visiting][columns]
            # a link that only this side finds counts for both
            one_sided = near & ~goes[columns][:, home[start : start + 1024][rows]].T
            back = copies[visiting][start : start + 1024][rows] @ one_sided
            # spanning links instead of all pairs: both sides take the smallest id they can reach here
            left, right = own[rows], member_ids[columns]
            while len(rows):
                top = np.iinfo(np.int64).max
                new_left = np.minimum(left, np.where(near, right, top).min(1))
                new_right = np.minimum(right, np.where(near, new_left[:, None], top).min(0))
                if (new_left == left).all() and (new_right == right).all():
                    break
                left, right = new_left, new_right
            found += [(own[rows], counts, left), (member_ids[columns], back, right)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "n_links", "linked"), columns)))

    return run


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    cosine: float = 0.95,
    recall: float = 0.999,
    cell_size: int = 2048,
    max_sample: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: how many other
    vectors have a cosine of at least ``cosine`` with it, the smallest id that
    such links reach, and whether it is that id.

    Vectors are compared with those of their own length; each length has its own
    index. Two codebooks of halves, fitted on at most ``max_sample`` vectors, form
    a grid with about ``cell_size`` vectors in a cell. Every vector is filed in its
    cell and visits the nearest cells until it would find ``recall`` of the links
    at the least cosine, more of closer ones. What it meets there is compared in
    double precision on full vectors. Large cells are dealt into blocks, all
    compared, so no task grows with a cell; equal vectors are compared once.

    Vectors that are NULL, zero, or hold NULL or non-finite components have no
    links. Rows must have different ids; an empty table gives an empty result.
    """
    scratch = Scratch(embeddings.sparkSession, "near-vectors")
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("embedding"))
    rows = scratch.write(rows.mapInArrow(_clean, "vec_id long, vector binary"))
    usable = rows.where("vector is not null")
    distinct = scratch.write(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    indexes, cells = {}, 0  # by the vectors' size in bytes: the index and the number of its first cell
    for size, count in sorted(tuple(r) for r in distinct.groupBy(F.length("vector")).count().collect()):
        codes = max(1, round((count / cell_size) ** 0.5))
        if codes > 1:
            sample = distinct.where(F.length("vector") == size).orderBy(F.xxhash64("vec_id")).limit(max_sample).select("vector").toPandas()["vector"]
            index = MultiIndex.fit(_unit(np.frombuffer(b"".join(sample), np.float32).reshape(len(sample), -1)), codes, cosine, recall)
        else:
            index = MultiIndex.single(size // 4)
        indexes[size] = index, cells
        cells += codes**2
    if not indexes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(0))
            for size in pc.unique(sizes).to_pylist():
                index, first = indexes[size]
                same = batch.filter(pc.equal(sizes, size))
                for start in range(0, len(same), 2048):
                    part = same.slice(start, 2048)
                    vectors = _unit(_read(part.column(0)))
                    visits = list(index.visits(vectors))
                    offsets = pa.array(np.cumsum([0, *map(len, visits)]).astype(np.int32))
                    visited = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(visits).astype(np.int64) + first))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(index.cells(vectors) + first), visited], ["vector", "vec_id", "copies", "cell", "visits"])

    filed = scratch.write(distinct.mapInArrow(file, "vector binary, vec_id long, copies long, cell long, visits array<long>"))
    members = filed.groupBy("cell").agg(F.count(F.lit(1)).alias("members"))
    visitors = filed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("visitors"))
    blocks = scratch.write(
        members.join(visitors, "cell").select("cell", F.ceil(F.col("members") / MEMBERS).alias("member_blocks"), F.ceil(F.col("visitors") / VISITORS).alias("visitor_blocks"))
    )
    # every block of members meets every block of visitors
    own, other = "pmod(xxhash64(vec_id), {0})", "explode(sequence(0L, {0} - 1))"
    met = (
        filed.select("vec_id", "vector", "copies", "cell", F.col("cell").alias("home"), "visits").join(blocks, "cell")
        .select("vec_id", "vector", "copies", "cell", "home", "visits", F.lit(0).alias("visitor"), F.expr(own.format("member_blocks")).alias("a"), F.expr(other.format("visitor_blocks")).alias("b"))
        .unionByName(
            filed.select("vec_id", "vector", "copies", F.col("cell").alias("home"), F.explode("visits").alias("cell")).join(blocks, "cell")
            .select("vec_id", "vector", "copies", "cell", "home", F.expr("cast(array() as array<long>)").alias("visits"), F.lit(1).alias("visitor"), F.expr(other.format("member_blocks")).alias("a"), F.expr(own.format("visitor_blocks")).alias("b"))
        )
    )
    found = met.groupBy("cell", "a", "b").applyInArrow(_link(cosine), "vec_id long, n_links long, linked long")
    found = scratch.write(found)
    groups = connected_components(found, "vec_id", "linked").select(F.col("node").alias("first_id"), "component")
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("others"))
    named = distinct.select("vector", F.col("vec_id").alias("first_id"), "copies").join(counts, "first_id", "left").join(groups, "first_id", "left")
    named = scratch.write(named.where("copies > 1 or others is not null"))
    return (
        rows.join(named, "vector", "left")
        .select("vec_id", F.coalesce(F.col("others"), F.lit(0)).alias("others"), "copies", F.coalesce("component", "first_id", "vec_id").alias("component_id"))
        .select("vec_id", (F.col("others") + F.coalesce(F.col("copies"), F.lit(1)) - 1).alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    )
