"""Near-duplicate documents by min-max hashing of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.words import WHITE_SPACE, distinct, hash_shingles, hash_words, mix, slices
from campaignlens.operators.graph import connected_components
from campaignlens.sources.workspace import Scratch

#: Each band holds the minimum and the maximum under two permutations: four
#: values. Two documents of similarity 0.8 share none of the bands in 1 of 10^7 cases.
BANDS = 32

_RANDOM = np.random.default_rng(7)
_MULTIPLY = _RANDOM.integers(0, 2**63, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RANDOM.integers(0, 2**64, 2 * BANDS, dtype=np.uint64)


def _documents(batches, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of documents with each one's distinct shingles, sorted."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            words, at = hash_words(part.column(1), WHITE_SPACE)
            yield part, [distinct(hash_shingles(words[a:b], size)) for a, b in zip(at[:-1], at[1:])]


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band keys for each set, none of which is empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for k in (2 * band, 2 * band + 1):
            order = (joined ^ _FLIP[k]) * _MULTIPLY[k]
            for extreme in (np.minimum, np.maximum):
                key = mix(key + extreme.reduceat(order, starts))
        keys[:, band] = key
    return keys


def _signatures(size: int):
    def run(batches):
        for part, sets in _documents(batches, size):
            counts = np.array([len(s) for s in sets], np.int64)
            totals = np.array([(s.sum(), mix(s + np.uint64(1)).sum()) for s in sets], np.uint64).reshape(-1, 2)
            full = np.flatnonzero(counts)
            keys = _band_keys([sets[i] for i in full]).view(np.int64) if len(full) else np.empty((0, BANDS), np.int64)
            ends = np.zeros(len(sets) + 1, np.int32)
            ends[1:] = np.cumsum((counts > 0) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(counts),
                    pa.array([t.tobytes() for t in totals], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                ],
                ["doc_id", "n_shingles", "content", "bands"],
            )

    return run


def _shingle_sets(size: int):
    def run(batches):
        for part, sets in _documents(batches, size):
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "shingles"]
            )

    return run


def _with_centres(members: DataFrame) -> DataFrame:
    """(best, doc_id): every document of a bucket with the bucket's centre, its
    document with most company over all buckets. A text that many others
    were copied from is the centre of most buckets it is in."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    company = members.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("size").alias("company"))
    best = F.max(F.struct("company", (-F.col("doc_id")).alias("minus_id")))
    centres = members.join(company, "doc_id").groupBy("bucket").agg(best.alias("best"))
    return members.join(centres, "bucket").select("best", "doc_id").distinct()


def _needed_pairs(centred: DataFrame) -> DataFrame:
    """(centre, doc_id) without the centres that another one makes needless.

    If all documents of a centre, itself included, have the same other centre as
    their best, every two of them meet there as well. Of the many centres in a
    large group of copies mostly one remains."""
    tops = centred.groupBy("doc_id").agg(F.max("best").alias("top"))
    spread = centred.join(tops, "doc_id").groupBy("best").agg(F.min("top").alias("low"), F.max("top").alias("high"))
    needed = spread.where("low <> high or high = best").select("best")
    pairs = centred.join(needed, "best").select((-F.col("best.minus_id")).alias("centre"), "doc_id")
    return pairs.where("centre <> doc_id")


def _similar(common: str, left: str, right: str, percent: int) -> str:
    """The two sizes and the size of the intersection meet the similarity."""
    return f"100L * ({common}) >= {percent}L * ({left} + {right} - ({common}))"


def _compare(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with both documents' shingles, ``a_set`` and ``b_set``."""
    for name, column in ((a, "a_set"), (b, "b_set")):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(column)), name)
    return pairs


def _remaining_candidates(compared: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs of documents with a common centre that may be similar to each
    other although one of them is not similar to the centre.

    Take each document as its edits: what it adds to the centre's shingles and
    what it lacks of them. Two documents differ in |A| + |B| - 2 |A and B|
    shingles, A and B being their edits. Where one is further from the centre
    than the similarity allows, both can only be similar if they share edits,
    and so many of them that they share one among the first few in any fixed
    order (prefix filtering). The order is by how many of the centre's documents
    have an edit, the rarest first, so that few pairs meet by chance. So the
    pairs follow from an equality join on single edits. Pairs within one
    ``linked`` group are left out, as one more link there joins nothing; no
    other pair is lost.
    """
    edit = lambda new: lambda s: F.struct(F.lit(new).alias("new"), s.alias("s"))
    edits = compared.select(
        "centre",
        "doc_id",
        "near",
        "linked",
        F.size("a_set").alias("n_centre"),
        F.size("b_set").alias("n"),
        F.concat(F.transform(F.array_except("b_set", "a_set"), edit(True)), F.transform(F.array_except("a_set", "b_set"), edit(False))).alias("edits"),
    )
    edits = scratch.write(edits.withColumn("m", F.size("edits")))
    single = edits.select("centre", "doc_id", "near", "linked", "n_centre", "n", "m", F.explode("edits").alias("edit"))
    repeated = single.groupBy("centre", "edit").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    # edits of one document alone come first and match nothing, so they are only counted
    own = Window.partitionBy("centre", "doc_id")
    place = F.col("m") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("documents", "edit")) - 1
    placed = single.join(repeated, ["centre", "edit"]).withColumn("at", place)
    # in whole numbers: the most edits in which a similar document can differ from
    # this one, and what one near the centre must share with one that is not
    differ = F.expr(f"({100 - percent} * n) div {percent}")
    shared_by_near = F.expr(f"greatest(0, ({100 + percent} * m + {100 - percent} * (n_centre - n)) div {2 * (100 + percent)})")
    index_size = F.when(F.col("near"), F.greatest(F.col("m") - shared_by_near, F.lit(1))).otherwise(F.floor(differ / 2) + 1)
    placed = placed.withColumns({"indexed": F.col("at") < index_size, "probed": ~F.col("near") & (F.col("at") <= differ)})
    placed = scratch.write(placed.where("indexed or probed").select("centre", "edit", "doc_id", "linked", "n", "m", "at", "indexed", "probed"))
    index = placed.where("indexed").select("centre", "edit", *(F.col(c).alias(f"{c}_other") for c in ("doc_id", "linked", "n", "m", "at")))
    # ruled out at once: linked pairs, sets of too different sizes, and pairs whose
    # first shared edit stands so late that too few can follow
    left = F.least(F.col("m") - F.col("at"), F.col("m_other") - F.col("at_other"))
    fits = (
        (F.col("linked") != F.col("linked_other"))
        & (100 * F.least("n", "n_other") >= percent * F.greatest("n", "n_other"))
        & ((100 + percent) * (F.col("m") + F.col("m_other") - 2 * left) <= (100 - percent) * (F.col("n") + F.col("n_other")))
    )
    same = (F.col("p.centre") == F.col("i.centre")) & (F.col("p.edit") == F.col("i.edit"))
    found = placed.where("probed").alias("p").join(index.alias("i"), same & fits).select("doc_id", "doc_id_other")
    return found.select(F.least("doc_id", "doc_id_other").alias("centre"), F.greatest("doc_id", "doc_id_other").alias("doc_id")).distinct()


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Two documents are linked if 100 * intersection >= percent * union of their
    distinct shingles; ``percent`` is 80 or more, or bands would miss links.
    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    id reachable by links, itself included) and kept (whether it is that id).
    Other columns are ignored. Texts with fewer words than a shingle hold one,
    the whole sequence; NULL, empty and blank texts hold none and are linked
    with nothing. Rows with equal sets are one node of the search, however
    many they are. Ids must not be NULL; an id that comes twice gets a row
    each time. An empty input gives an empty result.

    Every permutation gives the signature its minimum and its maximum. Bands of
    the signature deal documents into buckets. Each document is compared with
    its bucket's centre, then with those that share its differences from the
    centre, always on full sets, so no bucket is compared pair by pair.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = scratch.write(
        texts.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, content binary, bands array<long>")
    )
    copies = scratch.write(
        signed.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    # one document stands for all with the same set; equal sets have equal bands
    exploded = signed.where("n_shingles > 0").select("doc_id", F.explode("bands").alias("bucket"), "content", "n_shingles")
    exploded = exploded.groupBy("bucket", "content", "n_shingles").agg(F.min("doc_id").alias("doc_id")).select("bucket", "doc_id")
    shared = scratch.write(exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket"))
    members = scratch.write(exploded.join(shared, "bucket"))
    pairs = scratch.write(_needed_pairs(scratch.write(_with_centres(members))))
    involved = scratch.write(pairs.select("doc_id").unionByName(pairs.select(F.col("centre").alias("doc_id"))).distinct())
    sets = scratch.write(
        texts.join(involved, "doc_id").select("doc_id", "text").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    )
    common = "size(array_intersect(a_set, b_set))"
    near = F.expr(_similar(common, "size(a_set)", "size(b_set)", percent))
    compared = _compare(pairs, sets, "centre", "doc_id").withColumn("near", near)
    first = scratch.write(compared.select("centre", "doc_id", "near"))
    linked = scratch.write(connected_components(first.where("near"), "centre", "doc_id"))
    first = first.join(linked, F.col("doc_id") == F.col("node"), "left").select("centre", "doc_id", "near", F.coalesce("component", "doc_id").alias("linked"))
    # a centre's documents need a second look only where they are not all linked yet
    open_centres = scratch.write(first.groupBy("centre").agg(F.min("linked").alias("low"), F.max("linked").alias("high")).where("low <> high").select("centre"))
    again = _compare(first.join(open_centres, "centre", "left_semi"), sets, "centre", "doc_id")
    candidates = scratch.write(_remaining_candidates(again, scratch, percent))
    second = _compare(candidates, sets, "centre", "doc_id").where(near).select("centre", "doc_id")
    links = linked.select(F.col("component").alias("centre"), F.col("node").alias("doc_id")).unionByName(second)
    groups = connected_components(links, "centre", "doc_id")
    named = copies.join(groups, F.col("first_id") == F.col("node"), "left").where("copies > 1 or node is not null")
    named = scratch.write(named.select("content", "n_shingles", F.coalesce("component", "first_id").alias("component")))
    return (
        signed.select("doc_id", "n_shingles", "content")
        .join(named, ["content", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
