"""Toxicity scores from character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.words import distinct, slices
from campaignlens.sources.workspace import Scratch

LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 20

#: A random odd factor for each place in an n-gram.
_PLACE = np.random.default_rng(11).integers(0, 2**63, max(LENGTHS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 18


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points in lower case, where texts start); each text has a space before it."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    starts = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1))[:-1]
    return np.frombuffer(" ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32), starts


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(where texts start, places, buckets) of all character n-grams, length by
    length and block by block. A gram lies within one word, with the space
    before or after it; everything in ASCII but letters counts as a space."""
    joined, starts = _characters(texts)
    for at in range(0, len(joined), _BLOCK):
        block = joined[at : at + _BLOCK + max(LENGTHS) - 1].astype(np.uint64)
        block[(block < 97) | ((block > 122) & (block < 128))] = 32
        spaces = np.cumsum(block == 32, dtype=np.int32)
        total = np.zeros(len(block), np.uint64)
        for k in range(max(LENGTHS)):
            total = total[: len(block) - k] + (block[k:] + np.uint64(7)) * _PLACE[k]
            if k + 1 in LENGTHS:
                count = min(len(total), _BLOCK)
                whole = spaces[k - 1 : k - 1 + count] == spaces[:count]  # no space but at the ends
                place = np.flatnonzero(whole)
                bucket = (total[place] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
                yield starts, at + place, bucket.astype(np.int64)


def _features(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) without repeats; ``chosen`` maps a bucket to its feature or to -1."""
    pairs, width = [np.empty(0, np.int64)], int(chosen.max(initial=0)) + 1
    for starts, place, bucket in _grams(texts):
        feature = chosen[bucket]
        hit = np.flatnonzero(feature >= 0)
        text = np.searchsorted(starts, place[hit], "right") - 1
        pairs.append(distinct(text * width + feature[hit]))
    return np.divmod(distinct(np.concatenate(pairs)), width)


@dataclass
class ToxicityModel:
    """A text scores the logistic function of the bias and the weights of the
    buckets that it has; ``chosen`` maps buckets to weights, -1 for none."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = _features(texts, self.chosen)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, self.weights[feature], len(texts)), -500, 500)))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, the toxic and the other texts of this task that have it."""
    counts = np.zeros((2, BUCKETS), np.int64)
    every = np.arange(BUCKETS)
    for batch in batches:
        for start, end in slices(batch.column(0), 1 << 20):
            toxic = batch.column(1).slice(start, end - start).to_numpy(zero_copy_only=False)
            text, bucket = _features(batch.column(0).slice(start, end - start), every)
            for label in (0, 1):
                counts[label] += np.bincount(bucket[toxic[text] == label], minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1][seen]), pa.array(counts[0][seen])], ["bucket", "toxic", "other"])


def _fit_logistic(packed: np.ndarray, values: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the bias last, of a logistic regression by Newton's method.

    ``packed`` has a bit for each text and feature, which stands for the
    feature's value. Bits are unpacked some rows at a time and summed up, so
    memory grows with the features alone."""
    size = len(values) + 1
    ridge = np.full(size, penalty)
    ridge[-1] = 1e-6
    w = np.zeros(size)
    x = np.ones((1024, size), np.float32)
    for _ in range(25):
        slope, curve = -ridge * w, np.diag(ridge)
        for start in range(0, len(y), len(x)):
            bits = packed[start : start + len(x)]
            rows = x[: len(bits)]
            np.multiply(np.unpackbits(bits, axis=1, count=size - 1), values, out=rows[:, :-1], casting="same_kind")
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope += (y[start : start + len(x)] - p) @ rows
            curve += (rows * (p * (1 - p)).astype(np.float32)[:, None]).T @ rows
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_labels: int = 20_000, max_features: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> ToxicityModel:
    """Train on the texts of ``documents`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most ``max_labels`` labelled rows are used, chosen by a hash of their id.
    Every bucket of n-grams gets the log ratio of its share among toxic and
    other texts. The ``max_features`` buckets whose ratio is surest, by its
    standard error, are scaled with it and go into a logistic regression; more
    of them fit the labels closer and new texts no better. Rows with other labels
    or none are ignored, and a document with both labels counts as toxic. If one
    class is missing, every text scores the share of toxic labels, 0 without labels.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sample = scratch.write(texts.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    classes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    none = np.full(BUCKETS, -1)
    if len(classes) < 2:
        share = float(1 in classes)
        return ToxicityModel(none, np.zeros(1), 500.0 if share else -500.0)
    counted = sample.coalesce(4).mapInArrow(_count_documents, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = F.log((F.col("toxic") + 1) / (classes[1] + 2)) - F.log((F.col("other") + 1) / (classes[0] + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    best = counted.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / error).alias("sure")).where("sure > 2")
    best = best.orderBy(F.desc("sure"), "bucket").limit(max_features).collect()
    if not best:
        return ToxicityModel(none, np.zeros(1), float(np.log(classes[1] / classes[0])))
    chosen, ratios = none.copy(), np.array([r.ratio for r in best])
    chosen[[r.bucket for r in best]] = np.arange(len(best))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0), 1 << 20):
                text, feature = _features(batch.column(0).slice(start, end - start), chosen)
                has = np.zeros((end - start, len(best)), bool)
                has[text, feature] = True
                bits = pa.array([row.tobytes() for row in np.packbits(has, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(start, end - start), bits], ["toxic", "features"])

    # a bit for each label and feature: 2.5 MB with the default bounds
    rows = sample.mapInArrow(vectors, "toxic int, features binary").toArrow()
    packed = np.frombuffer(b"".join(rows["features"].to_pylist()), np.uint8).reshape(len(rows), -1)
    *weights, bias = _fit_logistic(packed, ratios.astype(np.float32), rows["toxic"].to_numpy().astype(float))
    return ToxicityModel(chosen, np.array(weights) * ratios, float(bias))


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """The score, 0 to 1, of whole texts. NULL and empty texts score by the bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = pa.array(texts, pa.string(), from_pandas=True)
        scores = [model.score(texts.slice(start, end - start)) for start, end in slices(texts, 1 << 20)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row; predicted is 1 for scores from 0.5."""
    scored = documents.select(F.col(id_column).cast("long").alias("doc_id"), toxicity(model, text_column).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept for testing: every fifth, by a checksum of its id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % 5 == 0
