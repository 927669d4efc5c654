"""Fingerprints of documents from phrases that don't depend on their place.

Locally consistent parsing cuts a text into phrases by looking at a few
neighbours of each symbol only. Phrases get names, and the row of names is cut
again, level by level. Wherever a long enough passage stands, its inner phrases
and their names are the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.words import mix, slices, text_bytes

#: Each level makes phrases about three times as long; at the third they span some words.
LEVELS = 3
#: A fingerprint holds one byte for each of so many permutations of phrase names.
SLOTS = 64

_RANDOM = np.random.default_rng(17)
_MULTIPLY = _RANDOM.integers(0, 2**63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _RANDOM.integers(0, 2**64, SLOTS, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: label every symbol with the lowest bit in
    which it differs from the one before, and that bit's value. Neighbours that
    differ still do, but labels need only the logarithm of the bits."""
    one = symbols.dtype.type(1)
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = symbols[first] ^ one
    apart = symbols ^ before
    bit = np.minimum(np.bitwise_count((apart & (~apart + one)) - one), 8 * symbols.itemsize - 1).astype(symbols.dtype)
    return (bit * 2 + ((symbols >> bit) & one)).astype(np.uint8)


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases in a row of symbols, and which of them open a text.

    A run of one symbol becomes a symbol of its own, so that neighbours differ.
    After four tosses there are six labels; a phrase begins at every label that
    is larger than both neighbours', so it has 12 symbols at most."""
    fresh = first.copy()
    fresh[1:] |= symbols[1:] != symbols[:-1]
    starts = np.flatnonzero(fresh)
    length = np.diff(starts, append=len(symbols))
    symbols, first = symbols[starts], first[starts]
    runs = length > 1
    symbols[runs] = mix(symbols[runs] + length[runs].astype(np.uint64) * _PLACE[-1])
    label = symbols
    for _ in range(4):
        label = _toss(label, first)
    begins = first.copy()
    begins[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[2:]
    starts = np.flatnonzero(begins)
    length = np.diff(starts, append=len(symbols))
    place = np.arange(len(symbols)) - np.repeat(starts, length)
    return mix(np.add.reduceat(symbols * _PLACE[place & 63], starts) + length.astype(np.uint64)), first[starts]


def text_fingerprints(texts: pa.Array, levels: int = LEVELS) -> list[str]:
    """A fingerprint in hexadecimal for every text, empty for those without characters."""
    data, offsets = text_bytes(texts)
    full = np.flatnonzero(np.diff(offsets))
    found = [""] * len(texts)
    if not len(full):
        return found
    symbols = data[offsets[0] : offsets[-1]].astype(np.uint64)
    first = np.zeros(len(symbols), bool)
    first[offsets[full] - offsets[0]] = True
    for _ in range(levels):
        symbols, first = _phrases(symbols, first)
    starts = np.flatnonzero(first)
    slots = np.empty((len(full), SLOTS), np.uint8)
    for k in range(SLOTS):
        slots[:, k] = np.minimum.reduceat((symbols ^ _FLIP[k]) * _MULTIPLY[k], starts) * _PLACE[0] >> np.uint64(56)
    packed = slots.tobytes().hex()
    for k, text in enumerate(full):
        found[text] = packed[2 * SLOTS * k : 2 * SLOTS * (k + 1)]
    return found


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of whole texts, however long.

    Equal texts have equal fingerprints. Texts that share passages, at whatever
    places, share most of those passages' phrases, and ``likeness`` tells how
    many. NULL and empty texts have the empty fingerprint."""

    @F.pandas_udf("string")
    def find(texts: pd.Series) -> pd.Series:
        texts = pa.array(texts, pa.string(), from_pandas=True)
        return pd.Series([f for start, end in slices(texts, 1 << 18) for f in text_fingerprints(texts.slice(start, end - start))], dtype=object)

    return find(text)


def fingerprint_documents(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row, without a shuffle. Rows come back as
    often as they went in, other columns are left out, and an empty table gives
    an empty result."""
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(text_column).alias("fingerprint"))


def likeness(left: str | Column, right: str | Column) -> Column:
    """The share of phrases, 0 to 1, that two texts have in common by their
    fingerprints. Two empty fingerprints are alike, an empty one and another are
    not, and NULL counts as empty."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = a.fillna(""), b.fillna("")
        shared = (a == b).to_numpy(float)
        both = np.flatnonzero((a != b) & (a != "") & (b != ""))
        if len(both):
            x, y = (np.frombuffer(bytes.fromhex("".join(s.iloc[both])), np.uint8).reshape(len(both), SLOTS) for s in (a, b))
            # of slots that differ, one in 256 agrees by chance
            overlap = np.clip(((x == y).mean(1) - 1 / 256) / (1 - 1 / 256), 0, 1)
            shared[both] = 2 * overlap / (1 + overlap)
        return pd.Series(shared)

    return compare(left, right)
