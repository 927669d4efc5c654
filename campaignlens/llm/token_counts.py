"""Token counts of whole documents, attributed to their sections."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged, as the rank files expect it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space than the pattern's look-ahead can take, but for their last character.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
COUNTS = "doc_id long, n_tokens long, outside long, sections array<struct<start: long, end: long, tokens: long>>"


def read_ranks(rank_file: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())}


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. The pattern keeps a run of white space in one piece, without
    its last character if text follows, so long runs can be merged on their own."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += encoding.encode_ordinary(text[at : blank.start()]) + encoding._encode_single_piece(text[blank.start() : end])
        at = end
    return np.array(ids + encoding.encode_ordinary(text[at:]), np.int64)


def line_sections(text: str) -> np.ndarray:
    """(start, end) of all lines, each with its line feed."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(characters == 10) + 1
    if len(characters) and (not len(ends) or ends[-1] < len(characters)):
        ends = np.append(ends, len(characters))
    return np.stack([np.append(0, ends[:-1])[: len(ends)], ends], 1)


def token_starts(text: str, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The character in which each token begins. The tokens' bytes in a row are
    the text's, so their sizes add up to offsets; ``sizes`` is by id."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    starts = np.cumsum(sizes[ids])
    return character[starts - sizes[ids]]


def count_tokens(documents: DataFrame, rank_file: str, *, id_column: str = "doc_id", text_column: str = "text", sections_column: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, outside, sections) for every row.

    Each whole text is encoded once, by the byte pairs in ``rank_file``. A token
    belongs to every section in which its first character lies, so one that
    crosses a boundary counts for the section it begins in, and sections that
    don't overlap and cover the text add up to n_tokens. ``sections_column``
    names an array of (start, end) in characters, the end exclusive; without it
    the sections are the lines, each with its line feed. A NULL array counts as
    empty, and bounds beyond the text are allowed. ``outside`` counts tokens that
    begin in no section. NULL and empty texts have no tokens. Rows come back as
    often as they went in.
    """
    ranks = read_ranks(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            totals, outside, ends, bounds, counts = [], [], [0], [], []
            for k, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                starts = token_starts(text, encode(encoding, text), sizes)
                if sections_column is None:
                    own = line_sections(text)
                else:
                    own = np.array([(s["start"] or 0, s["end"] or 0) for s in batch.column(2)[k].as_py() or () if s], np.int64).reshape(-1, 2)
                first, last = np.searchsorted(starts, own[:, 0]), np.searchsorted(starts, own[:, 1])
                last = np.maximum(first, last)
                cover = np.cumsum(np.bincount(first, minlength=len(starts) + 1) - np.bincount(last, minlength=len(starts) + 1))
                totals.append(len(starts))
                outside.append(int((cover[: len(starts)] == 0).sum()))
                ends.append(ends[-1] + len(own))
                bounds.append(own)
                counts.append(last - first)
            bounds = np.concatenate(bounds) if bounds else np.empty((0, 2), np.int64)
            counts = np.concatenate(counts) if counts else np.empty(0, np.int64)
            sections = pa.StructArray.from_arrays([pa.array(bounds[:, 0].astype(np.int64)), pa.array(bounds[:, 1].astype(np.int64)), pa.array(counts.astype(np.int64))], ["start", "end", "tokens"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(outside, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sections)],
                ["doc_id", "n_tokens", "outside", "sections"],
            )

    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")]
    if sections_column is not None:
        pairs = F.transform(sections_column, lambda s: F.struct(s.start.cast("long").alias("start"), s.end.cast("long").alias("end")))
        columns.append(pairs.alias("sections"))
    return documents.select(*columns).mapInArrow(run, COUNTS)
