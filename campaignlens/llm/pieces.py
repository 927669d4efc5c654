"""SentencePiece encoding and decoding through a table of distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.words import slices

MARK = "▁"  # stands for a space inside pieces
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


def _check(model: sentencepiece.SentencePieceProcessor) -> None:
    """Words can be encoded alone only if no piece runs on into the next word
    and the model leaves the text as it is."""
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces that cross the start of a word")
    probe = "  ﬁ a  Ａ\t "
    if model.decode(model.encode(probe)) != probe:
        raise ValueError("the model normalises text, so words can't be encoded alone")


class WordTable:
    """Ids and decoded text of every distinct marked word seen so far. It starts
    anew once it holds ``limit`` ids, so its memory is bounded."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, limit: int = 1_000_000):
        self._model, self._limit = model, limit
        # a space at the end of a text is a word of its own, which only shows after another one
        self._last_space = model.encode("a ")[len(model.encode("a")) :]
        self._clear()

    def _clear(self) -> None:
        self._row: dict[str, int] = {}
        self._ids = np.empty(1 << 16, np.int32)
        self._ends = [0]
        self._decoded: list[str] = []

    def _learn(self, words: list[str]) -> None:
        if self._ends[-1] > self._limit:
            self._clear()
        new = list(set(words).difference(self._row))
        encoded = self._model.encode([w[1:] for w in new], num_threads=1)  # the model adds the first mark itself
        encoded = [ids if word != MARK else self._last_space for word, ids in zip(new, encoded)]
        self._decoded += [" " + text for text in self._model.decode(encoded, num_threads=1)] if new else []
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32)
        start = self._ends[-1]
        if start + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], np.empty(start + 2 * len(flat), np.int32)])
        self._ids[start : start + len(flat)] = flat
        for word, ids in zip(new, encoded):
            self._row[word] = len(self._ends) - 1
            self._ends.append(self._ends[-1] + len(ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """(ids of all texts, where each text's ids end, decoded texts)."""
        split = [_CHUNK.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = [w for chunks in split for w in chunks]
        self._learn(words)
        rows = np.fromiter(map(self._row.__getitem__, words), np.int64, len(words))
        ends = np.array(self._ends)
        counts = ends[rows + 1] - ends[rows]
        after = np.cumsum(counts)
        ids = self._ids[np.repeat(ends[rows] - after + counts, counts) + np.arange(after[-1] if len(after) else 0)]
        text_ends = np.append(0, after)[np.cumsum([len(chunks) for chunks in split], dtype=np.int64)] if split else after
        pieces = map(self._decoded.__getitem__, rows.tolist())
        decoded = ["".join(islice(pieces, len(chunks)))[1:] for chunks in split]
        return ids, text_ends, decoded


def encode_documents(documents: DataFrame, model_file: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids array<int>, decoded): each whole text as the SentencePiece
    model encodes it, without begin or end ids, and decoded back.

    Pieces cannot cross the start of a word, so a text's ids are those of its
    marked words in a row. Each task encodes a distinct word once and puts the
    ids together by position. Models with crossing pieces or with their own
    normalisation are refused. NULL and empty texts give no ids and an empty
    text. Repeated rows come back as often as they went in; other columns are
    left out. The file is read where this function is called, not by tasks.
    """
    proto = Path(model_file).read_bytes()
    _check(sentencepiece.SentencePieceProcessor(model_proto=proto))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(sentencepiece.SentencePieceProcessor(model_proto=proto))
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, end - start)
                ids, ends, decoded = table.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
