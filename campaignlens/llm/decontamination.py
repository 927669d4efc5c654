"""Search of training documents for passages of benchmark items."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.words import PUNCTUATION, distinct, hash_shingles, hash_words, slices

#: BM25's usual saturation of repeated words and weight of a text's length.
K1, B = 1.2, 0.75
#: Parts of items whose postings share one upper bound, and the most groups of such
#: blocks, which every passage gets a bound for.
BLOCK, GROUPS = 8, 64
#: Items are cut into parts of this many words; a passage is two strides long,
#: so every part that a document holds lies whole in some passage.
STRIDE = 64
SHINGLE = 5

FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _in_order(section: np.ndarray, passage: np.ndarray) -> float:
    """Share of the section's words that stay when it is edited, word by word,
    into the stretch of the passage that is nearest to it."""
    place = np.arange(len(passage) + 1)
    edits = np.zeros(len(place), np.int64)  # the stretch can start anywhere
    for k, word in enumerate(section):
        changed = np.append(k + 1, np.minimum(edits[:-1] + (passage != word), edits[1:] + 1))
        edits = np.minimum.accumulate(changed - place) + place
    return float(len(section) - edits.min()) / len(section)


def _overlap(item: np.ndarray, start: int, end: int, passage: np.ndarray, context: int) -> float | None:
    """How much of a section, the words from ``start`` to ``end`` of the item,
    stands in the passage: the share of its five-word shingles, in any order, or
    of its words in their order, whichever is higher. None without words.

    A changed word costs five shingles but only one word in order. Sections under
    ``context`` words are put in order with the words beside them, up to that
    number, so that one change weighs less. A section of a single word has to be
    there: without it, nothing of the section is."""
    section = item[start:end]
    if not len(section):
        return None
    size = min(SHINGLE, len(section))
    own = distinct(hash_shingles(section, size))
    share = float(np.isin(own, hash_shingles(passage, size)).mean()) if len(passage) >= size else 0.0
    if share < 1 < len(section):
        share = max(share, _in_order(item[max(0, min(start, end - context)) : max(end, start + context)], passage))
    return share


def _runs(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of all half-open ranges, one range after another."""
    counts = last - first
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _look_up(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """The values of ``sought`` among sorted keys; 0 for those that are not there."""
    place = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[place] == sought, values[place], 0.0)


class ItemIndex:
    """Inverted BM25 index of item parts, searched by block-max WAND.

    Every weight is divided by the part's score against itself, so a passage
    that holds all its words scores 1. Each term knows its largest weight, and
    each block of ``BLOCK`` parts the largest of the term within it. Parts that can't
    reach the threshold by these bounds are skipped without a look at their
    postings. Blocks keep their size however many items there are; bounds of whole
    groups of blocks say first where a search is worth its while.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]]):
        self.item_ids, self.sections, parts = [], [], []
        texts = pa.array([t for _, q, a in items for t in (q, a)], pa.string())
        words, at = hash_words(pc.utf8_lower(texts), PUNCTUATION)
        for k, (item_id, _, _) in enumerate(items):
            question, answer = words[at[2 * k] : at[2 * k + 1]], words[at[2 * k + 1] : at[2 * k + 2]]
            both = np.concatenate([question, answer])
            count = -(-len(both) // STRIDE)
            for start, end in zip(*(np.linspace(0, len(both), count + 1).astype(int)[s] for s in (slice(None, -1), slice(1, None)))) if count else ():
                self.item_ids.append(item_id)
                self.sections.append((both, len(question), start, end))
                parts.append(np.unique(both[start:end], return_counts=True))
        n = len(parts)
        lengths = np.array([c.sum() for _, c in parts], float)
        self.terms, term, df = np.unique(np.concatenate([t for t, _ in parts]) if n else np.empty(0, np.uint64), return_inverse=True, return_counts=True)
        part = np.repeat(np.arange(n), [len(t) for t, _ in parts])
        count = np.concatenate([c for _, c in parts]) if n else np.empty(0)
        weight = np.log1p((n - df + 0.5) / (df + 0.5))[term] * count * (K1 + 1)
        weight /= count + K1 * (1 - B + B * (lengths / lengths.mean())[part]) if n else 1
        weight /= np.bincount(part, weight, n)[part] if n else 1
        order = np.lexsort((part, term))
        self._weights, term, part = weight[order], term[order], part[order]
        # postings by term and part, in one sorted array of numbers
        self._width = -(-(n + 1) // BLOCK) * BLOCK
        self._postings = term * self._width + part
        self._first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self._group = -(-self._width // BLOCK // GROUPS) * BLOCK  # parts in a group
        self._group_bounds = np.zeros((len(self.terms), -(-self._width // self._group)), np.float32)
        np.maximum.at(self._group_bounds, (term, part // self._group), (self._weights * (1 + 1e-6)).astype(np.float32))
        starts = np.flatnonzero(np.diff(self._postings // BLOCK, prepend=-1))
        self._blocks = self._postings[starts] // BLOCK
        self._block_bounds = np.maximum.reduceat(self._weights, starts) if n else np.empty(0)

    def _seek(self, term: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Each term's first part from ``part`` on; past all parts if there is none."""
        place = np.searchsorted(self._postings, term * self._width + part)
        there = place < self._first[term + 1]
        return np.where(there, self._postings[np.where(there, place, 0)] % self._width, self._width)

    def _wand(self, query: np.ndarray, term: np.ndarray, group: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, part, score) of all parts that score at least ``threshold``,
        for many queries at once, each given by its different terms and the
        group of blocks to search.

        Every term of a query points at its next posting. In the order of these,
        the pivot is the part where the terms' bounds first add up to the
        threshold; no earlier part can reach it. If the bounds of the pivot's block
        do so too, it is scored, else the terms move past the block or to the next
        term's posting, whichever is nearer."""
        least = threshold - 1e-6  # sums of bounds are rounded
        part, bound = self._seek(term, group * self._group), self._group_bounds[term, group]
        end = np.minimum((group + 1) * self._group, self._width)
        inside = part < end
        query, term, part, end, bound = (a[inside] for a in (query, term, part, end, bound))
        while len(query):
            order = np.argsort(query * self._width + part)
            query, term, part, end, bound = (a[order] for a in (query, term, part, end, bound))
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            sizes = np.diff(starts, append=len(query))
            so_far = np.cumsum(bound, dtype=float)
            so_far -= np.repeat(so_far[starts] - bound[starts], sizes)
            pivot = np.minimum.reduceat(np.where(so_far >= least, np.arange(len(query)), len(query)), starts)
            live = pivot < len(query)
            if not live.any():
                return
            kept, sizes, goal = np.repeat(live, sizes), sizes[live], part[pivot[live]]
            query, term, part, end, bound = (a[kept] for a in (query, term, part, end, bound))
            owner = np.repeat(np.arange(len(goal)), sizes)
            ahead = np.flatnonzero(part <= goal[owner])
            own, sought = owner[ahead], term[ahead] * self._width + goal[owner[ahead]]
            near = np.bincount(own, _look_up(self._blocks, self._block_bounds, sought // BLOCK), len(goal)) >= least
            scored = near[own]
            score = np.bincount(own[scored], _look_up(self._postings, self._weights, sought[scored]), len(goal))
            if len(hits := np.flatnonzero(score >= threshold)):
                yield query[np.cumsum(sizes)[hits] - 1], goal[hits], score[hits]
            later = np.minimum.reduceat(np.where(part > goal[owner], part, self._width), np.cumsum(sizes) - sizes)
            target = np.where(near, goal + 1, np.minimum((goal // BLOCK + 1) * BLOCK, later))
            part[ahead] = self._seek(term[ahead], target[own])
            inside = part < end
            query, term, part, end, bound = (a[inside] for a in (query, term, part, end, bound))

    def search(self, words: np.ndarray, at: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """(text, part, score, words) of all passages that score at least
        ``threshold``; ``at`` says where each text's words start. Around a part
        of a longer item stand the words that would hold all of it."""
        if not len(self.terms) or not len(words):
            return
        lengths = np.diff(at)
        strides = -(-lengths // STRIDE)
        first_stride = np.cumsum(strides) - strides
        text = np.repeat(np.arange(len(lengths)), lengths)
        stride = first_stride[text] + (np.arange(len(words)) - at[text]) // STRIDE
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        pairs = distinct(stride[known] * len(self.terms) + term[known])
        stride, term = np.divmod(pairs, len(self.terms))
        total = int(strides.sum())
        starts = np.searchsorted(stride, np.arange(total + 1))
        bound = np.zeros((total, self._group_bounds.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            bound[full] = np.add.reduceat(self._group_bounds[term], starts[full])
        owner = np.repeat(np.arange(len(lengths)), strides)
        joined = np.append(owner[1:] == owner[:-1], False)  # the next stride belongs to the same text
        bound[joined] += bound[1:][joined[:-1]]
        near, group = np.nonzero(bound >= threshold - 1e-6)
        ends = starts[near + 1 + joined[near]]
        query = np.repeat(np.arange(len(near)), ends - starts[near])
        own = distinct(query * len(self.terms) + term[_runs(starts[near], ends)])  # two strides can share terms
        query, own = np.divmod(own, len(self.terms))
        for found in self._wand(query, own, group[query], threshold):
            for q, part, score in zip(*found):
                k = near[q]
                both, _, start, end = self.sections[part]
                spare = (len(both) - end + start) // 8  # for words that were added
                begin = at[owner[k]] + (k - first_stride[owner[k]]) * STRIDE
                begin, stop = begin - start - spare, begin + 2 * STRIDE + len(both) - end + spare
                yield int(owner[k]), int(part), float(score), words[max(begin, at[owner[k]]) : min(stop, at[owner[k] + 1])]


def _finder(index: ItemIndex, threshold: float, overlap: float):
    # the fewest words that still hold ``overlap`` of themselves when one is changed
    context = math.ceil(1 / (1 - overlap) - 1e-9) if overlap < 1 else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                ids, texts = (c.slice(start, end - start) for c in batch.columns)
                words, at = hash_words(pc.utf8_lower(texts), PUNCTUATION)
                found = []
                for text, part, score, passage in index.search(words, at, threshold):
                    own, cut, *_ = index.sections[part]
                    question, answer = _overlap(own, 0, cut, passage, context), _overlap(own, cut, len(own), passage, context)
                    if all(share is None or share >= overlap for share in (question, answer)):
                        found.append((ids[text].as_py(), index.item_ids[part], score, question, answer))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                columns = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def find_benchmark_passages(
    documents: DataFrame,
    items: DataFrame,
    *,
    threshold: float = 0.7,
    overlap: float = 0.8,
    shard_chars: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every
    document that holds a benchmark item of (item_id, question, answer).

    Each passage of every document is a query against a BM25 index of the
    items. All items that score ``threshold`` of their own best score are
    looked at again: at least ``overlap`` of the question, and of the answer if
    it has one, must stand in the passage, as five-word shingles or as words in
    order. So one changed word hides neither, however short they are, unless it
    is all there is. Words are runs of letters and digits in lower case, so
    changed case and added signs hide nothing. Items over 64 words are searched
    for in parts, and the whole item must stand around a part that is found.

    The index goes to all tasks, so one index holds ``shard_chars`` characters of
    items or so; more items are dealt into several, and documents are read
    once for each. Documents and items without words are never found. Repeated
    rows give one result; the best score counts. NULL ids are kept as NULL.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    size = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    shards = -(-size // shard_chars) or 1
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = []
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard)
        index = ItemIndex(sorted((tuple(r) for r in own.distinct().collect()), key=lambda r: (r[0] is None, r[0], r[1] or "", r[2] or "")))
        if len(index.terms):
            found.append(texts.mapInArrow(_finder(index, threshold, overlap), FOUND))
    if not found:
        return spark.createDataFrame([], FOUND)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
