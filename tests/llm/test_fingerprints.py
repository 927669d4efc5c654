"""Fingerprints of made-up texts that share passages or don't."""

import random

import numpy as np
import pyarrow as pa

from campaignlens.llm.fingerprints import _phrases, fingerprint_documents, likeness, text_fingerprints


def words(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))


def phrase_names(text: str, levels: int) -> np.ndarray:
    symbols = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
    first = np.arange(len(symbols)) == 0
    for _ in range(levels):
        symbols, first = _phrases(symbols, first)
    return symbols


def test_a_passage_has_the_same_phrases_at_any_offset():
    r = random.Random(1)
    passage = words(r, 300)
    for levels in (1, 2, 3):
        inner = phrase_names(passage, levels)[8:-8]  # but for those that its surroundings reach
        for before in ("", "x", words(r, 7), "aaaa" * 99):
            row = phrase_names(before + passage + words(r, 9), levels)
            at = int(np.flatnonzero(row == inner[0])[0])
            assert (row[at : at + len(inner)] == inner).all()


def test_likeness_follows_the_shared_part(spark):
    r = random.Random(2)
    text, other = words(r, 800), words(r, 800)
    cases = [text, text, text[:1000] + text[1500:], text[: len(text) // 2] + other[len(other) // 2 :], other, "", None, "ab", "ab", "b" * 2_000_000]
    pairs = [(k, cases[a], cases[b]) for k, (a, b) in enumerate([(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (5, 6), (7, 8), (7, 9), (9, 9)])]
    df = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    a, b = (fingerprint_documents(df, text_column=c).withColumnRenamed("fingerprint", c) for c in "ab")
    near = [x.near for x in a.join(b, "doc_id").select("doc_id", likeness("a", "b").alias("near")).orderBy("doc_id").collect()]
    assert near[0] == near[5] == near[6] == near[8] == 1 and near[4] == 0
    assert 0.8 < near[1] < 1 and 0.3 < near[2] < 0.7 and max(near[3], near[7]) < 0.1


def test_neighbours_change_nothing(spark):
    texts = [None, "", "x", "aaaa", "a b " * 50, "ß é 😀", words(random.Random(3), 50)]
    assert text_fingerprints(pa.array(texts)) == [text_fingerprints(pa.array([t]))[0] for t in texts]
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
