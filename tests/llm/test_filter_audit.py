"""The filter audit against filters applied one after another."""

import re
from itertools import permutations

from campaignlens.llm.filter_audit import audit_filters, few_words, has_signs, repetitive, shouting
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FAILS = {
    "A": lambda text: len(WORD.findall(text)) < 4,
    "B": lambda text: 100 * len(set(WORD.findall(text))) < 50 * len(WORD.findall(text)),
    "C": lambda text: 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
    "D": lambda text: bool(re.search(r"[#$%&*|]", text)),
}


def applied_in_order(rows, labels):
    """(part, order, step): counts, by removing documents filter by filter."""
    rows = [(i, part or "", text or "") for i, text, part in rows]
    tests = {name: (lambda row, fails=fails: fails(row[2])) for name, fails in FAILS.items()}
    tests["E"] = lambda row: any(text == row[2] and i < row[0] for i, _, text in rows)
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))
    expected = {}
    for part in {p for _, p, _ in rows}:
        own = [row for row in rows if row[1] == part]
        removed_by = dict.fromkeys(tests, 0)
        for order in permutations(tests):
            left = own
            for step, name in enumerate(order, 1):
                fail = [row for row in left if tests[name](row)]
                left = [row for row in left if not tests[name](row)]
                removed_by[name] += len(fail)
                alone = [row for row in own if [n for n in tests if tests[n](row)] == [name]]
                failing = sum(tests[name](row) for row in own)
                expected[part, "".join(order), step] = [len(left), len(fail), failing - len(fail), len(alone), sum(r[0] in good for r in fail), sum(r[0] in toxic for r in fail)]
        for order in permutations(tests):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(removed_by[name])
    return expected


def test_counts_equal_filters_applied_in_every_order(spark):
    texts = ["one two three four", "one two three four", "a a a a a a", "BIG words stand here now", "costs 5$ each day or so", " a\tb\x0bc d e ", None, "", "", "x y", "é # X", "one two three four"]
    rows = [(i, text, (None, "web", "books")[i % 3]) for i, text in enumerate(texts)]
    rows += [rows[0], (20, "x y " * 3000, "web")]  # a repeated row and a long text
    labels = [(0, 1, 0), (1, 1, 1), (2, None, 1), (8, 1, None), (9, 0, 0), (9, 1, 0), (99, 1, 1)]
    text = F.col("text")
    failures = {"A": few_words(text, 4), "B": repetitive(text), "C": shouting(text), "D": has_signs(text)}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"hash": F.lit("x"), "part": F.lit("y")})
    got = audit_filters(df, failures, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), repeats="E").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == applied_in_order(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_a_table_without_rows_has_no_parts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(empty, {"A": few_words(F.col("text"))}).count() == 0
