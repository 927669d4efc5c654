"""What each filter of a corpus removes, alone and behind the others."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.sources.workspace import Scratch

_WHITE_SPACE = " \t\n\x0b\f\r"


def few_words(text: Column, least: int = 200) -> Column:
    return _counts(text, lambda words, distinct: words < least)


def repetitive(text: Column, percent: int = 50) -> Column:
    """Whether the different words are under ``percent`` of all words."""
    return _counts(text, lambda words, distinct: 100 * distinct < percent * words)


def _counts(text: Column, test) -> Column:
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    none = trimmed == ""
    return test(F.when(none, 0).otherwise(F.size(words)), F.when(none, 0).otherwise(F.size(F.array_distinct(words))))


def shouting(text: Column, percent: int = 2) -> Column:
    """Whether capitals A to Z are over ``percent`` of the characters."""
    return 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > percent * F.length(text)


def has_signs(text: Column, signs: str = "#$%&*|") -> Column:
    return text.rlike("[" + "".join("\\" + s for s in signs) + "]")


def _repeats(texts: DataFrame, hashes: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, hash, part) of rows whose text a row with a smaller doc_id has too.

    Only texts whose hash comes more than once are compared. They are found by a
    shuffled join at any size, as their number grows with the corpus. Each
    different text meets the others as one row, its smallest doc_id, which
    tasks find before any shuffle. So a text with very many copies costs one
    pass over them, and the join can be split where one text fills it."""
    again = hashes.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("hash")
    candidates = scratch.write(texts.join(again.hint("merge"), "hash", "left_semi"))
    first = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("smaller"))
    same = (F.col("t.hash") == F.col("f.hash")) & (F.col("t.text") == F.col("f.text")) & (F.col("f.smaller") < F.col("t.doc_id"))
    return candidates.alias("t").join(first.alias("f"), same, "left_semi").select("doc_id", "hash", "part")


def audit_filters(
    documents: DataFrame,
    failures: Mapping[str, Column],
    labels: DataFrame | None = None,
    *,
    repeats: str = "repeats",
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Apply filters in every order and count what each of them does.

    ``failures`` names the filters, each with the condition on column ``text``
    under which a document fails it. One more filter, called as ``repeats``
    says, removes documents whose text one with a smaller doc_id has too, in any
    part and whether that one is kept or not. ``labels`` holds doc_id,
    quality and toxic.

    Returns one row for each part, order (the names in a row) and step:
    part, filter_order, step, kept after the step, removed by it, redundant
    (failing its filter but removed before), unique_fails (failing this filter
    alone), good_lost and toxic_lost (removed with label quality 1, toxic 1), and
    shapley, what its filter removes in all orders together.

    NULL texts and parts count as empty. Rows that repeat a doc_id are documents of
    their own and no repeats of each other; a document is good or toxic if any
    of its labels says so. Other columns are ignored, texts may have any
    length, and a table without rows gives none. Documents shrink to one row for
    each part and combination of failed filters, so no order reads them again.
    """
    scratch = Scratch(documents.sparkSession, "filter-audit")
    names = [*failures, repeats]
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    failed = sum((F.when(condition, 1 << k).otherwise(0) for k, condition in enumerate(failures.values())), F.lit(0))
    judged = scratch.write(texts.select("doc_id", "hash", "part", failed.alias("failed")))
    marked = _repeats(texts, judged, scratch).select("doc_id", "hash", "part", F.lit(1 << len(failures)).alias("failed"), F.lit(0).alias("rows"))
    # rows with the same id and text are the same to every filter
    united = judged.withColumn("rows", F.lit(1)).unionByName(marked).groupBy("doc_id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    if labels is None:
        united = united.withColumns({"good": F.lit(False), "toxic": F.lit(False)})
    else:
        of_label = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False))
        known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").groupBy("doc_id").agg(of_label("quality").alias("good"), of_label("toxic").alias("toxic"))
        united = united.join(known, "doc_id", "left")
    count = lambda which: F.sum(F.when(which, F.col("rows")).otherwise(0)).alias
    combined = united.groupBy("part", "failed").agg(F.sum("rows").alias("n"), count(F.col("good"))("good"), count(F.col("toxic"))("toxic"))
    groups = combined.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))  # one for each combination at most
    return _steps(groups, names)


def _steps(groups: DataFrame, names: list[str]) -> DataFrame:
    orders = [F.struct(F.lit("".join(names[k] for k in order)).alias("filter_order"), F.array(*(F.lit(1 << k) for k in order)).alias("bits")) for order in permutations(range(len(names)))]
    steps = groups.select("part", "groups", F.explode(F.array(*orders)).alias("o")).select("part", "groups", "o.filter_order", "o.bits", F.posexplode("o.bits").alias("at", "own"))
    steps = steps.withColumn("earlier", F.aggregate(F.slice("bits", 1, F.col("at")), F.lit(0), lambda total, bit: total.bitwiseOR(bit)))

    def total(test, value=lambda g: g.n) -> Column:
        return F.aggregate(F.filter("groups", test), F.lit(0).cast("long"), lambda so_far, g: so_far + value(g))

    here = lambda g: (g.failed.bitwiseAND(F.col("own")) != 0) & (g.failed.bitwiseAND(F.col("earlier")) == 0)
    # a filter removes a document in those orders in which it comes before the others that the document fails
    share = lambda g: (g.n * factorial(len(names)) / F.bit_count(g.failed)).cast("long")
    return steps.select(
        "part",
        "filter_order",
        (F.col("at") + 1).alias("step"),
        total(lambda g: g.failed.bitwiseAND(F.col("earlier").bitwiseOR(F.col("own"))) == 0).alias("kept"),
        total(here).alias("removed"),
        total(lambda g: (g.failed.bitwiseAND(F.col("own")) != 0) & (g.failed.bitwiseAND(F.col("earlier")) != 0)).alias("redundant"),
        total(lambda g: g.failed == F.col("own")).alias("unique_fails"),
        total(here, lambda g: g.good).alias("good_lost"),
        total(here, lambda g: g.toxic).alias("toxic_lost"),
        total(lambda g: g.failed.bitwiseAND(F.col("own")) != 0, share).alias("shapley"),
    )
