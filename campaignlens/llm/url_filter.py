"""Page filter on URLs: listed rules first, then a vocabulary of telling words."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in English, French, German and Spanish: a strict one rejects a page by itself.
TERMS = Path(__file__).with_name("url_terms.csv")


def read_terms(path: str | Path = TERMS) -> dict[str, list[str]]:
    """The ``strict`` and the ``soft`` terms of a CSV file with columns kind and term."""
    terms: dict[str, list[str]] = {"strict": [], "soft": []}
    with open(path, encoding="utf-8", newline="") as file:
        for row in csv.DictReader(file):
            terms[row["kind"]].append(row["term"].lower())
    return terms


class Rule(NamedTuple):
    host: str  # fits this host and its subdomains
    path: str  # fits paths that start with this
    verdict: str  # allow or block


_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path); both empty without a ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class Judge:
    """Looks up rules by the host's suffixes and finds all terms in one pass."""

    def __init__(self, rules: Iterable[Rule], strict: Iterable[str], soft: Iterable[str], soft_hits: int):
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host, []).append(rule)
        self._soft_hits = soft_hits
        self._terms = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                self._terms.add_word(term, (kind, term))
        self._terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        labels = host.split(".")
        suffixes = (".".join(labels[k:]) for k in range(len(labels)))
        fits = [r for s in suffixes for r in self._rules.get(s, ()) if path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path), default=None)

    def terms(self, url: str) -> tuple[set[str], set[str]]:
        """Distinct strict and soft terms that stand as words of their own."""
        found: dict[str, set[str]] = {"strict": set(), "soft": set()}
        if len(self._terms):
            for last, (kind, term) in self._terms.iter(url):
                first = last - len(term)
                if not url[last + 1 : last + 2].isalnum() and not (first >= 0 and url[first].isalnum()):
                    found[kind].add(term)
        return found["strict"], found["soft"]

    def __call__(self, url: str | None) -> tuple[str, str, str | None, str, list[str], list[str]]:
        host, path = split_url(url)
        rule = self.rule(host, path)
        strict, soft = self.terms(unquote(url or "").lower())
        rejected = bool(strict) or len(soft) >= self._soft_hits
        verdict = rule.verdict if rule else "block" if rejected else "allow"
        return host, path, rule and rule.host + rule.path, verdict, sorted(strict), sorted(soft)


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    *,
    strict_terms: Iterable[str] | None = None,
    soft_terms: Iterable[str] | None = None,
    soft_hits: int = 2,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_terms, soft_terms) per row.

    The longest rule whose host and path fit decides. Without one, a page is
    blocked if its URL, in lower case and without percent signs' codes, holds one
    strict term or ``soft_hits`` different soft terms, each between characters
    that are no letters or digits. :func:`read_terms` reads terms from a file;
    without any, those of the library count. Of two rules of equal length that
    fit, the first decides. Rules and terms are short lists kept by hand; they go
    to every task. A NULL URL, or one without ``://``, has an empty host and path; its
    text is still searched for terms. Rows are kept as often as they come.
    """
    listed = read_terms()
    rules = list(rules)
    strict = listed["strict"] if strict_terms is None else list(strict_terms)
    soft = listed["soft"] if soft_terms is None else list(soft_terms)
    kinds = pa.schema(
        [("page_id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule", "verdict")), *((c, pa.list_(pa.string())) for c in ("strict_terms", "soft_terms"))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(rules, strict, soft, soft_hits)
        for batch in batches:
            judged = [judge(url) for url in batch.column(1).to_pylist()]
            columns = zip(*judged) if judged else [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k.type) for c, k in zip(columns, list(kinds)[1:]))], schema=kinds)

    urls = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"))
    return urls.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
