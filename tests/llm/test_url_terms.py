"""Terms in page addresses, against a search word by word."""

import random
import re
from urllib.parse import quote, unquote

from campaignlens.llm.url_filter import Rule, judge_urls, read_terms


def test_terms_equal_a_search_word_by_word(spark):
    r, terms = random.Random(2), read_terms()
    words = [*terms["strict"], *terms["soft"], *"news garden shop windows Gratisprobe essex 2024 straße".split()]
    part = lambda: quote(r.choice(words).upper() if r.random() < 0.2 else r.choice(words))
    urls = ["https://site.example/" + "".join(part() + r.choice(["/", "-", "_", "", "%20", "."]) for _ in range(r.randrange(1, 4))) for _ in range(600)]
    urls += [None, "", "no address", "https://site.example/%ff%zz%", "https://site.example/" + "a" * 100_000 + "/casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = set()
    for row in judge_urls(pages).collect():
        text = set(re.findall(r"[^\W_]+", unquote(urls[row.page_id] or "").lower()))
        assert row.strict_terms == sorted(text & set(terms["strict"])) and row.soft_terms == sorted(text & set(terms["soft"]))
        assert row.verdict == ("block" if row.strict_terms or len(row.soft_terms) > 1 else "allow")
        verdicts.add(row.verdict)
    assert verdicts == {"allow", "block"}


def test_terms_come_from_a_file(spark, tmp_path):
    (tmp_path / "terms.csv").write_text("kind,term\nstrict,Bad\nsoft,odd\n", encoding="utf-8")
    terms = read_terms(tmp_path / "terms.csv")
    pages = spark.createDataFrame([(1, "http://a.example/bad"), (2, "http://a.example/casino"), (3, "http://b.example/bad")], "page_id long, url string")
    judged = judge_urls(pages, [Rule("b.example", "/", "allow")], strict_terms=terms["strict"], soft_terms=terms["soft"])
    assert {row.page_id: row.verdict for row in judged.collect()} == {1: "block", 2: "allow", 3: "allow"}
