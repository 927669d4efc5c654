"""Secrets in texts: known forms by pattern, others by tests of randomness.

Everything here is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.sources.workspace import Scratch

#: Kind, pattern with the secret as the group, and its least length. The order
#: is that of spans that start together.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM = "random"
#: Long runs of characters that encodings of bytes use, as a whole.
CANDIDATE = r"([A-Za-z0-9+/_-]{20,}+)"
#: Encodings by what their texts look like, the narrowest first, with their alphabets.
ENCODINGS = (
    ("^[0-9]+$", ""),  # numbers are no secrets
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^(?=.*[0-9])[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),  # without a digit, most are words
    ("^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("^(?=.*[0-9])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"

_PLACES = """aggregate(
  arrays_zip({0}.gaps, {0}.hits, {0}.secrets),
  named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,value:string>>)),
  (acc, x) -> named_struct(
    'at', acc.at + x.gaps + coalesce(length(x.hits), 0),
    'spans', if(length(x.secrets) >= {1},
      concat(acc.spans, array(named_struct('start', acc.at + x.gaps, 'end', acc.at + x.gaps + length(x.hits), 'value', x.secrets))),
      acc.spans)),
  acc -> acc.spans)"""


def _matches(texts: DataFrame) -> DataFrame:
    """Replace the text by a column per kind: its matches, the secrets in them,
    and the lengths of the text between them; NULL where there can be none."""
    # cheap tests first: only kind assign can match a text without a long run
    named, long_run = F.lower("text").rlike("passw|secret|token|api"), F.col("text").rlike(CANDIDATE)
    kinds = {}
    for kind, pattern in (*(p[:2] for p in PATTERNS), (RANDOM, CANDIDATE)):
        parts = F.struct(
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hits"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(1)).alias("secrets"),
            F.transform(F.split("text", pattern), F.length).alias("gaps"),
        )
        kinds[kind] = F.when(named if kind == "assign" else long_run, parts)
    return texts.withColumns(kinds).drop("text")


def _places(matches: DataFrame) -> DataFrame:
    """Turn every kind's matches into its spans: start, end and the secret.

    Matches are found from the left without overlaps. The text between them
    says where they are, as Spark's functions return no positions."""
    none = "cast(array() as array<struct<start:int,end:int,value:string>>)"
    least = {kind: n for kind, _, n in PATTERNS} | {RANDOM: 20}
    return matches.withColumns({kind: F.expr(f"coalesce({_PLACES.format(kind, n)}, {none})") for kind, n in least.items()})


#: Candidates with their alphabet, then with each symbol's number in it and the
#: squared counts of all symbols, then with the three test values.
_ALPHABET = "transform(random, s -> named_struct('start', s.start, 'end', s.end, 'value', translate(s.value, '-_', '+/'), 'symbols', case {} end))"
_CODES = """transform(filter(random, s -> s.symbols <> ''), s -> named_struct(
  'start', s.start, 'end', s.end, 'n', length(s.value), 'k', length(s.symbols),
  'code', transform(sequence(1, length(s.value)), i -> instr(s.symbols, substring(s.value, i, 1)) - 1),
  'squares', aggregate(sequence(1, length(s.symbols)), 0D,
    (total, i) -> total + power(length(s.value) - length(replace(s.value, substring(s.symbols, i, 1), '')), 2))))"""
_TESTS = """transform(random, s -> named_struct(
  'start', s.start, 'end', s.end, 'n', s.n, 'k', s.k,
  'even', (power((s.squares * s.k / s.n - s.n) / (s.k - 1), 1 / 3D) - 1 + 2 / (9D * (s.k - 1))) / sqrt(2 / (9D * (s.k - 1))),
  'runs', (2 * aggregate(sequence(1, s.n - 1), 0, (total, i) -> total + if((s.code[i] < s.k / 2) <> (s.code[i - 1] < s.k / 2), 1, 0)) - s.n + 1) / sqrt(s.n - 1D),
  'serial', aggregate(sequence(1, s.n - 1), 0D, (total, i) -> total + (s.code[i] - (s.k - 1) / 2) * (s.code[i - 1] - (s.k - 1) / 2)) * 12 / (s.k * s.k - 1) / sqrt(s.n - 1D)))"""


def _upper_tail(z: Column) -> Column:
    """The chance of a normal variable above ``z``: Abramowitz and Stegun 7.1.26."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.3275911 * x)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x) / 2
    return F.greatest(F.when(z >= 0, tail).otherwise(1 - tail), F.lit(1e-12))


def _p_value(s: Column) -> Column:
    """Fisher's method on the three tests, the last two with both tails."""
    surprise = -F.log(_upper_tail(s.even)) - sum(F.log(F.least(2 * _upper_tail(F.abs(s[test])), F.lit(1.0))) for test in ("runs", "serial"))
    return F.exp(-surprise) * (1 + surprise + surprise * surprise / 2)


def _battery(found: DataFrame) -> DataFrame:
    """Turn the column random into candidates with a stratum, by encoding and
    length, and with the p-value's bin: hundredths of its negative logarithm,
    rounded down. A small p-value means that a candidate is no random text."""
    cases = " ".join(f"when s.value rlike '{look}' then '{symbols}'" for look, symbols in ENCODINGS)
    for step in (_ALPHABET.format(cases), _CODES, _TESTS):
        found = found.withColumn("random", F.expr(step))
    length_class = lambda s: F.least(F.floor(F.log2(s.n.cast("double")) * 2), F.lit(16))
    return found.withColumn(
        "random",
        F.transform(
            "random",
            lambda s: F.struct(
                s.start.alias("start"), s.end.alias("end"), (s.k * 100 + length_class(s)).cast("int").alias("stratum"), F.floor(-100 * F.log10(_p_value(s))).cast("int").alias("bin")
            ),
        ),
    )


def _dismissed_from(candidates: DataFrame, rate: float) -> dict[int, int]:
    """Per stratum, the bin from which candidates count as not random.

    Benjamini and Hochberg's rule within each stratum: of the candidates that it
    dismisses, at most the share ``rate`` is expected to be random after all.
    Short texts give weak evidence and long ones strong, so each length has a
    bound of its own. The bins are few, whatever the number of candidates."""
    bins = candidates.select(F.explode("random").alias("s")).groupBy("s.stratum", "s.bin").count()
    stratum = Window.partitionBy("stratum")
    so_far = F.sum("count").over(stratum.orderBy(F.desc("bin")))
    ranked = bins.select("stratum", "bin", so_far.alias("rank"), F.sum("count").over(stratum).alias("total"))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 100) <= rate * F.col("rank") / F.col("total"))
    return {r.stratum: r.bin for r in passed.groupBy("stratum").agg(F.min("bin").alias("bin")).collect()}


def scan_secrets(documents: DataFrame, *, rate: float = 0.05, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, spans as an array of (kind, start, end) in
    code points, the end exclusive, by start and then by kind.

    Kinds assign, access and hex follow fixed patterns. Kind random covers
    other runs of 20 or more characters that pass as random texts in the
    encoding they seem to have, and that no other span holds: ``rate`` is the
    share of true random texts among those dismissed. NULL and empty texts have
    no spans, and very long ones are scanned whole. Rows come back as often as they went in; other columns are left out.
    """
    scratch = Scratch(documents.sparkSession, "secrets")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = _battery(_places(scratch.write(_matches(texts))))  # written, as few texts have matches and all else reads those alone
    bounds = _dismissed_from(found, rate)
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair)) if bounds else F.create_map().cast("map<int,int>")
    ranked = lambda spans, rank: F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end")))
    listed = F.concat(*(ranked(kind, rank) for rank, (kind, _, _) in enumerate(PATTERNS)))
    random = F.filter("random", lambda s: s.bin < F.coalesce(F.try_element_at(bound, s.stratum), F.lit(2**31 - 1)))
    random = F.filter(random, lambda s: ~F.exists("listed", lambda o: (o.start <= s.start) & (o.end >= s.end)))
    added = ranked(random, len(PATTERNS))
    kinds = F.array(*(F.lit(kind) for kind, _, _ in PATTERNS), F.lit(RANDOM))
    spans = F.transform(F.array_sort(F.concat("listed", added)), lambda s: F.struct(kinds[s["rank"]].alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return found.withColumn("listed", listed).select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, spans: DataFrame, *, mark: str = "[secret]") -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced by ``mark``, all else
    as it was. Spans that overlap or touch become one mark. ``spans`` has one row
    for each doc_id."""
    held = spans.where(F.size("spans") > 0).select("doc_id", "spans")
    rows = documents.select(F.struct("*").alias("row"))  # keeps its columns apart from the spans
    cut = """aggregate(spans, named_struct('at', 0, 'text', ''), (acc, s) -> named_struct(
      'at', greatest(acc.at, s.end),
      'text', if(s.start <= acc.at and acc.text <> '', acc.text, concat(acc.text, substring(row.text, acc.at + 1, s.start - acc.at), {mark}))),
      acc -> concat(acc.text, substring(row.text, acc.at + 1)))"""
    cut = F.expr(cut.replace("{mark}", "'" + mark.replace("\\", "\\\\").replace("'", "\\'") + "'"))
    cleaned = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut)
    return rows.join(held, F.col("row.doc_id") == F.col("doc_id"), "left").select(*(cleaned.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
