"""Column expressions shared by the jobs.

Days are UTC days and are computed from the instant itself, so results do
not depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.config import RunConfig

_SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_day_of_epoch(seconds: str | Column) -> Column:
    """UTC calendar day of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / _SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """Timestamp of 00:00 UTC on a day."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * _SECONDS_PER_DAY)


def code_eq(a: str | Column, b: str | Column) -> Column:
    """Store codes compare ignoring case and are never trimmed; NULL never matches."""
    return F.upper(_col(a)) == F.upper(_col(b))


def in_window(day: str | Column, start: str | Column, end: str | Column) -> Column:
    """Day within an inclusive window; a NULL day or bound never matches."""
    d = _col(day)
    return (_col(start) <= d) & (d <= _col(end))


def member_id(text: str | Column) -> Column:
    """Member id text read as an integer: leading zeros and spaces are ignored,
    unreadable text gives NULL (and so matches nothing)."""
    return _col(text).try_cast("bigint")


def net_amount(amount: str | Column, qty: str | Column, segment: Column | None = None) -> Column:
    """Net sales of a segment: sales lines (qty > 0) add their amount, return
    lines (qty < 0) subtract its absolute value, whatever its sign.

    Two separate sums are kept, so NULL amounts add nothing, and a sum is NULL
    only when every one of its terms is NULL. Widened to decimal(38,2).
    """
    amt, q = _col(amount), _col(qty)
    sale, ret = q > 0, q < 0
    if segment is not None:
        sale, ret = segment & sale, segment & ret
    plus = F.sum(F.when(sale, amt).otherwise(F.lit(0)))
    minus = F.sum(F.when(ret, F.abs(amt)).otherwise(F.lit(0)))
    return (plus - minus).cast(T.DecimalType(38, 2))


def typed_null(dtype: str | T.DataType) -> Column:
    return F.lit(None).cast(dtype)


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def json_object(payload: str | Column, value_type: str = "string") -> Column:
    """The payload parsed as a map of its top-level keys, or NULL unless the
    text is exactly one well-formed JSON object (white space around it allowed).

    Spark's JSON reader stops after the first value and ignores what follows,
    so the text is wrapped in brackets and must parse as an array of one
    object, and of two elements once another one is added at its end. Text that
    closes the array itself fails the second test.
    """
    text = _col(payload)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<map<string,{value_type}>>", _STRICT_JSON)
    followed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT_JSON)
    closed = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    single = (F.size(wrapped) == 1) & (F.size(followed) == 2) & closed
    return F.when(single, wrapped.getItem(0))


def json_fields(payload: str | Column, keys: list[str]) -> dict[str, Column]:
    """Top-level values of a JSON object payload, as text (numbers as their
    digits). A missing key, a NULL payload or text that is not a single
    well-formed JSON object gives NULL. Keys are case-sensitive."""
    obj = json_object(payload)
    return {k: obj.getItem(k) for k in keys}


def add_audit_columns(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Append ``dl_batch_date`` (as_of as yyyyMMdd) and ``dl_load_time`` (as_of)."""
    return df.withColumns(
        {
            "dl_batch_date": F.lit(cfg.batch_date),
            "dl_load_time": F.timestamp_seconds(F.lit(cfg.as_of_epoch_seconds)),
        }
    )
