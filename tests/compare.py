"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from campaignlens.sources.tables import INPUT_TABLES


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, "ts" + v.isoformat())
    if isinstance(v, dt.date):
        return (1, "d" + v.isoformat())
    if isinstance(v, bool):
        return (1, repr(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (1, "n" + repr(round(float(v), 6)))
    return (1, repr(v))


def bag(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def duck(root: str, statement: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(statement)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, root: str, statement: str) -> None:
    cols, expected = duck(root, statement)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    g, e = bag(got), bag(expected)
    assert g == e, f"only in Spark: {list((g - e).items())[:3]}; only in SQL: {list((e - g).items())[:3]}"
