"""Helpers to compare a DataFrame with oracle SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from cratedig.schema import INPUT_SCHEMAS


def duckdb_rows(sql: str, base: str, tables=None) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with each input table of `base` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for name in tables or INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, dt.timedelta):
        return int(v.total_seconds())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(df: DataFrame, sql: str, base: str, ordered_by: list[str] | None = None) -> str:
    """'' when the frame holds the same multiset of rows as the SQL, else a short report."""
    cols, expected = duckdb_rows(sql, base)
    got_rows = df.collect()
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {df.columns} vs {cols}"
    got, want = normalized(got_rows), normalized(expected)
    if got != want:
        extra, missing = got - want, want - got
        return (
            f"{sum(got.values())} rows vs {sum(want.values())}; "
            f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}"
        )
    if ordered_by:
        keys = [tuple(_norm(r[c]) for c in ordered_by) for r in got_rows]
        if keys != sorted(keys, key=lambda k: tuple((x is None, x) for x in k)):
            return f"rows not ordered by {ordered_by}"
    return ""
