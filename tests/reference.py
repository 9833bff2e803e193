"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("person_rows", "csv_drops", "state_codes", "gender_spellings", "registrations")


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def compare(df, sql: str, sf_dir: str):
    """Return (ok, message).  Columns are compared by name, rows as multisets."""
    con = duck(sf_dir)
    rel = con.sql(sql)
    d_cols = [c for c in rel.columns]
    s_cols = df.columns
    if d_cols != s_cols:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    expected = rows_of(rel.fetchall())
    actual = rows_of([tuple(r) for r in df.collect()])
    if expected == actual:
        return True, f"{sum(actual.values())} rows match"
    missing = list((expected - actual).items())[:3]
    extra = list((actual - expected).items())[:3]
    return False, (
        f"rows differ: spark={sum(actual.values())} duckdb={sum(expected.values())}\n"
        f"  only in duckdb: {missing}\n  only in spark: {extra}"
    )
