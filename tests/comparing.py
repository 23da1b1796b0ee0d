"""Helpers to compare a Spark report with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "zones",
    "forecast_hourly",
    "forecast_docs",
    "station_obs",
    "vendor_capture",
    "score_history",
    "landed_files",
    "deliveries",
    "hourly_detail",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    return v


def _split(row):
    """(exact part, float part) of a normalised row; floats are compared with a tolerance."""
    exact = tuple("<f>" if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return exact, floats


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def same_rows(a_rows, b_rows) -> bool:
    """Multiset equality with float tolerance."""
    if len(a_rows) != len(b_rows):
        return False
    groups: dict = {}
    for r in a_rows:
        e, f = _split(tuple(norm_value(x) for x in r))
        groups.setdefault(e, [[], []])[0].append(f)
    for r in b_rows:
        e, f = _split(tuple(norm_value(x) for x in r))
        if e not in groups:
            return False
        groups[e][1].append(f)
    for fa, fb in groups.values():
        if len(fa) != len(fb):
            return False
        if not all(_close(x, y) for x, y in zip(sorted(fa), sorted(fb))):
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (same columns); else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if same_rows(s_rows, d_rows):
        return None
    a, b = norm_rows(s_rows), norm_rows(d_rows)
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
        f"only in spark: {only_s}; only in sql: {only_d}"
    )
