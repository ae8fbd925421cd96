"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ["city_topics", "places", "capture_runs", "statuses", "labelled_lines",
                  "messages", "indexed_results", "model_saves", "model_classes"]


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def _close(x, y, tol: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(u, v, tol) for u, v in zip(x, y))
    return x == y


def diff(df, con, sql, columns=None):
    """Rows only in Spark, rows only in DuckDB, and both row counts.

    Doubles are compared to 6 decimals, and rows left over after that are
    paired again with a relative tolerance of 1e-6 (sums in another order
    can round to a different sixth decimal)."""
    columns = columns or df.columns
    a, b = spark_rows(df, columns), duck_rows(con, sql, columns)
    only_spark, only_duck = a - b, b - a
    rest = list(only_duck.elements())
    unmatched = Counter()
    for row in only_spark.elements():
        for i, other in enumerate(rest):
            if _close(row, other):
                rest.pop(i)
                break
        else:
            unmatched[row] += 1
    return unmatched, Counter(rest), sum(a.values()), sum(b.values())
