"""Order-free comparison of a Spark result with rows computed by DuckDB over the same tables.

Both sides are sorted; non-float values must be equal and floats equal within a relative
tolerance, since sums of doubles depend on the order in which they are added.
"""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["fault_events", "vehicle_population", "warranty_claims", "progress_ledger", "dtc_codes"]
REL_TOL = 1e-9


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5):
    """Pairs of differing rows after sorting (Spark row, DuckDB row), a few of them."""
    a, b = sorted(spark_rows, key=_sort_key), sorted(duck_rows, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    return bad[:limit]


def assert_same(df, con, sql: str):
    columns = df.columns
    s_rows = rows_of_spark(df, columns)
    d_rows = rows_of_duck(con, sql, columns)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows"
    bad = diff(s_rows, d_rows)
    assert not bad, f"{len(s_rows)} rows; first differing (spark, duckdb) pairs: {bad}"
