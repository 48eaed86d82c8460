"""Row-multiset comparison of Spark results with DuckDB results, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from usagelens import schemas

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in schemas.ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def values_equal(a, b, rel=REL_TOL, abs_tol=ABS_TOL) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=REL_TOL, abs_tol=ABS_TOL):
    left = sorted([tuple(normalize(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(normalize(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not values_equal(a, b, rel, abs_tol)]
    if bad:
        a, b = bad[0]
        diff = [(c, x, y) for c, x, y in zip(columns, a, b) if not values_equal(x, y, rel, abs_tol)]
        raise AssertionError(f"{len(bad)} of {len(left)} rows differ; first: {diff}")


def compare(spark_df, sql: str, root: str, rel=REL_TOL, abs_tol=ABS_TOL):
    columns = spark_df.columns
    con = duckdb_connection(root)
    rel_ = con.sql(sql)
    missing = [c for c in columns if c not in rel_.columns]
    assert not missing, f"oracle lacks columns {missing}"
    duck_rows = rel_.select(*[f'"{c}"' for c in columns]).fetchall()
    assert_same_rows(spark_df.collect(), duck_rows, columns, rel, abs_tol)
