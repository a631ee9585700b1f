"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

RAW_TABLES = ["billing", "production", "water_service", "s_service", "fin_service",
              "water_access", "s_access", "national_budget", "user_grants", "dataset_notes",
              "questions", "metric_requests"]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, spark_cols, duck_rows, duck_cols, rel_tol=1e-9):
    """Same multiset of rows, columns matched by name, floats to a tolerance."""
    assert sorted(spark_cols) == sorted(duck_cols), (spark_cols, duck_cols)
    idx = [duck_cols.index(c) for c in spark_cols]
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(r[i]) for i in idx) for r in duck_rows), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
