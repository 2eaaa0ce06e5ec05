"""Compare a job's rows with the rows its SQL definition gives in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), (len(got), len(want))
    g, w = as_multiset(got), as_multiset(want)
    assert g == w, (list((g - w).items())[:5], list((w - g).items())[:5])
