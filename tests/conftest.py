"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets is taken
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test table sets")
    return d


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .appName("tessera-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "6g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its own name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(root, f)}'")
    return con


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 6)
        out.append((x is None, type(x).__name__, str(x) if isinstance(x, tuple) else x))
    return tuple(out)


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> None:
    """The DataFrame and the SQL agree on column names and on the multiset of rows."""
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = sorted((tuple(normalise(x) for x in r) for r in res.fetchall()), key=_sort_key)
    got = sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=_sort_key)
    assert df.columns == want_cols
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)


def rows_equal_multiset(a, b) -> bool:
    """Exact multiset equality of two DataFrames with the same columns."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
