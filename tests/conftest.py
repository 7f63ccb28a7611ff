"""Shared fixtures: a local Spark session, the test-data folders, and a
comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from cleanledger.sources.tables import ALL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = (SparkSession.builder.master("local[4]").appName("cleanledger-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9):
            return True
        places = max(_decimals(a), _decimals(b))
        return places <= 4 and abs(a - b) <= 1.0001 * 10 ** (-places)
    return a == b


def _decimals(x: float) -> int:
    t = repr(x)
    return len(t.split(".")[1]) if "." in t and "e" not in t else 99


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, con, sql):
    """Same columns and the same multiset of rows. Floats agree to 1e-8
    relative, or, for values rounded to a few places, to one unit in the
    last place (sums added in another order may round the other way)."""
    got_cols = df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    assert got_cols == exp_cols, (got_cols, exp_cols)
    got = sorted(rows_of_spark(df), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in exp.fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
