"""Shared fixtures: a local session, the test tables and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from halflife.session import apply_recommended_conf, ship_package

TABLES = ["bus_records", "products", "rec_updates", "affinity_state", "rec_requests", "ticks", "events", "part"]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("halflife-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(s)
    s.conf.set("spark.sql.shuffle.partitions", "4")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ship_package(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def plain(v):
    """Rows, lists and maps as plain Python values."""
    if isinstance(v, Row):
        return {k: plain(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [plain(x) for x in v]
    if hasattr(v, "tolist"):
        return plain(v.tolist())
    return v


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(tol, 1e-9 * max(1.0, abs(a), abs(b)))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns=None) -> list[dict]:
    cols = columns or df.columns
    return [plain(r) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql: str, columns=None) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = [dict(zip(names, map(plain, r))) for r in cur.fetchall()]
    if columns:
        out = [{c: r[c] for c in columns} for r in out]
    return out


def assert_same_rows(actual: list[dict], expected: list[dict], key: list[str], tol: float = 1e-9) -> None:
    def k(r):
        return tuple((r[c] is None, "" if r[c] is None else r[c]) for c in key)

    a = sorted(actual, key=k)
    e = sorted(expected, key=k)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
