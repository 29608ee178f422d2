"""Shared fixtures: one local Spark session and a DuckDB reference runner.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("weather_obs", "station_registry", "radiation_lookup", "soil_lab", "nutrient_lab")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("agroclima-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # A shared checkpoint folder configured for the cluster is kept; tests set their own
    # only when none is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="agroclima-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duckdb_rows(sql: str, data_dir: str):
    """Run reference SQL over the tables of ``data_dir``; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    import datetime
    import decimal

    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df, sql: str, data_dir: str, key=None, rel=1e-9, abs_=1e-6):
    """Collect ``df`` and the reference SQL over ``data_dir`` and compare them.

    Rows are matched after sorting by ``key`` (or all columns); floating-point values
    compare with a tolerance, NULL equals NULL and NaN equals NaN.
    """
    cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want_cols, want = duckdb_rows(sql, data_dir)
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), f"rows: spark {len(got)} vs reference {len(want)}"
    key_idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def order(rows):
        return sorted(rows, key=lambda r: _sort_key(tuple(r[i] for i in key_idx)))

    g, w = order(got), order(want)
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            assert _close(a, b, rel, abs_), f"column {c}: spark {a!r} vs reference {b!r} in {rg} / {rw}"
