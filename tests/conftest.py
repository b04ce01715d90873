"""Shared fixtures: one local Spark session, the data folders, DuckDB views."""

from __future__ import annotations

import datetime
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["watchlist", "holdings", "prices", "transactions", "traces", "token_transfers", "blocks", "receipts",
          "stored_transactions", "address_tags", "archived_receipts"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="chainledger-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chainledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf1() -> str:
    return os.path.join(data_root(), "sf0.1")


def odd_dir() -> str | None:
    """The small copy of the tables with NULLs, repeated rows and repeated keys, if present."""
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(df, con, sql: str) -> None:
    """Same columns, and the same rows as a multiset, value for value."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, exp = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(exp)
    assert got == exp
