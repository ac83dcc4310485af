"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("shop_events", "shop_orders", "product_catalog", "csv_lines", "shop_arrivals")


def sample(name: str) -> str:
    """Path of one sample folder (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="shoplens-tests",
        shuffle_partitions=4,
        extra_conf={"spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="shoplens-test-checkpoints-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="shoplens-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per lake table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def normalise(value):
    """Comparable form of one value from Spark or DuckDB."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def same_rows(left, right, ordered: bool = False) -> bool:
    a, b = rows_of(left), rows_of(right)
    if ordered:
        return a == b
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
