"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from reqscope.session import build_session

TABLES = ["request_log", "log_lines", "alert_rules", "dashboard_views", "poll_runs"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="reqscope-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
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


def duck(tables_dir: str):
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def frame(spark, ddl: str, data: list[tuple]):
    """A small DataFrame from rows; string timestamps become timestamp_ntz."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(data, ddl)
    for f in df.schema.fields:
        if f.name in ("timestamp", "opened_at", "range_start", "range_end", "started_at"):
            df = df.withColumn(f.name, F.col(f.name).cast("timestamp_ntz"))
    return df
