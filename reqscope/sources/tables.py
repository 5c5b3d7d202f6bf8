"""Reading the stored tables.

A *tables folder* holds one Parquet dataset per table, named ``{table}.parquet``
(a single file or a folder of part files). The stored request table can also be
the day-partitioned layout written by :mod:`reqscope.plans.storage`, which adds
a ``log_date`` partition column used for partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.functions.metrics import ntz_literal
from reqscope.schema import REQUEST_COLUMNS
from reqscope.sources.storage import current_version


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored request table (flat or day-partitioned) with its nine columns.

    A ``log_date`` partition column, when present, is kept so that range scans
    can prune whole days. Of a table with versions the current one is read.
    """
    df = spark.read.parquet(current_version(spark, path))
    cols = list(REQUEST_COLUMNS)
    if "log_date" in df.columns:
        cols.append("log_date")
    return df.select(*cols)


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``request_log`` table of a tables folder."""
    return read_request_log(spark, table_path(tables_dir, "request_log"))


def time_range(logs: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= timestamp <= end``, both ends included.

    This is the dashboard's time filter. The bounds are literals, so the
    predicate reaches the Parquet scan as a pushed filter (row groups are
    skipped by their min/max statistics); on the day-partitioned layout a
    ``log_date`` predicate prunes whole partitions as well. An end before the
    start gives no rows.
    """
    lo, hi = ntz_literal(start), ntz_literal(end)
    out = logs.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))
    if "log_date" in logs.columns:
        out = out.where(F.col("log_date").between(F.to_date(lo), F.to_date(hi)))
    return out


def since(logs: DataFrame, start) -> DataFrame:
    """Rows with ``timestamp >= start`` and no upper bound (look-backs count
    rows dated after the evaluation moment)."""
    lo = ntz_literal(start)
    out = logs.where(F.col("timestamp") >= lo)
    if "log_date" in logs.columns:
        out = out.where(F.col("log_date") >= F.to_date(lo))
    return out
