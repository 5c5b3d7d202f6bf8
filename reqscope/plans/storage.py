"""Jobs on the stored request table: range scans, re-layout, renumbering,
labelling and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.operators.activity import without_repeated_requests
from reqscope.operators.ids import dense_ids, in_order, numbered
from reqscope.operators.sizing import parts_for
from reqscope.plans.defaults import RANGE_END, RANGE_START
from reqscope.schema import REQUEST_COLUMNS
from reqscope.session import ensure_utc, new_run_dir
from reqscope.sources import csv_export
from reqscope.sources.storage import current_version, write_day_partitioned
from reqscope.sources.tables import read_request_log, request_log, time_range


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return request_log(spark, tables_dir)


def scan_log_range(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Rows with ``start <= timestamp <= end``; the bounds reach the Parquet scan."""
    return time_range(_logs(spark, tables_dir), start, end).select(*REQUEST_COLUMNS)


def cluster_log_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Rewrite the table partitioned by calendar day, rows sorted by time.

    A global sort cuts the rows into balanced time ranges, so each task writes
    one contiguous slice into the day folders it spans: day partitions prune
    whole days for time filters, time-sorted files let row-group statistics
    skip the rest, and bloom filters on endpoint and status serve equality
    filters. The new layout replaces the old one only after a complete write.
    """
    target = table_path or f"{new_run_dir(spark, 'clustered')}/request_log"
    logs = _logs(spark, tables_dir)
    laid_out = logs.withColumn("log_date", F.to_date("timestamp")).orderBy("log_date", "timestamp", "log_id")
    write_day_partitioned(laid_out, target, ["timestamp", "log_id"])
    return read_request_log(spark, target).select(*REQUEST_COLUMNS, "log_date")


def remove_repeated_requests(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the table with one row per set of repeated requests and return it.

    ``copies`` says how many rows a request had. The cleaned table replaces the one at
    ``table_path`` only after a complete write.
    """
    target = table_path or f"{new_run_dir(spark, 'cleaned')}/request_log"
    logs = _logs(spark, tables_dir)
    cleaned = without_repeated_requests(logs).withColumn("log_date", F.to_date("timestamp"))
    write_day_partitioned(cleaned.repartitionByRange(parts_for(logs), "log_date", "timestamp", "log_id"), target, ["timestamp", "log_id"])
    return spark.read.schema(cleaned.schema).parquet(current_version(spark, target)).select(*REQUEST_COLUMNS, "copies")


def renumber_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 1..N by time then old id; the old id is kept as ``source_log_id``."""
    logs = _logs(spark, tables_dir).withColumn("source_log_id", F.col("log_id"))
    return dense_ids(logs, ["timestamp", "source_log_id"], "log_id").select(*REQUEST_COLUMNS, "source_log_id")


def export_logs_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table as headed CSV files and return its lines, numbered in time order.

    The rows are sorted once, for the files and the numbers alike.
    """
    logs = in_order(_logs(spark, tables_dir), ["timestamp", "log_id"])
    out = out_dir or f"{new_run_dir(spark, 'export')}/csv"
    csv_export.write_csv(logs, out)
    return numbered(logs.select("_part", "_mono", csv_export.csv_line(logs).alias("line")), "line_no")
