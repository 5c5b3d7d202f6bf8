"""Dashboard jobs: single panels, one refresh of the whole dashboard, and the
stats of every recorded dashboard view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.operators import dashboard
from reqscope.operators.latency_counts import hourly_latency_counts, tail_latency_by_view
from reqscope.operators.rollups import as_counted, rollup
from reqscope.plans.defaults import RANGE_END, RANGE_START
from reqscope.session import ensure_utc, new_run_dir
from reqscope.sources.tables import read_table, request_log, time_range


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return request_log(spark, tables_dir)


def panel_error_rate(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Error percentage over the range, with its health colour."""
    return dashboard.panel_error_rate(_logs(spark, tables_dir), start, end)


def panel_total_requests(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Number of requests in the range."""
    return dashboard.panel_total_requests(_logs(spark, tables_dir), start, end)


def panel_avg_latency(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Mean latency over the range (whole ms), with its health colour."""
    return dashboard.panel_avg_latency(_logs(spark, tables_dir), start, end)


def panel_server_errors(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Server errors in the range, with its health colour."""
    return dashboard.panel_server_errors(_logs(spark, tables_dir), start, end)


def panel_hourly_error_rate(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Error percentage per clock hour with traffic in the range."""
    return dashboard.panel_hourly_error_rate(_logs(spark, tables_dir), start, end)


def panel_endpoint_latency(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Mean latency per endpoint in the range, slowest first, with colours."""
    return dashboard.panel_endpoint_latency(_logs(spark, tables_dir), start, end)


def panel_error_types(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Each (error type, status) in the range as a share of the range's errors."""
    return dashboard.panel_error_types(_logs(spark, tables_dir), start, end)


def panel_daily_traffic(spark, tables_dir, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Requests, server errors and client errors per calendar day in the range."""
    return dashboard.panel_daily_traffic(_logs(spark, tables_dir), start, end)


def panels_per_dashboard_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stats of every recorded dashboard view over its own range."""
    views = read_table(spark, tables_dir, "dashboard_views")
    return dashboard.panels_per_view(_logs(spark, tables_dir), views)


def tail_latency_per_dashboard_view(spark: SparkSession, tables_dir: str, counts_dir: str | None = None) -> DataFrame:
    """Exact p95 and p99 latency per endpoint of every recorded dashboard view.

    Latency counts per hour and endpoint are written to ``counts_dir`` first; they answer the
    whole hours of every range.
    """
    logs = _logs(spark, tables_dir)
    out = counts_dir or new_run_dir(spark, "latency-counts")
    hourly_latency_counts(logs).write.mode("errorifexists").parquet(out)
    return tail_latency_by_view(logs, spark.read.parquet(out), read_table(spark, tables_dir, "dashboard_views").dropDuplicates(["view_id"]))


PANEL_DATASETS = ("hourly_error_rate", "endpoint_latency", "error_types", "daily_traffic", "stats")


def refresh_dashboard(spark: SparkSession, tables_dir: str, start=RANGE_START, end=RANGE_END,
                      out_dir: str | None = None) -> DataFrame:
    """Refresh every panel for one shared time range and return the four stats.

    The range is scanned once into an hourly rollup, which is written to the
    output folder (cutting the lineage, so a lost executor recomputes from the
    rollup rather than rescanning the logs). Each panel dataset is then derived
    from the rollup and written to ``out_dir/<panel>``.
    """
    logs = _logs(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "dashboard")
    rollup(time_range(logs, start, end)).write.mode("errorifexists").parquet(f"{out}/rollup")
    counts = as_counted(spark.read.parquet(f"{out}/rollup"))
    datasets = {
        "hourly_error_rate": dashboard.hourly_error_rate(counts),
        "endpoint_latency": dashboard.endpoint_latency_table(counts),
        "error_types": dashboard.error_type_table(counts),
        "daily_traffic": dashboard.daily_traffic(counts),
        "stats": dashboard.stats(counts),
    }
    for name, df in datasets.items():
        (df.coalesce(1) if name == "stats" else df).write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/stats").select(
        "total_requests", "error_rate", "error_rate_band", "avg_response_ms", "latency_band", "server_errors",
        "server_error_band"
    )


def rollup_backfill_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the hourly rollup over all history, written partitioned by day.

    The written layout is the one the streaming rollup keeps current, so a
    dashboard store can be seeded from history and then followed live.
    """
    logs = _logs(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "rollup-hourly")
    (
        rollup(logs, "hour")
        .withColumn("bucket_date", F.to_date("bucket_start"))
        .repartitionByRange("bucket_date", "bucket_start", "endpoint")
        .write.mode("errorifexists")
        .partitionBy("bucket_date")
        .parquet(out)
    )
    return spark.read.parquet(out).select("bucket_start", "endpoint", "status_code", "error_type", "requests", "latency_sum")
