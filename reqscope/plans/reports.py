"""Report jobs over the stored request table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqscope.operators import activity, reports, traffic
from reqscope.plans.defaults import AS_OF
from reqscope.session import ensure_utc, new_run_dir
from reqscope.sources.tables import request_log


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return request_log(spark, tables_dir)


def overall_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error percentage over the whole table (one row)."""
    return reports.overall_error_rate(_logs(spark, tables_dir))


def endpoint_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint with any error: requests, errors and error percentage, worst first."""
    return reports.endpoint_error_rates(_logs(spark, tables_dir))


def endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: mean, maximum and exact p95/p99 latency, slowest p95 first."""
    return reports.endpoint_latency(_logs(spark, tables_dir))


def hourly_error_spikes(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """Clock hours whose error count stands out (mean + 1 or 2 sample sigma), top ``limit``."""
    return reports.hourly_error_spikes(_logs(spark, tables_dir), limit=limit)


def recent_failures(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, lookback_seconds: int = 86400,
                    limit: int = 15) -> DataFrame:
    """Most frequent failure kinds since ``as_of`` minus the look-back (no upper bound)."""
    return reports.recent_failures(_logs(spark, tables_dir), as_of, lookback_seconds, limit)


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: requests, server and client errors, mean latency."""
    return reports.daily_trend(_logs(spark, tables_dir))


def slowest_requests(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` slowest requests of each endpoint, ranked."""
    return reports.slowest_requests(_logs(spark, tables_dir), n)


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (error type, status) as a share of all errors, with first and latest time."""
    return reports.error_breakdown(_logs(spark, tables_dir))


def hourly_endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour and endpoint: requests, mean, maximum, exact p95/p99."""
    return reports.hourly_endpoint_latency(_logs(spark, tables_dir))


def daily_endpoint_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day and endpoint: requests, errors, error percentage."""
    return reports.daily_endpoint_error_rates(_logs(spark, tables_dir))


def approx_endpoint_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: exact count and sketch p95/p99 (rank error far below 1%)."""
    return reports.approx_endpoint_latency(_logs(spark, tables_dir))


def approx_hourly_endpoint_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour and endpoint: exact count and sketch p95."""
    return reports.approx_hourly_endpoint_p95(_logs(spark, tables_dir))


def hourly_error_spikes_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, the hours whose error count stands out against that endpoint's hours."""
    return reports.hourly_error_spikes_by_endpoint(_logs(spark, tables_dir))


def label_error_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's standard reason phrase by status."""
    return reports.label_error_types(_logs(spark, tables_dir))


def normalized_endpoint_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rates per path with near-duplicate spellings folded together."""
    return reports.normalized_endpoint_error_rates(_logs(spark, tables_dir))


def error_incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of error-spike hours with their length, reach and worst endpoint."""
    return activity.error_incident_report(_logs(spark, tables_dir))


def weekly_endpoint_changes(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every endpoint's traffic, error rate and p95 against the week before."""
    return activity.weekly_endpoint_changes(_logs(spark, tables_dir), as_of)


def user_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits, with their errors and whether they ended in one."""
    return activity.user_sessions(_logs(spark, tables_dir), gap_seconds)


def recovery_after_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint, how many failed requests were repeated with success, in vain, or given up."""
    return traffic.recovery_after_errors(_logs(spark, tables_dir))


def peak_concurrent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests were served at once in every hour, at most and on average."""
    return traffic.peak_concurrent_requests(_logs(spark, tables_dir))


def suspicious_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose rejected requests stand out on a day."""
    return traffic.suspicious_clients(_logs(spark, tables_dir))


def publish_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Write the eight standard reports to ``out_dir`` and list them with their row counts.

    All of them read the files that the table had when the job began.
    """
    logs = _logs(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "reports")
    datasets = {
        "overall_error_rate": reports.overall_error_rate(logs),
        "endpoint_error_rates": reports.endpoint_error_rates(logs),
        "endpoint_latency": reports.endpoint_latency(logs),
        "hourly_error_spikes": reports.hourly_error_spikes(logs),
        "recent_failures": reports.recent_failures(logs, as_of),
        "daily_trend": reports.daily_trend(logs),
        "slowest_requests": reports.slowest_requests(logs),
        "error_breakdown": reports.error_breakdown(logs),
    }
    written = []
    for position, (name, report) in enumerate(datasets.items(), start=1):
        report.write.mode("errorifexists").parquet(f"{out}/{name}")
        written.append((position, name, spark.read.schema(report.schema).parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "position int, report string, row_count bigint")
