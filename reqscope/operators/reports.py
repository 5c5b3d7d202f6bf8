"""Reports over the whole stored request table.

Every function takes a DataFrame with the request-log columns and returns a
small, ordered result. All of them are single-pass aggregations that Spark
combines partially before the shuffle, so a hot endpoint (one key holding a
large share of the rows) reaches the final aggregation as one partial row per
map task, never as its raw rows. Ratios and means are exact (see
:mod:`reqscope.functions.metrics`); percentiles are exact continuous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions.labels import normalized_endpoint, reason_phrase, spike_status
from reqscope.functions.metrics import (
    count_where,
    day_of,
    hour_start,
    is_client_error,
    is_error,
    is_server_error,
    mean_rounded,
    ntz_literal,
    percent,
    seconds_interval,
)
from reqscope.functions.percentiles import approx_percentiles, exact_percentiles


def overall_error_rate(logs: DataFrame) -> DataFrame:
    """One row: requests, errors and the error percentage (2 decimals).

    An empty table gives ``(0, NULL, NULL)``.
    """
    agg = logs.agg(F.count(F.lit(1)).alias("total_requests"), count_where(is_error()).cast("long").alias("total_errors"))
    return agg.select(
        "total_requests",
        "total_errors",
        percent(F.col("total_errors"), F.col("total_requests")).alias("error_rate_pct"),
    )


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Per endpoint with at least one error: requests, errors and error percentage,
    worst rate first, then endpoint."""
    agg = logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"), count_where(is_error()).cast("long").alias("errors")
    )
    return (
        agg.where(F.col("errors") > 0)
        .select("endpoint", "total_requests", "errors", percent(F.col("errors"), F.col("total_requests")).alias("error_rate_pct"))
        .orderBy(F.col("error_rate_pct").desc(), F.col("endpoint").asc())
    )


def _latency_stats(logs: DataFrame, keys: list, fractions=(0.95, 0.99)) -> DataFrame:
    return logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("response_time_ms").alias("_sum"),
        F.max("response_time_ms").alias("max_response_ms"),
        exact_percentiles("response_time_ms", list(fractions)).alias("_p"),
    )


def endpoint_latency(logs: DataFrame) -> DataFrame:
    """Per endpoint over all statuses: mean (1 decimal), maximum and exact p95/p99,
    slowest p95 first, then endpoint."""
    stats = _latency_stats(logs, ["endpoint"])
    return stats.select(
        "endpoint",
        mean_rounded(F.col("_sum"), F.col("requests"), 1).alias("avg_response_ms"),
        "max_response_ms",
        F.col("_p")[0].alias("p95_response_ms"),
        F.col("_p")[1].alias("p99_response_ms"),
    ).orderBy(F.col("p95_response_ms").desc(), F.col("endpoint").asc())


def hourly_endpoint_latency(logs: DataFrame) -> DataFrame:
    """Per clock hour and endpoint: requests, mean (1 decimal), maximum, exact p95/p99."""
    stats = _latency_stats(logs.withColumn("hour", hour_start("timestamp")), ["hour", "endpoint"])
    return stats.select(
        "hour",
        "endpoint",
        "requests",
        mean_rounded(F.col("_sum"), F.col("requests"), 1).alias("avg_response_ms"),
        "max_response_ms",
        F.col("_p")[0].alias("p95_response_ms"),
        F.col("_p")[1].alias("p99_response_ms"),
    ).orderBy("hour", "endpoint")


def approx_endpoint_latency(logs: DataFrame) -> DataFrame:
    """Per endpoint: exact request count and sketch-based p95/p99 (rank error far below 1%)."""
    agg = logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), approx_percentiles("response_time_ms", [0.95, 0.99]).alias("_p")
    )
    return agg.select(
        "endpoint", "requests", F.col("_p")[0].alias("p95_response_ms"), F.col("_p")[1].alias("p99_response_ms")
    ).orderBy("endpoint")


def approx_hourly_endpoint_p95(logs: DataFrame) -> DataFrame:
    """Per clock hour and endpoint: exact request count and sketch-based p95."""
    agg = logs.groupBy(hour_start("timestamp").alias("hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), approx_percentiles("response_time_ms", [0.95]).alias("_p")
    )
    return agg.select("hour", "endpoint", "requests", F.col("_p")[0].alias("p95_response_ms")).orderBy("hour", "endpoint")


def _hourly_errors(logs: DataFrame, keys: list) -> DataFrame:
    return logs.groupBy(*keys, hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_requests"), F.count(F.when(is_error(), 1)).alias("error_count")
    )


def _flag_spikes(hourly: DataFrame, baseline: Window) -> DataFrame:
    m = F.avg("error_count").over(baseline)
    s = F.stddev_samp("error_count").over(baseline)
    flagged = hourly.select(
        "*",
        m.alias("_m"),
        s.alias("_s"),
        F.sum("error_count").over(baseline).alias("_sum"),
        F.count(F.lit(1)).over(baseline).alias("_hours"),
    )
    return flagged.where(F.col("error_count") > F.col("_m") + F.col("_s")).select(
        "*",
        percent(F.col("error_count"), F.col("total_requests")).alias("error_rate_pct"),
        mean_rounded(F.col("_sum"), F.col("_hours"), 1).alias("avg_hourly_errors"),
        spike_status(F.col("error_count"), F.col("_m"), F.col("_s")).alias("alert_status"),
    )


def hourly_error_spikes(logs: DataFrame, limit: int = 20) -> DataFrame:
    """Clock hours whose error count exceeds mean + 1 sample sigma of all hours
    with traffic, labelled spike above mean + 2 sigma; the ``limit`` highest
    counts, ties by earlier hour.

    The baseline is a window over the hourly rollup, whose size is the number of
    hours in the history (8,760 a year) whatever the row count, so one task
    computes it and the raw rows are read once.
    """
    hourly = _hourly_errors(logs, [])
    out = _flag_spikes(hourly, Window.partitionBy())
    return (
        out.select("hour", "total_requests", "error_count", "error_rate_pct", "avg_hourly_errors", "alert_status")
        .orderBy(F.col("error_count").desc(), F.col("hour").asc())
        .limit(limit)
    )


def hourly_error_spikes_by_endpoint(logs: DataFrame) -> DataFrame:
    """For each endpoint, its hours whose error count exceeds that endpoint's
    mean + 1 sample sigma, labelled spike above mean + 2 sigma. No limit.

    The baseline window is partitioned by endpoint over the hourly rollup, so a
    partition holds at most the hours of the history for one endpoint.
    """
    hourly = _hourly_errors(logs, ["endpoint"])
    out = _flag_spikes(hourly, Window.partitionBy("endpoint"))
    return out.select(
        "endpoint", "hour", "total_requests", "error_count", "error_rate_pct", "avg_hourly_errors", "alert_status"
    ).orderBy("endpoint", "hour")


def recent_failures(logs: DataFrame, as_of, lookback_seconds: int = 24 * 3600, limit: int = 15) -> DataFrame:
    """The most frequent (endpoint, method, status, error type) failures with
    ``timestamp >= as_of - lookback`` (no upper bound), with first and last time."""
    start = ntz_literal(as_of) - seconds_interval(lookback_seconds)
    recent = logs.where(is_error() & (F.col("timestamp") >= start))
    if "log_date" in logs.columns:
        recent = recent.where(F.col("log_date") >= F.to_date(start))
    agg = recent.groupBy("endpoint", "method", "status_code", "error_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return agg.orderBy(
        F.col("occurrences").desc(),
        F.col("endpoint").asc_nulls_last(),
        F.col("method").asc_nulls_last(),
        F.col("status_code").asc_nulls_last(),
        F.col("error_type").asc_nulls_last(),
    ).limit(limit)


def daily_trend(logs: DataFrame) -> DataFrame:
    """Per calendar day: requests, server errors, client errors, mean latency (1 decimal)."""
    agg = logs.groupBy(day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count(F.when(is_server_error(), 1)).alias("server_errors"),
        F.count(F.when(is_client_error(), 1)).alias("client_errors"),
        F.sum("response_time_ms").alias("_sum"),
    )
    return agg.select(
        "day",
        "total_requests",
        "server_errors",
        "client_errors",
        mean_rounded(F.col("_sum"), F.col("total_requests"), 1).alias("avg_response_ms"),
    ).orderBy("day")


def daily_endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Per calendar day and endpoint: requests, errors and error percentage."""
    agg = logs.groupBy(day_of("timestamp").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"), F.count(F.when(is_error(), 1)).alias("errors")
    )
    return agg.select(
        "day", "endpoint", "total_requests", "errors", percent(F.col("errors"), F.col("total_requests")).alias("error_rate_pct")
    ).orderBy("day", "endpoint")


def slowest_requests(logs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` slowest requests of each endpoint, ties by lower log_id.

    Filtering on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so each map task sends at most ``n`` rows per endpoint.
    """
    w = Window.partitionBy("endpoint").orderBy(F.col("response_time_ms").desc(), F.col("log_id").asc())
    ranked = logs.select(
        "log_id", "timestamp", "endpoint", "method", "status_code", "response_time_ms", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("long")).orderBy("endpoint", "rank")


def _error_groups(logs: DataFrame, with_times: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if with_times:
        aggs += [F.min("timestamp").alias("first_occurrence"), F.max("timestamp").alias("latest_occurrence")]
    grouped = logs.where(is_error()).groupBy("error_type", "status_code").agg(*aggs)
    # The window runs over the grouped result (one row per type and status).
    total = F.sum("occurrences").over(Window.partitionBy())
    return grouped.withColumn("_all", total)


def error_breakdown(logs: DataFrame) -> DataFrame:
    """Each (error type, status) as a share of all errors, with first and latest time."""
    g = _error_groups(logs, with_times=True)
    return g.select(
        "error_type",
        "status_code",
        "occurrences",
        percent(F.col("occurrences"), F.col("_all")).alias("pct_of_all_errors"),
        "first_occurrence",
        "latest_occurrence",
    ).orderBy(F.col("occurrences").desc(), F.col("status_code").asc(), F.col("error_type").asc_nulls_last())


def label_error_types(logs: DataFrame) -> DataFrame:
    """Each request's standard reason phrase by status (the stored type is ignored)."""
    return logs.select("log_id", "status_code", reason_phrase("status_code").alias("error_label"))


def normalized_endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Requests, errors and error rate per normalized path, with the number of
    raw spellings folded into it, worst rate first.

    Raw ids, case, trailing slashes or spaces and query strings otherwise split
    one service's traffic over many endpoints. The spelling count is an exact
    distinct count per path, computed as a second grouping over the (path,
    spelling) pairs so no group holds more than its distinct spellings.
    """
    keyed = logs.select(normalized_endpoint("endpoint").alias("path"), "endpoint", "status_code")
    per_spelling = keyed.groupBy("path", "endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(is_error(), 1)).alias("e")
    )
    agg = per_spelling.groupBy("path").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("total_requests"), F.sum("e").alias("errors")
    )
    return agg.select(
        "path", "spellings", "total_requests", "errors", percent(F.col("errors"), F.col("total_requests")).alias("error_rate_pct")
    ).orderBy(F.col("error_rate_pct").desc(), F.col("path").asc())
