"""Dashboard datasets: four stats, an hourly series, two tables, a daily series.

Panels aggregate a *counted* view of the logs: one row per request or per
rollup bucket, with ``requests`` (rows it stands for) and ``latency_sum``
(their summed milliseconds) next to ``hour``, ``endpoint``, ``status_code`` and
``error_type``. :func:`counted` makes that view from raw rows by projection
alone; the hourly rollup (:mod:`reqscope.operators.rollups`) has the same
shape, so a refresh scans the range once and derives every panel from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions.labels import (
    AVG_LATENCY_STEPS,
    ENDPOINT_LATENCY_STEPS,
    ERROR_RATE_STEPS,
    SERVER_ERROR_STEPS,
    health_band,
)
from reqscope.functions.metrics import (
    day_of,
    hour_start,
    is_client_error,
    is_error,
    is_server_error,
    mean_rounded,
    minute_start,
    percent,
)
from reqscope.operators.sizing import bounded_broadcast
from reqscope.sources.tables import time_range

COUNTED_COLUMNS = ["hour", "endpoint", "status_code", "error_type", "requests", "latency_sum"]


def counted(logs: DataFrame) -> DataFrame:
    """Raw rows as a counted view (each row stands for one request)."""
    return logs.select(
        hour_start("timestamp").alias("hour"),
        "endpoint",
        "status_code",
        "error_type",
        F.lit(1).cast("long").alias("requests"),
        F.col("response_time_ms").cast("long").alias("latency_sum"),
    )


def _sum_where(pred) -> F.Column:
    return F.sum(F.when(pred, F.col("requests")).otherwise(F.lit(0)))


def _stat_columns() -> list:
    return [
        F.coalesce(F.sum("requests"), F.lit(0)).cast("long").alias("total_requests"),
        _sum_where(is_error()).alias("_errors"),
        F.sum("latency_sum").alias("_latency"),
        F.coalesce(_sum_where(is_server_error()), F.lit(0)).cast("long").alias("server_errors"),
    ]


def stats(counts: DataFrame) -> DataFrame:
    """One row: requests, error rate and band, mean latency and band, server errors and band."""
    agg = counts.agg(*_stat_columns())
    rate = percent(F.col("_errors"), F.col("total_requests"))
    avg = mean_rounded(F.col("_latency"), F.col("total_requests"), 0)
    return agg.select(
        "total_requests",
        rate.alias("error_rate"),
        health_band(rate, ERROR_RATE_STEPS).alias("error_rate_band"),
        avg.alias("avg_response_ms"),
        health_band(avg, AVG_LATENCY_STEPS).alias("latency_band"),
        "server_errors",
        health_band(F.col("server_errors"), SERVER_ERROR_STEPS).alias("server_error_band"),
    )


def error_rate_stat(counts: DataFrame) -> DataFrame:
    """Error percentage stat with its band."""
    return stats(counts).select(F.col("error_rate"), F.col("error_rate_band").alias("band"))


def total_requests_stat(counts: DataFrame) -> DataFrame:
    """Request count stat."""
    return stats(counts).select("total_requests")


def avg_latency_stat(counts: DataFrame) -> DataFrame:
    """Mean latency stat (whole ms) with its band."""
    return stats(counts).select("avg_response_ms", F.col("latency_band").alias("band"))


def server_errors_stat(counts: DataFrame) -> DataFrame:
    """Server error count stat with its band."""
    return stats(counts).select("server_errors", F.col("server_error_band").alias("band"))


def hourly_error_rate(counts: DataFrame) -> DataFrame:
    """Error percentage per clock hour with traffic, in time order."""
    agg = counts.groupBy(F.col("hour").alias("time")).agg(
        F.sum("requests").alias("_n"), _sum_where(is_error()).alias("_e")
    )
    return agg.select("time", percent(F.col("_e"), F.col("_n")).alias("error_rate_pct")).orderBy("time")


def endpoint_latency_table(counts: DataFrame) -> DataFrame:
    """Mean latency per endpoint (whole ms) with its band, slowest first."""
    agg = counts.groupBy("endpoint").agg(F.sum("requests").alias("_n"), F.sum("latency_sum").alias("_s"))
    avg = mean_rounded(F.col("_s"), F.col("_n"), 0)
    return agg.select("endpoint", avg.alias("avg_ms"), health_band(avg, ENDPOINT_LATENCY_STEPS).alias("band")).orderBy(
        F.col("avg_ms").desc(), F.col("endpoint").asc()
    )


def error_type_table(counts: DataFrame) -> DataFrame:
    """Each (error type, status) as a share of the range's errors, no limit."""
    g = counts.where(is_error()).groupBy("error_type", "status_code").agg(F.sum("requests").alias("occurrences"))
    g = g.withColumn("_all", F.sum("occurrences").over(Window.partitionBy()))
    return g.select(
        "error_type", "status_code", "occurrences", percent(F.col("occurrences"), F.col("_all")).alias("pct")
    ).orderBy(F.col("occurrences").desc(), F.col("status_code").asc(), F.col("error_type").asc_nulls_last())


def daily_traffic(counts: DataFrame) -> DataFrame:
    """Requests, server errors and client errors per calendar day, in date order."""
    agg = counts.groupBy(day_of("hour").alias("time")).agg(
        F.sum("requests").alias("total_requests"),
        _sum_where(is_server_error()).alias("server_errors"),
        _sum_where(is_client_error()).alias("client_errors"),
    )
    return agg.orderBy("time")


# Panels over raw rows and a time range (both ends included).

def panel_error_rate(logs: DataFrame, start, end) -> DataFrame:
    """Error percentage over ``start <= timestamp <= end``, with its band."""
    return error_rate_stat(counted(time_range(logs, start, end)))


def panel_total_requests(logs: DataFrame, start, end) -> DataFrame:
    """Number of requests in the range."""
    return total_requests_stat(counted(time_range(logs, start, end)))


def panel_avg_latency(logs: DataFrame, start, end) -> DataFrame:
    """Mean latency in the range (whole ms), with its band."""
    return avg_latency_stat(counted(time_range(logs, start, end)))


def panel_server_errors(logs: DataFrame, start, end) -> DataFrame:
    """Server errors in the range, with its band."""
    return server_errors_stat(counted(time_range(logs, start, end)))


def panel_hourly_error_rate(logs: DataFrame, start, end) -> DataFrame:
    """Error percentage per clock hour with traffic in the range."""
    return hourly_error_rate(counted(time_range(logs, start, end)))


def panel_endpoint_latency(logs: DataFrame, start, end) -> DataFrame:
    """Mean latency per endpoint in the range, slowest first, with bands."""
    return endpoint_latency_table(counted(time_range(logs, start, end)))


def panel_error_types(logs: DataFrame, start, end) -> DataFrame:
    """Each (error type, status) in the range as a share of its errors."""
    return error_type_table(counted(time_range(logs, start, end)))


def panel_daily_traffic(logs: DataFrame, start, end) -> DataFrame:
    """Requests, server and client errors per calendar day in the range."""
    return daily_traffic(counted(time_range(logs, start, end)))


def panels_per_view(logs: DataFrame, views: DataFrame) -> DataFrame:
    """The four stats for every dashboard view, each over its own range.

    Joining every request to every view whose range covers it would copy each
    row once per overlapping view. Instead each range is split into the whole
    minutes it covers, summed from a per-minute rollup (one row per minute of
    history), plus the rows of its two partial edge minutes, taken from the raw
    rows by an equi-join on the minute and filtered exactly. The per-view
    minute list is bounded by the range length; the edge list (two minutes per
    view) is broadcast after a size check.
    """
    per_minute = logs.groupBy(minute_start("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_error(), 1)).alias("e"),
        F.count(F.when(is_server_error(), 1)).alias("s"),
        F.sum(F.col("response_time_ms").cast("long")).alias("l"),
    )
    v = views.select(
        "view_id",
        F.col("range_start").alias("rs"),
        F.col("range_end").alias("re"),
        minute_start("range_start").alias("_fs"),
        minute_start("range_end").alias("_b"),
    ).withColumn("_a", F.when(F.col("_fs") == F.col("rs"), F.col("_fs")).otherwise(F.col("_fs") + F.expr("INTERVAL 1 MINUTE")))

    full = v.where(F.col("_a") < F.col("_b")).select(
        "view_id",
        F.explode(F.sequence(F.col("_a"), F.col("_b") - F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
    )
    from_full = full.join(per_minute, "minute").groupBy("view_id").agg(
        F.sum("n").alias("n"), F.sum("e").alias("e"), F.sum("s").alias("s"), F.sum("l").alias("l")
    )

    edges = v.select(
        "view_id", "rs", "re", "_a", "_b", F.explode(F.array_distinct(F.array("_fs", "_b"))).alias("minute")
    ).where(~((F.col("minute") >= F.col("_a")) & (F.col("minute") < F.col("_b"))))
    edge_rows = (
        logs.select(minute_start("timestamp").alias("minute"), "timestamp", "status_code", "response_time_ms")
        .join(bounded_broadcast(edges), "minute")
        .where((F.col("timestamp") >= F.col("rs")) & (F.col("timestamp") <= F.col("re")))
    )
    from_edges = edge_rows.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_error(), 1)).alias("e"),
        F.count(F.when(is_server_error(), 1)).alias("s"),
        F.sum(F.col("response_time_ms").cast("long")).alias("l"),
    )
    parts = from_full.unionByName(from_edges).groupBy("view_id").agg(
        F.sum("n").alias("n"), F.sum("e").alias("e"), F.sum("s").alias("s"), F.sum("l").alias("l")
    )
    out = views.select("view_id").join(parts, "view_id", "left")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "view_id",
        total.alias("total_requests"),
        percent(F.col("e"), total).alias("error_rate"),
        mean_rounded(F.col("l"), total, 0).alias("avg_response_ms"),
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("server_errors"),
    ).orderBy("view_id")
