"""Time-bucketed rollups: request counts and latency sums per bucket, endpoint,
status and error type.

A rollup is what a live dashboard store keeps: it is additive, so panels over
any range made of whole buckets follow by summing, and its size is bounded by
buckets x endpoints x statuses x error types rather than by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.functions.metrics import day_start, hour_start

ROLLUP_KEYS = ["bucket_start", "endpoint", "status_code", "error_type"]


def rollup(logs: DataFrame, grain: str = "hour") -> DataFrame:
    """Counts and latency sums per (bucket, endpoint, status, error type).

    ``grain`` is ``hour`` (clock hours) or ``day`` (calendar days). NULL error
    types form their own group, as ``groupBy`` treats NULLs as equal.
    """
    bucket = hour_start("timestamp") if grain == "hour" else day_start("timestamp")
    return logs.groupBy(bucket.alias("bucket_start"), "endpoint", "status_code", "error_type").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("response_time_ms").cast("long")).alias("latency_sum")
    )


def as_counted(hourly: DataFrame) -> DataFrame:
    """An hourly rollup in the counted shape the dashboard panels aggregate."""
    return hourly.select(
        F.col("bucket_start").alias("hour"), "endpoint", "status_code", "error_type", "requests", "latency_sum"
    )
