"""Live rollups behind the dashboard, and the exact hourly p95 per endpoint.

The rollup keeps, per bucket, endpoint, status and error type, the request
count and latency sum; in update mode every micro-batch emits the buckets it
changed, and readers keep each key's latest row. Older batches are merged in levels
(:mod:`reqscope.streaming.sinks`), so reads stay small as batches pile up. Panels over whole buckets
follow by summing. Buckets older than the watermark are dropped from state, and
rows for them are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqscope.functions.percentiles import exact_percentile
from reqscope.operators.rollups import ROLLUP_KEYS
from reqscope.streaming.sinks import latest_per_key, read_batches, read_levels, write_batch, write_in_levels
from reqscope.streaming.sources import EVENT_TIME, bucket_start, with_event_time

LATENESS = "10 minutes"
GRAINS = {"hour": "1 hour", "day": "1 day"}
ROLLUP_SCHEMA = (
    "bucket_start timestamp_ntz, endpoint string, status_code int, error_type string, requests bigint, latency_sum bigint"
)
P95_SCHEMA = "hour timestamp_ntz, endpoint string, requests bigint, p95_response_ms double"


def rollup_stream(stream: DataFrame, grain: str = "hour", lateness: str = LATENESS) -> DataFrame:
    """Streaming counts and latency sums per (bucket, endpoint, status, error type).

    Day buckets are calendar days: windows are aligned to the epoch, which in a
    UTC session is midnight of the zone-free day.
    """
    timed = with_event_time(stream, lateness)
    agg = timed.groupBy(F.window(EVENT_TIME, GRAINS[grain]), "endpoint", "status_code", "error_type").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("response_time_ms").cast("long")).alias("latency_sum")
    )
    return agg.select(bucket_start().alias("bucket_start"), "endpoint", "status_code", "error_type", "requests", "latency_sum")


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ROLLUP_KEYS)


def start_rollup(stream: DataFrame, out_dir: str, checkpoint: str, grain: str = "hour", lateness: str = LATENESS,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the rollup current: changed buckets are written every trigger (30 s by default)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_in_levels(batch.withColumn("version", F.lit(batch_id).cast("long")), out_dir, batch_id, _latest)

    return (
        rollup_stream(stream, grain, lateness).writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rollup: each key's row from the latest batch that changed it."""
    return read_levels(spark, out_dir, ROLLUP_SCHEMA + ", version bigint", _latest).drop("version")


def hourly_p95_stream(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Exact p95 latency per endpoint and clock hour, emitted once the hour has closed."""
    timed = with_event_time(stream, lateness)
    agg = timed.groupBy(F.window(EVENT_TIME, "1 hour"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), exact_percentile("response_time_ms", 0.95).alias("p95_response_ms")
    )
    return agg.select(bucket_start().alias("hour"), "endpoint", "requests", "p95_response_ms")


def start_hourly_p95(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = LATENESS,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the hourly p95 stream; each closed hour is written once, per batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return (
        hourly_p95_stream(stream, lateness).writeStream.outputMode("append").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def read_hourly_p95(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every hourly p95 row written so far."""
    return read_batches(spark, out_dir, P95_SCHEMA).drop("batch_id")
