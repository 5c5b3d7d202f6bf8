"""Exact percentiles over any time range from stored latency counts.

How often each latency occurred per clock hour and endpoint adds up over hours, unlike a
percentile, and exact percentiles follow from the sums. So a range's whole hours are answered from
the counts, whose size is bounded by hours, endpoints and latencies, and only the
hours that a range cuts are read from the log.

Many ranges overlap, so counts are not copied into each range that holds them. An endpoint's counts are
sorted by hour once, and all its ranges are answered together (:mod:`reqscope.functions.range_ranks`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqscope.functions import range_ranks
from reqscope.functions.metrics import hour_start, ntz_literal, seconds_interval
from reqscope.llm.code import share_code
from reqscope.operators.sizing import bounded_broadcast

#: So many ranges, counted once for each endpoint, are answered at once.
ANSWERED_AT_ONCE = 500_000


def hourly_latency_counts(logs: DataFrame) -> DataFrame:
    """``hour, endpoint, response_time_ms, requests``."""
    return logs.groupBy(hour_start("timestamp").alias("hour"), "endpoint", "response_time_ms").agg(F.count(F.lit(1)).alias("requests"))


def _hour_index(hour: Column | str) -> Column:
    """Hours since 1970 of a whole hour."""
    return F.timestamp_diff("HOUR", ntz_literal("1970-01-01 00:00:00"), F.col(hour) if isinstance(hour, str) else hour)


def tail_latency(rows: DataFrame, spans: list[tuple[int, int, int]]) -> DataFrame:
    """``view_id, endpoint, requests, p95_response_ms, p99_response_ms`` where a view has requests.

    ``spans`` holds each view's id, first whole hour and the hour after its last one. ``rows`` are latency
    counts ``endpoint, cut, at, value, n``: those of a whole hour ``at``, or if ``cut``, those that only the view ``at`` has.
    """
    share_code(rows.sparkSession)
    ids, first, last = np.array(sorted(spans), dtype=np.int64).reshape(-1, 3).T
    base = int(first.min(initial=last.max(initial=0)))
    hours = max(0, int(last.max(initial=base)) - base)
    # An endpoint has a place for each hour, and after them one for the cut hours of each view.
    width, own = hours + len(ids), hours + np.arange(len(ids))
    begins, stops = np.stack((first - base, own)), np.stack((np.maximum(first, last) - base, own + 1))
    step = max(1, ANSWERED_AT_ONCE // max(1, len(ids)))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in range_ranks.whole_groups(batches, ["endpoint"]):
            cut = table["cut"].to_numpy()
            at, values, n = (table[c].to_numpy() for c in ("at", "value", "n"))
            places = groups * width + np.where(cut, hours + np.searchsorted(ids, at), at - base)
            for group in range(0, int(groups[-1]) + 1, step):
                some = np.arange(group, min(group + step, int(groups[-1]) + 1))
                low, high = np.searchsorted(groups, (group, group + step))
                starts, ends = (
                    np.searchsorted(places[low:high], (some[:, None] * width + edge[:, None]).reshape(2, -1)) for edge in (begins, stops))
                total = range_ranks.running(n[low:high])
                sizes = (total[ends] - total[starts]).sum(axis=0)
                held = np.flatnonzero(sizes)
                starts, ends, sizes = starts[:, held], ends[:, held], sizes[held]
                p95, p99 = (range_ranks.percentiles(values[low:high], n[low:high], starts, ends, sizes, p)[0] for p in (95, 99))
                names = table["endpoint"].take(pa.array(np.searchsorted(groups, some[held // len(ids)]))).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[held % len(ids)]), names, *map(pa.array, (sizes, p95, p99))],
                    ["view_id", "endpoint", "requests", "p95_response_ms", "p99_response_ms"])

    used = rows.where(F.col("cut") | F.col("at").between(base, base + hours - 1))
    return used.repartition("endpoint").sortWithinPartitions("endpoint", "cut", "at").mapInArrow(
        answered, "view_id long, endpoint string, requests long, p95_response_ms double, p99_response_ms double")


def tail_latency_by_view(logs: DataFrame, counts: DataFrame, views: DataFrame) -> DataFrame:
    """Each view's endpoints with their tail latency from ``range_start`` to ``range_end``, both included.

    ``counts`` are the stored :func:`hourly_latency_counts` of ``logs``.
    """
    an_hour = seconds_interval(3600)
    start, end = F.col("range_start"), F.col("range_end")
    # The hour of the range's end is always cut, as the end itself belongs to it.
    first, last = F.when(hour_start(start) == start, start).otherwise(hour_start(start) + an_hour), hour_start(end)
    ranges = views.where(start <= end).select("view_id", "range_start", "range_end", first.alias("_first"), last.alias("_last"))
    whole = counts.select("endpoint", F.lit(False).alias("cut"), _hour_index("hour").alias("at"), "response_time_ms", "requests")
    cut = ranges.select("*", F.explode(F.array_distinct(F.array(hour_start(start), "_last"))).alias("hour")).where(
        (F.col("hour") < F.col("_first")) | (F.col("hour") == F.col("_last")))
    edges = logs.withColumn("hour", hour_start("timestamp")).join(bounded_broadcast(cut), "hour").where(
        F.col("timestamp").between(start, end)).groupBy("view_id", "endpoint", "response_time_ms").agg(F.count(F.lit(1)).alias("requests"))
    rows = whole.union(edges.select("endpoint", F.lit(True), "view_id", "response_time_ms", "requests")).select(
        "endpoint", "cut", "at", F.col("response_time_ms").cast("long").alias("value"), F.col("requests").alias("n"))
    # One small row for each recorded view.
    spans = ranges.select("view_id", _hour_index("_first"), _hour_index("_last")).collect()
    return tail_latency(rows, [tuple(r) for r in spans])
