"""Merging the small files of a streamed table while readers and ingest go on.

A streamed table holds ``batch_id=N/log_date=D`` folders, so a day's rows lie in a file or more for
every micro-batch. Once a day is closed, its files are merged into few large ones in a
folder of a new *commit* under ``_compacted``. An empty file in ``_commits`` then names the commit and the
first batch that it doesn't hold, in one step of the file system. From then on readers take the day from
the commit and only later batches from their own folders.

So each row is read exactly once at any moment, a stop before that last step changes nothing, and
rows that arrive for a day during or after its merge are read from their batch and merged next time. Replaced
files are kept for readers that still use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.functions.metrics import ntz_literal, seconds_interval
from reqscope.operators.sizing import ROWS_PER_TASK
from reqscope.schema import REQUEST_LOG_SCHEMA
from reqscope.sources.storage import add_marker, file_names, path_exists

TARGET_BYTES = 128 << 20
LATENESS_SECONDS = 600

#: Of each merged day: its commit, and the first batch that isn't in it.
Commits = dict[dt.date, tuple[int, int]]


def merged_days(spark: SparkSession, table: str) -> Commits:
    """The commit that holds each merged day now."""
    days: Commits = {}
    for name in file_names(spark, f"{table}/_commits"):
        commit, batches = map(int, name.split("."))
        for folder in file_names(spark, f"{table}/_compacted/commit={commit}"):
            if folder.startswith("log_date="):
                days[dt.date.fromisoformat(folder.removeprefix("log_date="))] = commit, batches
    return days


def _of_day(days: Commits, place: int) -> Column:
    """A number of each row's day, NULL where it isn't merged; it prunes whole folders."""
    pairs = [F.lit(x) for day, numbers in days.items() for x in (day, numbers[place])]
    return F.try_element_at(F.create_map(*pairs), F.col("log_date")) if pairs else F.lit(None).cast("int")


def read_streamed(spark: SparkSession, table: str, batches: int | None = None) -> DataFrame:
    """The rows of a streamed table with ``log_date``, their ``file``, its ``bytes``, and whether it is ``merged``.

    ``batches`` leaves out that batch and later ones.
    """
    days = merged_days(spark, table)
    about = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    schema = REQUEST_LOG_SCHEMA

    def read(path: str, number: str) -> DataFrame:
        typed = spark.createDataFrame([], schema).withColumn(number, F.lit(0)).withColumn("log_date", F.lit(None).cast("date")).schema
        return spark.read.schema(typed).parquet(path)

    fresh = read(table, "batch_id").where(F.col("batch_id") >= F.coalesce(_of_day(days, 1), F.lit(0)))
    if batches is not None:
        fresh = fresh.where(F.col("batch_id") < batches)
    rows = fresh.select("*", *about, F.lit(False).alias("merged")).drop("batch_id")
    if not days:
        return rows
    merged = read(f"{table}/_compacted", "commit").where(F.col("commit") == _of_day(days, 0))
    return rows.unionByName(merged.select("*", *about, F.lit(True).alias("merged")).drop("commit"))


def files_by_day(rows: DataFrame) -> DataFrame:
    """``log_date, row_count, files, bytes, fresh``: what each day consists of; ``fresh`` counts files not merged yet."""
    files = rows.groupBy("log_date", "file", "bytes", "merged").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("log_date").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.count_if(~F.col("merged")).alias("fresh"))


def closed_before(latest: dt.datetime | None, lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Whether a day had ended ``lateness_seconds`` before the latest request."""
    end = F.col("log_date").cast("timestamp_ntz") + seconds_interval(86_400)
    return F.coalesce(end <= ntz_literal(latest) - seconds_interval(lateness_seconds), F.lit(False)) if latest else F.lit(False)


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the last complete batch."""
    numbers = sorted((int(n.removeprefix("batch_id=")) for n in file_names(spark, table) if n.startswith("batch_id=")), reverse=True)
    return next((n + 1 for n in numbers if path_exists(spark, f"{table}/batch_id={n}/_SUCCESS")), 0)


def compact_closed_days(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, lateness_seconds: int = LATENESS_SECONDS) -> int:
    """Merge the files of every closed day that has several; return the number of days merged.

    A day gets one file for every ``target_bytes`` that it holds, or part of that.
    """
    batches = next_batch(spark, table)
    if not batches:
        return 0
    rows = read_streamed(spark, table, batches)
    latest = rows.agg(F.max("timestamp")).first()[0]
    # One row for each day of the calendar.
    days = files_by_day(rows).where(closed_before(latest, lateness_seconds) & (F.col("files") > 1) & (F.col("fresh") > 0)).collect()
    if not days:
        return 0
    parts = F.create_map(*[F.lit(x) for d in days for x in (d.log_date, -(-d.bytes // target_bytes))])
    part = F.pmod(F.xxhash64("log_id", "timestamp", "endpoint"), F.element_at(parts, F.col("log_date")))
    chosen = rows.where(F.col("log_date").isin([d.log_date for d in days])).drop("file", "bytes", "merged").withColumn("_part", part)
    commits = [int(n.removeprefix("commit=")) for n in file_names(spark, f"{table}/_compacted") if n.startswith("commit=")]
    commit = max(commits, default=0) + 1
    # Enough tasks that few of them sort the rows of several files.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(d.row_count for d in days) // ROWS_PER_TASK))
    chosen.repartition(tasks, "log_date", "_part").sortWithinPartitions("log_date", "timestamp", "log_id").drop("_part").write.partitionBy(
        "log_date").parquet(f"{table}/_compacted/commit={commit}")
    add_marker(spark, f"{table}/_commits/{commit:012d}.{batches}")
    return len(days)


def compaction_report(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge a table's closed days and return each day's rows and files, before and after."""
    before = files_by_day(read_streamed(spark, table)).select("log_date", F.col("files").alias("files_before"))
    before = spark.createDataFrame(before.collect(), "log_date date, files_before bigint")
    compact_closed_days(spark, table, target_bytes)
    rows = read_streamed(spark, table)
    closed = closed_before(rows.agg(F.max("timestamp")).first()[0])
    return files_by_day(rows).join(before, "log_date").select(
        "log_date", closed.alias("closed"), "row_count", "files_before", F.col("files").alias("files_after")).orderBy("log_date")
