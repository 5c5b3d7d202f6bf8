"""Jobs over incoming CSV log files (the ``log_lines`` table of a tables folder):
parse, validate, summarise, quarantine, and load into the stored table."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.functions.metrics import is_client_error, is_server_error, mean_rounded
from reqscope.operators.ids import dense_ids
from reqscope.operators.sizing import bounded_broadcast
from reqscope.schema import REQUEST_COLUMNS
from reqscope.session import ensure_utc, new_run_dir
from reqscope.sources import log_files
from reqscope.sources.storage import write_day_partitioned, written
from reqscope.sources.tables import read_request_log, read_table
from reqscope.streaming.compaction import next_batch, read_streamed
from reqscope.streaming.sinks import write_batch

log = logging.getLogger(__name__)

# Loaded rows are numbered by time, then file and line, which is unique.
LOAD_ORDER = ["timestamp", "file_name", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "log_lines").select("file_name", "line_no", "line")


def _checked(lines: DataFrame) -> DataFrame:
    return log_files.with_violations(log_files.split_fields(lines))


def parse_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line typed by its file's header, nothing rejected."""
    return log_files.typed(log_files.split_fields(_lines(spark, tables_dir))).orderBy("file_name", "line_no")


def log_file_violations(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every invalid field of every data row, written to a quarantine folder."""
    out = quarantine_dir or new_run_dir(spark, "quarantine")
    log_files.violation_rows(_checked(_lines(spark, tables_dir))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).orderBy("file_name", "line_no", "column_name")


def log_file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: data lines, invalid rows, accepted."""
    lines = _lines(spark, tables_dir)
    return log_files.file_summary(lines, _checked(lines)).orderBy("file_name")


def _checked_once(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Parse and validate every line once, written to the run folder.

    The summary, the quarantine and the load all read this table, so the
    regular-expression parsing runs once, and a lost executor recomputes from
    the written table rather than from the raw lines.
    """
    _checked(lines).write.mode("errorifexists").parquet(f"{run}/checked")
    return spark.read.parquet(f"{run}/checked")


def _numbered(rows: DataFrame) -> DataFrame:
    numbered = dense_ids(rows.withColumn("log_id", F.lit(None).cast("long")), LOAD_ORDER, "log_id")
    return numbered.select(*REQUEST_COLUMNS, "log_date", "file_name", "line_no")


def _accepted_rows(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """The rows of files without invalid rows; the others go to ``run/rejected``, all files to ``run/summary``."""
    checked = _checked_once(spark, lines, run)
    log_files.file_summary(lines, checked).write.mode("errorifexists").parquet(f"{run}/summary")
    summary = spark.read.parquet(f"{run}/summary")
    rejected = summary.where(~F.col("accepted")).select("file_name")
    accepted = summary.where(F.col("accepted")).select("file_name")
    log_files.violation_rows(checked).join(bounded_broadcast(rejected), "file_name").write.mode("errorifexists").parquet(
        f"{run}/rejected"
    )
    return log_files.valid_rows(checked).join(bounded_broadcast(accepted), "file_name")


def load_log_files(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                   run_dir: str | None = None) -> DataFrame:
    """Load the incoming files of a tables folder (its ``log_lines`` table);
    see :func:`load_lines`."""
    return load_lines(spark, _lines(spark, tables_dir), table_path, run_dir)


def load_csv_files(spark: SparkSession, csv_dir: str, table_path: str | None = None,
                   run_dir: str | None = None) -> DataFrame:
    """Load the CSV files under ``csv_dir``; see :func:`load_lines`."""
    from reqscope.sources.csv_files import read_csv_lines

    ensure_utc(spark)
    return load_lines(spark, read_csv_lines(spark, csv_dir), table_path, run_dir)


def load_lines(spark: SparkSession, lines: DataFrame, table_path: str | None = None,
               run_dir: str | None = None) -> DataFrame:
    """Load every file that has no invalid row; reject the others whole.

    Rejected files and their invalid rows go to ``run_dir/rejected``; the
    per-file summary to ``run_dir/summary``. Accepted rows are numbered 1..N
    by time, file and line, written partitioned by day, and become the table's
    new version only after the write completes, so a rerun after a stop gives the
    same table. Returns the loaded table.
    """
    run = run_dir or new_run_dir(spark, "load")
    target = table_path or f"{run}/request_log"
    rows = _accepted_rows(spark, lines, run)
    loaded = write_day_partitioned(_numbered(rows).drop("file_name", "line_no"), target, ["log_id"])
    log.info("loaded %d rows into %s; rejected files are listed in %s/rejected", loaded, target, run)
    return read_request_log(spark, target).select(*REQUEST_COLUMNS)


def reload_log_table(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     run_dir: str | None = None) -> DataFrame:
    """All-or-nothing load of every file, as a single transaction would do it.

    Every row of every file is validated first. If any is invalid, the
    offending fields are written to ``run_dir/violations``, the failure is
    logged, the table is left as it was and no rows are returned. Otherwise
    all rows replace the table at once and one row with the count is returned.
    """
    run = run_dir or new_run_dir(spark, "reload")
    target = table_path or f"{run}/request_log"
    lines = _lines(spark, tables_dir)
    checked = _checked_once(spark, lines, run)
    log_files.violation_rows(checked).write.mode("errorifexists").parquet(f"{run}/violations")
    bad = spark.read.parquet(f"{run}/violations")
    if not bad.isEmpty():
        log.error("reload refused: %d invalid fields, listed in %s/violations", bad.count(), run)
        return spark.createDataFrame([], "loaded_rows bigint")
    loaded = write_day_partitioned(_numbered(log_files.valid_rows(checked)).drop("file_name", "line_no"), target, ["log_id"])
    return spark.createDataFrame([(loaded,)], "loaded_rows bigint")


def merge_lines(spark: SparkSession, lines: DataFrame, table: str, run_dir: str | None = None) -> DataFrame:
    """Add the requests of incoming files that a streamed table doesn't hold, each once.

    Two requests are the same if all columns but ``log_id`` agree, NULL with NULL. Files are accepted or
    rejected whole as in :func:`load_lines`. What is new gets ids above the highest stored one and becomes a
    batch of its own, so files of other days aren't touched, and merging the same files again, or after a
    stop, adds nothing twice. No stream may write to the table meanwhile. Returns the figures of the days
    that gained requests.
    """
    rows = _accepted_rows(spark, lines, run_dir or new_run_dir(spark, "merge"))
    same = [c for c in REQUEST_COLUMNS if c != "log_id"]
    incoming = written(rows.select(*same, "log_date").distinct(), "merge-incoming")
    stored = read_streamed(spark, table)
    # One row for each day of the calendar; the others are neither read nor written.
    days = [r[0] for r in incoming.select("log_date").distinct().collect()]
    there = stored.where(F.col("log_date").isin(days)).select(*(F.col(c).alias(f"_{c}") for c in same))
    new = incoming.join(there, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same)), "left_anti")
    highest = stored.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    numbered = dense_ids(new.withColumn("log_id", F.lit(None).cast("long")), [F.col(c).asc_nulls_first() for c in same], "log_id")
    added = written(numbered.withColumn("log_id", F.col("log_id") + highest).select(*REQUEST_COLUMNS, "log_date"), "merge-added")
    gained = added.groupBy("log_date").agg(F.count(F.lit(1)).alias("added_requests"))
    changed = [r[0] for r in gained.select("log_date").collect()]
    if changed:
        write_batch(added.repartition("log_date"), table, next_batch(spark, table), partition_by=["log_date"])
    after = read_streamed(spark, table).where(F.col("log_date").isin(changed)).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("total_requests"), F.count_if(is_server_error()).alias("server_errors"), F.count_if(is_client_error()).alias("client_errors"),
        mean_rounded(F.sum(F.col("response_time_ms").cast("long")), F.count(F.lit(1)), 1).alias("avg_response_ms"))
    return gained.join(after, "log_date").withColumnRenamed("log_date", "day").orderBy("day")
