"""Writing the stored request table and replacing it without a gap.

A table's folder holds its versions, each in a folder of its own, and empty files in
``_versions`` whose names number them. Readers follow the highest number
(:func:`current_version`). A replacement writes a new version first and adds its file
last, in one step of the file system. So a stop at any moment leaves the table as it was or
as it is to be, and readers that started before go on with the version they began with. Older
versions are kept. A folder without ``_versions`` is a plain table and is read as it is, also while
its first version is written, as Spark passes over names that start with an underscore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reqscope.session import new_run_dir

# Parquet writer settings for the stored table: bloom filters let equality
# filters on endpoint and status skip row groups, as time order lets range
# filters on timestamp do.
TABLE_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#endpoint": "true",
    "parquet.bloom.filter.enabled#status_code": "true",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared directory and read it back.

    What several steps use is then computed once, and a lost executor repeats no more
    than reading it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none where there is no such folder."""
    fs, p, _ = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def add_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is there at once or not at all."""
    fs, p, _ = _fs(spark, path)
    if not fs.createNewFile(p):
        raise FileExistsError(path)


def current_version(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's rows now."""
    fs, path, _ = _fs(spark, table)
    versions = file_names(spark, f"{table}/_versions") if fs.exists(path) and fs.getFileStatus(path).isDirectory() else []
    return f"{table}/{versions[-1].split('.', 1)[1]}" if versions else table


def write_day_partitioned(df: DataFrame, target: str, order: list[str], date_col: str = "log_date",
                          options: dict | None = None) -> int:
    """Make ``df``, partitioned by ``date_col``, the new version of ``target``; return its number of rows.

    The rows keep their partitioning (callers range-sort by time first, so each
    task writes one contiguous time slice into the one or two day folders it
    spans) and are sorted within each task by the day and then ``order``. The
    writer needs its input grouped by the day column; sorting by it first keeps
    the time order inside each file. Rows are counted as they are written.
    """
    spark = df.sparkSession
    version = f"_version-{uuid.uuid4().hex[:12]}"
    counted = Observation()
    observed = df.observe(counted, F.count(F.lit(1)).alias("rows"))
    writer = observed.sortWithinPartitions(date_col, *order).write.mode("error").partitionBy(date_col)
    for k, v in (options if options is not None else TABLE_WRITE_OPTIONS).items():
        writer = writer.option(k, v)
    writer.parquet(f"{target}/{version}")
    publish_version(spark, target, version)
    return counted.get["rows"]


def publish_version(spark: SparkSession, table: str, version: str) -> None:
    """Make a complete folder below ``table`` the one that readers follow."""
    versions = file_names(spark, f"{table}/_versions")
    number = 1 + int(versions[-1].split(".", 1)[0]) if versions else 1
    add_marker(spark, f"{table}/_versions/{number:012d}.{version}")
