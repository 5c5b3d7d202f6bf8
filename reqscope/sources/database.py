"""Reading an existing relational database's request table.

The table is read over JDBC in parallel: the id range is fetched first (one
aggregate query the database answers from its primary key), then split into
``num_partitions`` slices of ``log_id``, each read by its own task. Times are
read zone-free (``preferTimestampNTZ``), matching a ``TIMESTAMP`` column
without time zone. The JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.schema import REQUEST_LOG_SCHEMA

ROWS_PER_PARTITION = 2_000_000


def _options(url: str, properties: dict | None) -> dict:
    opts = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
    opts.update(properties or {})
    return opts


def read_logs_from_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                            num_partitions: int | None = None) -> DataFrame:
    """The request table of a database, split on ``log_id`` for parallel reads."""
    opts = _options(url, properties)
    bounds = (
        spark.read.format("jdbc").options(**opts)
        .option("query", f"SELECT MIN(log_id) AS lo, MAX(log_id) AS hi, COUNT(*) AS n FROM {table}")
        .load().first()
    )
    lo, hi, n = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None, bounds["n"] if bounds else 0
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if lo is not None and hi is not None and hi > lo:
        parts = num_partitions or max(1, -(-int(n) // ROWS_PER_PARTITION))
        reader = (
            reader.option("partitionColumn", "log_id").option("lowerBound", str(lo))
            .option("upperBound", str(hi + 1)).option("numPartitions", str(parts))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_LOG_SCHEMA.fields])
