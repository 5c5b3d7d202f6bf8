"""Dense, ordered row ids (1..N) without funnelling rows through one task.

A ``row_number`` over a window with no partition moves every row into one
task. Instead the rows are range-partitioned and sorted on the ordering keys
(Spark samples the keys to cut balanced ranges, so a hot day or endpoint is
split like any other), each row takes its position inside its partition, and
each partition's offset is the number of rows in the partitions before it, a
table of one row per partition. The sorted rows are checkpointed first, so the
partition numbering that positions and offsets rely on is fixed on reliable
storage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.session import shared_dir

_POSITION_BITS = 33


def in_order(df: DataFrame, order_by: list) -> DataFrame:
    """The rows sorted once and checkpointed, with their places in ``_part`` and ``_mono``.

    The partitions stay in order, so files written from the result need no further sort.
    """
    shared_dir(df.sparkSession)
    return df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)


def dense_ids(df: DataFrame, order_by: list, id_col: str = "log_id") -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order_by`` order.

    The ordering should be total (end with a unique key) for the ids to be
    deterministic.
    """
    return numbered(in_order(df, order_by), id_col)


def numbered(ordered: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of :func:`in_order` 1..N in ``id_col``; an existing column of that name is replaced."""
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is over a few thousand rows at most.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    cols = [c for c in ordered.columns if c not in (id_col, "_part", "_mono")]
    return ordered.join(F.broadcast(offsets), "_part").select((F.col("_offset") + position + 1).alias(id_col), *cols)
