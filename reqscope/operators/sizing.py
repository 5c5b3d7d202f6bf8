"""Size-checked broadcasts and shuffles.

A side of a join is broadcast only after counting it: below the bound every
executor gets a copy and the large side is never shuffled; above it the join is
left to the planner (a shuffle join, with AQE splitting skewed partitions).

A task that must hold its rows in memory gets a bounded number of them, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
ROWS_PER_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def parts_for(df: DataFrame) -> int:
    """How many partitions hold at most about ``ROWS_PER_TASK`` rows each; at least the session's number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))
