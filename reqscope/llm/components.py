"""Connected components of a table of links, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared directory and read it back.

    This cuts the lineage at files that every executor can read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    ``component`` is the smallest node that links lead to. Every round hangs each
    node's larger neighbours, then its smaller ones, below its smallest neighbour.
    That shortens all paths at once, so the number of rounds grows with the
    logarithm of the number of nodes, until each component is a star. A node with
    very many links is reduced to a minimum before the shuffle.
    """
    edges = saved(_apart(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))), "links")
    total = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = _apart(both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")))
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = saved(_apart(small.union(least.select("node", F.col("low").alias("to")))), "links")
        # A round that changes nothing leaves every node below a root.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == total:
            break
        total = now
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _apart(edges: DataFrame) -> DataFrame:
    return edges.where("node != to").distinct()
