"""Exact top-k search by inner product with block-at-a-time pruning.

The candidates are put in an order that has similar vectors together, and cut into
ranges of ``BLOCK_ROWS`` vectors. A range keeps, per component, its largest and
smallest value; with them a query gets an upper bound of its score in the range: the
sum, over components, of the larger of the two products. A query visits the ranges in
falling order of that bound, scores all of a range's vectors from the range's own
table, and stops at the first range whose bound lies below the k-th best score found
so far. Nothing after it can enter the result, so the result is exact.

Ranges are gathered into *parts* and queries into *groups*. Each pair of a group
and a part is one unit of work of bounded size, so both tables may grow; a unit
returns at most k rows per query, and the best k of all parts are kept at the end.

Vectors that are null, empty, or hold a null or non-finite component take no part;
only vectors of one length are compared with each other. Ties go to the smaller id. Ids
should be unique: all rows of a repeated query id share one ranking, where a match can stand more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqscope.llm.code import share_code

SCALE = 64
BLOCK_ROWS = 256
PART_ROWS = 16_384
GROUP_ROWS = 2_048

FOUND = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, vector``: components as whole numbers, unusable vectors left out."""
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def similar_together(rows: np.ndarray) -> np.ndarray:
    """An order of ``rows`` that keeps similar ones in the same blocks.

    The rows are halved again and again, each time across the direction in which they spread most.
    """
    done, open_ranges = [], [np.arange(len(rows))]
    while open_ranges:
        here = open_ranges.pop()
        if len(here) <= BLOCK_ROWS:
            done.append(here)
            continue
        apart = rows[here] - rows[here].mean(axis=0)
        widest = np.linalg.eigh(apart.T @ apart)[1][:, -1]
        here = here[np.argsort(apart @ widest, kind="stable")]
        blocks = -(-len(here) // BLOCK_ROWS)
        cut = (blocks + 1) // 2 * BLOCK_ROWS
        open_ranges += [here[cut:], here[:cut]]
    return np.concatenate(done)


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[list[tuple[int, int, int]], int]:
    """The best ``k`` of ``rows`` for each query, its own id left out, and how many blocks were scored for all.

    Values are whole numbers held as doubles, which keeps sums below 2**53 exact.
    """
    order = similar_together(rows)
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    found, scored = [], 0
    for query, own, bound in zip(queries, query_ids, bounds):
        scores, places = np.empty(0), np.empty(0, dtype=np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(scores) == k and bound[block] < scores[-1]:
                break
            scored += 1
            here = slice(starts[block], starts[block] + BLOCK_ROWS)
            new = rows[here] @ query
            wanted = (ids[here] != own) & (new >= scores[-1] if len(scores) == k else True)
            if wanted.any():
                scores, places = np.concatenate((scores, new[wanted])), np.concatenate((places, ids[here][wanted]))
                best = np.lexsort((places, -scores))[:k]
                scores, places = scores[best], places[best]
        found += [(own, p, s) for p, s in zip(places.tolist(), scores.astype(np.int64).tolist())]
    return found, scored


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's best ``k`` candidates but itself.

    Both tables hold ``vec_id, vector`` as from :func:`whole_vectors`.
    """
    share_code(queries.sparkSession)
    parts = 1 + candidates.count() // PART_ROWS
    groups = 1 + queries.count() // GROUP_ROWS

    def dealt(rows: DataFrame, is_query: bool, own: int, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        all_others = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        names = ("group", "part") if is_query else ("part", "group")
        return rows.select("vec_id", "vector", F.lit(is_query).alias("is_query"), mine.alias(names[0]), all_others.alias(names[1]))

    units = dealt(queries, True, groups, parts).unionByName(dealt(candidates, False, parts, groups))

    def unit(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.groupby(rows["vector"].map(len)):
            asked, there = same[same["is_query"]], same[~same["is_query"]].sort_values("vec_id")
            if len(asked) and len(there):
                q, x = (np.stack(t["vector"].to_numpy()).astype(np.float64) for t in (asked, there))
                found += search(q, asked["vec_id"].to_numpy(), x, there["vec_id"].to_numpy(), k)[0]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = units.groupBy("group", "part").applyInPandas(unit, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    rows = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_k(rows.where(F.col("vec_id") % 20 == 0), rows, 20)
