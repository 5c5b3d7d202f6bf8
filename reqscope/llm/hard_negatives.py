"""Hard negatives for contrastive training, found by a vertical scan of the dimensions.

For an anchor vector, its *positives* are the best-scoring vectors of its own label. A
hard negative has another label and scores a little below a positive: between
``LOW_PERCENT`` and ``HIGH_PERCENT`` of the positive's score. Scores are inner products.

Vectors lie in blocks, one column per dimension. An anchor reads the columns in falling
order of its own components' size and adds up each vector's score. The columns that are
still unread can add no less and no more than the anchor's components allow between each
column's smallest and largest value. So after every few columns, vectors that can't reach
a wanted range of scores any more, or can't be among its best, leave the bitmap of
candidates. Few rows are read to the end, and those exactly.

Anchors are gathered into groups, and each pair of a group and a block is one unit of
work of bounded size that returns at most a few rows for each anchor; the best of all blocks
are kept at the end. Hence both tables may grow, and one label may hold most rows.

Rows without an id, a label or a vector, or with a null or non-finite component, take no part. Of
rows that share a ``vec_id`` the one with the smallest label, then vector, counts. Vectors
are compared with those of their own length only. Ties go to the smaller id. Scores are
exact up to 2**63. Empty tables give empty results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.llm.code import share_code
from reqscope.llm.components import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT = 50
HIGH_PERCENT = 95
BLOCK_ROWS = 16_384
GROUP_ROWS = 2_048
COLUMNS_AT_ONCE = 8
ANY_SCORE = (-(1 << 62), 1 << 62)

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def labelled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: components as whole numbers, unusable rows left out."""
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.*")


def in_any_window(lower: np.ndarray, upper: np.ndarray, windows: list[tuple[int, int]], k: int) -> np.ndarray:
    """Whether each score, between its two bounds, can be among the best ``k`` of a window."""
    possible = np.zeros(len(lower), dtype=bool)
    for low, high in windows:
        certain = lower[(lower >= low) & (upper <= high)]
        if len(certain) >= k:
            low = max(low, np.partition(certain, len(certain) - k)[len(certain) - k])
        possible |= (upper >= low) & (lower <= high)
    return possible


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, extremes: tuple[np.ndarray, np.ndarray], rows: np.ndarray,
                  windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that are among the best ``k`` of a window, ties included, and their scores.

    ``columns`` has a row per dimension, ``extremes`` the smallest and largest value of each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * extremes[0], anchor * extremes[1]
    least, most = (np.append(np.cumsum(f(*ends)[order][::-1])[::-1], 0) for f in (np.minimum, np.maximum))
    scores = np.zeros(len(rows), dtype=columns.dtype)
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        read = order[at : at + COLUMNS_AT_ONCE]
        values = columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows]
        scores = scores + anchor[read] @ values
        left = at + len(read)
        kept = in_any_window(scores + least[left], scores + most[left], windows, k)
        if not kept.all():
            rows, scores = rows[kept], scores[kept]
    return rows, scores


def score_window(positive_score: int) -> tuple[int, int]:
    """The scores that make a hard negative for a positive; none for a negative score."""
    return -(-LOW_PERCENT * positive_score // 100), HIGH_PERCENT * positive_score // 100


def vector_blocks(rows: DataFrame, number: str, size: int) -> tuple[DataFrame, int]:
    """``rows`` gathered into blocks of about ``size``, numbered in ``number``, and how many numbers there are."""
    blocks = 1 + rows.count() // size
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(number)
    gathered = rows.groupBy(dealt, F.size("vector").alias("dims")).agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
    return saved(gathered, f"negatives-{number}"), blocks


def unpacked(table: pa.Table) -> tuple[pa.StructArray, np.ndarray]:
    """The rows of a block and their vectors as a matrix."""
    rows = pc.list_flatten(table["rows"]).combine_chunks()
    vectors = pc.list_flatten(pc.struct_field(rows, "vector"))
    return rows, vectors.to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def scan_unit(anchors: pa.Table, block: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The best ``k`` vectors of a block for each anchor of a group, or for each of its positives."""
    found: list[tuple[int, int | None, int | None, int, int]] = []
    if anchors.num_rows and block.num_rows:
        asked, queries = unpacked(anchors)
        there, vectors = unpacked(block)
        largest = int(np.abs(queries).max()) * int(np.abs(vectors).max()) * vectors.shape[1]
        kind = np.float64 if largest < 1 << 53 else np.int64
        queries, columns = queries.astype(kind), np.ascontiguousarray(vectors.T, dtype=kind)
        extremes = columns.min(axis=1), columns.max(axis=1)
        ids, labels = (pc.struct_field(there, n).to_numpy() for n in ("vec_id", "label"))
        askers, kinds = (pc.struct_field(asked, n).to_pylist() for n in ("vec_id", "label"))
        listed = [None] * len(askers) if same_label else pc.struct_field(asked, "positives").to_pylist()
        for asker, label, of_asker, anchor in zip(askers, kinds, listed, queries):
            own = labels == label
            rows = np.flatnonzero(own & (ids != asker) if same_label else ~own)
            positives = [(None, None)] if same_label else [(p["found_id"], p["score"]) for p in of_asker]
            windows = {s: ANY_SCORE if s is None else score_window(s) for _, s in positives}
            wanted = [w for w in windows.values() if w[0] <= w[1]]
            if not wanted or not len(rows):
                continue
            rows, scores = vertical_scan(anchor, columns, extremes, rows, wanted, k)
            best = np.lexsort((ids[rows], -scores))
            rows, scores = ids[rows][best], scores[best].astype(np.int64)
            for positive, score in positives:
                low, high = windows[score]
                inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                found += [(asker, positive, score, i, s) for i, s in zip(rows[inside].tolist(), scores[inside].tolist())]
    columns_found = list(zip(*found)) or [()] * 5
    names = [c.split()[0] for c in FOUND.split(", ")]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns_found)})


def best_matches(anchors: DataFrame, blocks: DataFrame, parts: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows over all blocks, with their ``rank``, for each anchor or each of its positives."""
    gathered, groups = vector_blocks(anchors, "group", GROUP_ROWS)
    left = gathered.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    unit = ["group", "part", "dims"]

    def scan(asked: pa.Table, there: pa.Table) -> pa.Table:
        return scan_unit(asked, there, same_label, k)

    found = left.groupBy(*unit).cogroup(right.groupBy(*unit)).applyInArrow(scan, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; ``is_anchor`` chooses anchors by their
    ``vec_id``. Up to three negatives are ranked for each of an anchor's up to five positives.
    """
    share_code(rows.sparkSession)
    usable = saved(labelled_vectors(rows), "negatives-vectors")
    blocks, parts = vector_blocks(usable, "part", BLOCK_ROWS)
    anchors = usable.where(is_anchor)
    positives = best_matches(anchors, blocks, parts, True, POSITIVES)
    grouped = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    negatives = best_matches(saved(anchors.join(grouped, "vec_id"), "negatives-anchors"), blocks, parts, False, NEGATIVES)
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
