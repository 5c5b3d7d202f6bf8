"""Quality classifier: gradient-boosted trees over statistics of a text.

Every text is described by the numbers of :func:`statistics`. Trees are grown on
histograms: each statistic is cut into at most ``BINS`` ranges, and a level of a
tree takes one pass of sums per range. A trained :class:`Forest` is a few flat
arrays; all rows of a batch walk down a tree together.

Training uses at most ``MAX_TRAINING_ROWS`` labelled documents, whose statistics
(not texts) come to the driver. Scoring is a column expression without a shuffle.
Null text counts as empty and is scored like any other.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.code import share_code
from reqscope.llm.labelled import fold, training_documents

BINS = 64
DEPTH = 4
TREES = 120
LEARNING_RATE = 0.1
LEAF_PENALTY = 1.0
ACCEPTED = 0.3

_KINDS = np.zeros((256, 6), dtype=np.float64)
_KINDS[ord("a") : ord("z") + 1, 0] = 1
_KINDS[ord("A") : ord("Z") + 1, 1] = 1
_KINDS[ord("0") : ord("9") + 1, 2] = 1
_KINDS[[9, 10, 11, 12, 13, 32], 3] = 1
_KINDS[[ord(c) for c in ".,;:?'\"()-"], 4] = 1
_KINDS[128:, 5] = 1


def statistics(text: str) -> list[float]:
    """Numbers that describe a whole text, whatever its language."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size = max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    times = Counter(words)
    top = times.most_common(5)
    pairs = len(set(zip(words, words[1:])))
    share = counts[counts > 0] / size
    return [
        float(np.log1p(len(raw))), float(np.log1p(len(words))), len(text) / n,
        *(counts @ _KINDS / size).tolist(),
        1 - counts @ _KINDS.sum(axis=1).clip(0, 1) / size,
        float(-(share * np.log(share)).sum()),
        len(times) / n, pairs / n,
        top[0][1] / n if top else 0.0, sum(c for _, c in top) / n,
        sum(map(len, times)) / max(1, len(times)),
        len(set(lines)) / len(lines), len(lines) / n,
        sum(c for w, c in times.items() if len(w) <= 3) / n,
        sum(c for w, c in times.items() if not w[-1].isalnum()) / n,
        sum(c for w, c in times.items() if w[0].isupper()) / n,
    ]


@dataclass
class Forest:
    """Trees of one depth as arrays: ``feature`` and ``limit`` by tree and node, ``leaf`` by tree and leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(leaf) + 1]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Grow a forest on statistics ``x`` and labels ``y`` (0 or 1).

    Each node takes the split with the largest gain of the logistic loss's second
    order approximation. Without rows of both labels every score is the same.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    nodes, leaves = (1 << depth) - 1, 1 << depth
    if len(np.unique(y)) < 2:
        return Forest(base, np.zeros((0, nodes), dtype=np.int64), np.zeros((0, nodes)), np.zeros((0, leaves)))
    width = x.shape[1]
    limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(limits[f], x[:, f]) for f in range(width)])
    total, forest = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, limit = np.zeros(nodes, dtype=np.int64), np.full(nodes, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, here = (1 << level) - 1, 1 << level
            at = (node - first) * BINS
            sums = np.stack([[np.bincount(at + b, weights=w, minlength=here * BINS).reshape(here, BINS) for w in (slope, bend)] for b in binned])
            below = sums.cumsum(axis=3)
            whole = below[..., -1:]
            gain = sum(g[:, 0] ** 2 / (g[:, 1] + LEAF_PENALTY) for g in (below, whole - below)) - whole[:, 0] ** 2 / (whole[:, 1] + LEAF_PENALTY)
            gain[np.minimum(below[:, 1], (whole - below)[:, 1]) < 1e-3] = 0
            best = gain.transpose(1, 0, 2).reshape(here, -1)
            chosen = best.argmax(axis=1)
            for i, c in enumerate(chosen.tolist()):
                f, b = divmod(c, BINS)
                if best[i, c] > 1e-6 and b < len(limits[f]):
                    feature[first + i], limit[first + i] = f, limits[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        at = node - nodes
        leaf = LEARNING_RATE * np.bincount(at, slope, leaves) / (np.bincount(at, bend, leaves) + LEAF_PENALTY)
        total += leaf[at]
        forest.append((feature, limit, leaf))
    return Forest(base, *(np.stack(part) for part in zip(*forest)))


def _described(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


def train_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Learn to tell ``labels.quality`` 1 from 0, leaving out the held-out fold."""
    share_code(docs.sparkSession)
    described = F.pandas_udf(_described, "array<double>")
    rows = training_documents(docs, labels, "quality").select("label", described("text").alias("x")).toPandas()
    if not len(rows):
        return train(np.zeros((0, 1)), np.zeros(0))
    return train(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(dtype=np.float64))


def quality_score(forest: Forest, text: str = "text") -> Column:
    """The probability that a text is of good quality, as a column."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score(F.coalesce(F.col(text).cast("string"), F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row."""
    score = quality_score(train_quality(docs, labels))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (fold() == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with trees learnt from the labelled ones."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
