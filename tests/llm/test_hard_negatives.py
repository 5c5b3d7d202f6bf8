"""Hard negatives against a brute-force search, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from reqscope.llm import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, rank string"


def made_up_vectors(rng: random.Random, n: int, dims: int = 20):
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        rows.append((i, [0.3 * c + 0.2 * rng.gauss(0, 1) for c in centres[rng.choice([label, label, 5])]], label, "x"))
    return rows


def brute_force(rows, is_anchor):
    one = {}
    for i, vector, label, _ in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * x) for x in vector]
        one[i] = min(one.get(i, row), row)
    found = set()
    for a, (label, vector) in one.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in one.items() if i != a and len(v) == len(vector))
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(s, i) for s, i, other in scores if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(hard[:3], 1)}
    return found


def test_negatives_equal_a_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 20)
    rng = random.Random(9)
    rows = made_up_vectors(rng, 500)
    rows += [(i, rows[i - 500][1], rows[i - 500][2], "x") for i in range(500, 540)]  # ties
    rows += [rows[0], (10, rows[11][1], 3, "x"), (600, None, 1, "x"), (610, [], 1, "x"), (620, rows[1][1], None, "x"), (None, rows[1][1], 1, "x"),
             (630, [None] * 20, 1, "x"), (640, [float("nan")] * 20, 1, "x"), (650, [float("inf")] * 20, 1, "x"),
             (660, [1.0, 2.0], 1, "x"), (661, [1.0, 1.0], 1, "x"), (662, [1.0, 0.9], 2, "x"), (700, [0.0] * 20, 1, "x")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_the_scan_leaves_rows_unread():
    rng = np.random.default_rng(4)
    columns = np.floor(rng.normal(0, 30, (64, 4000)))
    columns[:16, :100] += 200
    anchor = columns[:, 0]
    rows, scores = hard_negatives.vertical_scan(anchor, columns, (columns.min(axis=1), columns.max(axis=1)), np.arange(4000), [(0, 1 << 60)], 3)
    exact = anchor @ columns
    assert scores.tolist() == exact[rows].tolist()
    assert set(np.argsort(-exact)[:3]) <= set(rows.tolist()) and len(rows) < 10
