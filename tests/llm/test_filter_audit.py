"""The filter audit against running the filters in every order, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from reqscope.llm import filter_audit

DOCS = "doc_id long, text string, source string, n int"
LABELS = "doc_id long, quality int, toxic int"


def brute_force(docs, labels):
    """Remove documents filter by filter."""
    rows = [(i, t or "", s or "") for i, t, s, _ in docs]
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, bad in labels if i is not None and bad == 1}

    def fails(i, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        smaller = any(t == text and i is not None and j is not None and j < i for j, t, _ in rows)
        checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  re.search("[#$%&*|]", text) is not None, smaller)
        return {f for f, c in zip("ABCDE", checks) if c}

    failed = [(i, s, fails(i, t)) for i, t, s in rows]
    expected, shares = {}, {}
    for part in {s for _, s, _ in failed}:
        here = [(i, f) for i, s, f in failed if s == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in here) - len(gone), sum(f == {name} for _, f in here),
                    sum(i in good for i in gone), sum(i in toxic for i in gone))
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def made_up_documents():
    rng = random.Random(8)
    texts = [None, "", " \n", "A", "\x1c" * 60, "word " * 60, "é" * 3 + "|", "\t".join(f"w{i}" for i in range(50))]
    for _ in range(60):
        words = rng.choices([f"{a}{b}" for a in ["x", "Ab", "été", "$", "𝔘"] for b in range(rng.choice([2, 30]))], k=rng.choice([0, 5, 49, 50, 80]))
        texts.append(rng.choice([" ", "\x0b\n"]).join(words))
    docs = [(i, rng.choice(texts), rng.choice(["web", "news", "", None]), 1) for i in range(150)]
    return docs + [docs[3], (7, "same id, other text", "web", 1), (None, texts[5], "web", 1), (None, None, None, 1)]


def test_the_audit_equals_running_every_order(spark):
    docs = made_up_documents()
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 150, 2)] + [(4, 1, 1), (4, None, 0), (None, 1, 1), (999, 1, 1)]
    failed = filter_audit.failed_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    found = filter_audit.filter_interactions(failed, "ABCDE").collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == brute_force(docs, labels)
    assert len(found) == 3 * 600


def test_no_documents_and_too_many_filters(spark):
    failed = filter_audit.failed_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.filter_interactions(failed, "ABCDE").count() == 0
    with pytest.raises(ValueError):
        filter_audit.filter_interactions(failed, "ABCDEFGH")


def test_orders_through_the_lattice():
    for n in range(1, 6):
        found = filter_audit.edges(n)
        assert sum(orders for passed, _, orders in found if passed == 0) == len(list(permutations(range(n))))
        assert len(found) == n * 2 ** (n - 1)
