"""Packing by generated patterns, on documents made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reqscope.llm import bpe, cutting_stock

DOCS = "doc_id long, text string, length int"


def test_the_knapsack_finds_the_best_exact_filling():
    worth = np.full(13, -np.inf)
    worth[[3, 5, 7]] = 3.0, 5.5, 7.0
    best, last = cutting_stock.knapsack(worth)
    assert best[12] == 12.5 and best[10] == 11.0 and best[4] == -np.inf
    assert cutting_stock.filling(last, 10) == {5: 2}


def test_the_program_leaves_nothing_where_patterns_fit():
    uses = cutting_stock.pattern_uses({600: 100, 424: 60, 212: 80}, 1024)
    covered = Counter()
    for pattern, n in uses:
        assert sum(k * length for length, k in pattern.items()) == 1024
        covered.update({length: k * n for length, k in pattern.items()})
    assert covered == pytest.approx({600: 100, 424: 60, 212: 80})


def check_places(counts: dict[int, int], capacity: int) -> int:
    """Check that all pieces are placed whole and without gaps; return the number of cuts."""
    plan = cutting_stock.SequencePlan(counts, capacity)
    lengths = np.repeat(list(counts), list(counts.values())).astype(np.int64)
    numbers = np.concatenate([np.arange(n) for n in counts.values()] or [np.zeros(0, dtype=np.int64)])
    piece, start, size, sequence, offset = plan.places(lengths, numbers)
    covered, filled = defaultdict(list), defaultdict(list)
    for p, a, n, s, o in zip(piece.tolist(), start.tolist(), size.tolist(), sequence.tolist(), offset.tolist()):
        covered[p].append((a, n))
        filled[s].append((o, n))
    assert set(covered) == set(range(len(lengths)))
    for spans, wanted in [(covered[p], [int(lengths[p])]) for p in covered] + [(f, [1 << b for b in range(capacity.bit_length())]) for f in filled.values()]:
        end = 0
        for at, n in sorted(spans):
            assert at == end and n > 0
            end += n
        assert end in wanted
    return len(piece) - len(lengths)


def test_every_piece_has_its_place():
    rng = random.Random(5)
    for capacity in (1, 16, 128):
        for most in (1, 3, 500):
            counts = {length: rng.randint(1, most) for length in range(1, capacity + 1) if rng.random() < 0.6 or length == 1}
            check_places(counts, capacity)
    check_places({}, 64)
    assert check_places({600: 3000}, 1024) <= 3000 * 600 // 1024 + 10
    assert check_places({100: 700, 924: 700, 512: 4}, 1024) == 0


def test_documents_are_packed_without_padding(spark):
    rng = random.Random(6)
    texts = [None, "", "word " * 5000] + [" ".join(rng.choices(["one", "two", "three", "é"], k=rng.randint(0, 400))) for _ in range(300)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, texts[5], 7), (None, "no id", 7)]
    found = cutting_stock.pack_by_patterns(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t, _ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(n for p in pieces.values() for _, n in p) == sum(len(ids[i]) for i, _, _ in rows)
    for spans in sequences.values():
        end = 0
        for at, n in sorted(spans):
            assert at == end
            end += n
        assert end in [1 << b for b in range(11)]


def test_no_documents(spark):
    assert cutting_stock.pack_by_patterns(spark.createDataFrame([], DOCS)).count() == 0
