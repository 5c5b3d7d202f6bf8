"""Packing without padding, planned as a cutting-stock problem over document lengths.

A sequence holds ``SEQUENCE_TOKENS`` tokens; one whose length is a smaller power of two
needs no padding either. Every document becomes its token ids and an end mark. Full
sequences are cut from longer documents first, which leaves pieces shorter than a sequence.

Only the histogram of lengths matters for how well pieces can be combined. A *pattern* is a
set of lengths that fills a sequence exactly. A linear program chooses how often to use each
pattern so that as few tokens as possible are left for cutting. There are too many patterns to
list, so they are generated: the program's prices say what covering a length is worth, and a
knapsack over the sequence finds the pattern that is worth most at these prices, until none
is worth more than it costs. Uses are rounded to whole numbers, and what rounding leaves is
combined by the same kind of exact filling.

Pieces that no pattern takes are laid end to end and cut wherever a sequence is full; the last
sequence is cut into powers of two. So no token of padding is ever needed, whatever the lengths are,
and patterns keep most documents whole.

The histogram has at most ``SEQUENCE_TOKENS`` rows and so has the program, whatever the size
of the input. Pieces of one length are numbered by Spark, without gathering them, and each
finds its place from its length and number alone.

Null text counts as empty: the document is then its end mark alone. Repeated rows are
packed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqscope.llm.bpe import shared_vocabulary
from reqscope.llm.components import saved

SEQUENCE_TOKENS = 1024
END_MARK = 0
#: What a sequence shorter than ``SEQUENCE_TOKENS`` costs, where one cut costs 1.
SHORT_SEQUENCE = 1.0
#: The program stops after this many changes of its basis; its plan is valid at any time.
MAX_PIVOTS = 2000
COLUMNS_AT_ONCE = 24

PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, nth long"
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

Pattern = dict[int, int]


def knapsack(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most that pieces filling exactly 0, 1, ... tokens are worth, and the last piece of each filling.

    ``worth`` has the worth of a piece by its length, -inf where there is none. Of equally
    good fillings the one with the longest piece is taken, as it has few pieces.
    """
    best, last = np.full(len(worth), -np.inf), np.zeros(len(worth), dtype=np.int64)
    best[0] = 0.0
    for size in range(1, len(worth)):
        values = worth[size:0:-1] + best[:size]
        at = int(values.argmax())
        last[size], best[size] = size - at, values[at]
    return best, last


def filling(last: np.ndarray, size: int) -> Pattern:
    pattern: Pattern = {}
    while size:
        pattern[int(last[size])] = pattern.get(int(last[size]), 0) + 1
        size -= int(last[size])
    return pattern


def pattern_uses(counts: Pattern, capacity: int) -> list[tuple[Pattern, float]]:
    """Patterns and how often the linear program uses each; ``counts`` has the pieces by length.

    A piece outside every pattern costs its share of a sequence, as pieces laid end to end are
    cut once a sequence. The program starts from there, by the simplex method with generated columns.
    """
    lengths = np.array(sorted(counts))
    at = {int(n): i for i, n in enumerate(lengths)}
    uses = np.array([counts[int(n)] for n in lengths], dtype=np.float64)
    inverse, costs = np.eye(len(lengths)), lengths / capacity
    basis: list[Pattern | None] = [None] * len(lengths)
    short = [1 << b for b in range(capacity.bit_length()) if 1 << b < capacity]
    pivots = 0
    while pivots < MAX_PIVOTS:
        prices = costs @ inverse
        worth = np.full(capacity + 1, -np.inf)
        worth[lengths] = prices
        best, last = knapsack(worth)
        # The best full sequence with each length in it, and the best of each shorter kind.
        options = [(v, int(n), capacity) for n, v in zip(lengths, prices + best[capacity - lengths])]
        options += [(best[n] - SHORT_SEQUENCE, 0, n) for n in short]
        before = pivots
        for _, first, size in sorted(options, reverse=True)[:COLUMNS_AT_ONCE]:
            if not np.isfinite(best[size - first]):
                continue
            pattern, cost = filling(last, size - first), 0.0 if size == capacity else SHORT_SEQUENCE
            if first:
                pattern[first] = pattern.get(first, 0) + 1
            rows = [at[n] for n in pattern]
            amounts = np.array(list(pattern.values()), dtype=np.float64)
            if prices[rows] @ amounts - cost < 1e-7:
                continue
            change = inverse[:, rows] @ amounts
            limits = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
            out = int(limits.argmin())
            step = limits[out]
            gain = (prices[rows] @ amounts - cost) / change[out]
            prices = prices - gain * inverse[out]
            row = inverse[out] / change[out]
            change[out] = 0.0
            rows, columns = np.flatnonzero(change), np.flatnonzero(row)
            inverse[rows[:, None], columns] -= np.outer(change[rows], row[columns])
            inverse[out] = row
            uses = np.maximum(uses - step * change, 0.0)
            uses[out], costs[out], basis[out] = step, cost, pattern
            pivots += 1
        if pivots == before:
            break
    return [(p, float(n)) for p, n in zip(basis, uses) if p]


def exact_filling(left: Pattern, size: int) -> Pattern | None:
    """Some of the pieces ``left`` that fill exactly ``size`` tokens, longest first, if any do."""
    reached, steps = 1, []
    for length in sorted(left, reverse=True):
        for _ in range(min(left[length], size // length)):
            more = reached | (reached << length) & ((2 << size) - 1)
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> size & 1:
            break
    if not reached >> size & 1:
        return None
    pattern: Pattern = {}
    for length, before in reversed(steps):
        if not before >> size & 1:
            pattern[length] = pattern.get(length, 0) + 1
            size -= length
    return pattern


def whole_uses(counts: Pattern, capacity: int) -> tuple[list[tuple[Pattern, int]], Pattern]:
    """Patterns with whole numbers of uses, and the pieces that are left for cutting."""
    left, planned = dict(counts), []
    full = left.pop(capacity, 0)
    if full:
        planned.append(({capacity: 1}, full))

    def use(pattern: Pattern, most: int) -> None:
        n = min(most, *(left.get(length, 0) // k for length, k in pattern.items()))
        if n > 0:
            planned.append((pattern, n))
            for length, k in pattern.items():
                left[length] -= n * k

    uses = pattern_uses(left, capacity) if left else []
    for pattern, n in uses:
        use(pattern, int(n + 1e-6))
    for pattern, n in sorted(uses, key=lambda u: int(u[1] + 1e-6) - u[1]):
        use(pattern, 1)
    # Rounding leaves a few pieces for each row of the program, however large the input.
    hopeless: Pattern = {}
    for length in sorted(left, reverse=True):
        while left[length] > 0:
            left[length] -= 1
            rest = exact_filling({n: k for n, k in left.items() if k > 0 and n <= length}, capacity - length)
            if rest is None:
                hopeless[length] = left[length] + 1
                break
            left[length] += 1
            pattern = dict(rest)
            pattern[length] = pattern.get(length, 0) + 1
            use(pattern, capacity)
        left[length] = 0
    return planned, hopeless


class SequencePlan:
    """Where the pieces of each length go, by their number among those of that length."""

    def __init__(self, counts: Pattern, capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        planned, cut = whole_uses(counts, capacity)
        rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
        for pattern, n in planned:
            offset = 0
            for length, k in pattern.items():
                rows.append((length, taken[length], n, sequence, offset))
                taken[length] += n * k
                offset += length * k
            sequence += n
        self.cut_from, total = sequence, 0
        for length, n in cut.items():
            rows.append((length, taken[length], 0, 0, total))
            total += length * n
        self.whole = total // capacity * capacity
        rest, ends = total - self.whole, [self.whole]
        for b in reversed(range(capacity.bit_length())):
            if rest >> b & 1:
                ends.append(ends[-1] + (1 << b))
        self.ends = np.array(ends)
        self.length, self.first, self.uses, self.sequence, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
        self.keys = (self.length << 48) + self.first

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """``piece, start, length, sequence, offset`` of all parts of the pieces given by length and number."""
        at = np.searchsorted(self.keys, (lengths << 48) + numbers, side="right") - 1
        nth, uses = numbers - self.first[at], np.maximum(self.uses[at], 1)
        piece = np.flatnonzero(self.uses[at] > 0)
        parts = [(piece, np.zeros_like(piece), lengths[piece], (self.sequence[at] + nth % uses)[piece],
                  (self.offset[at] + nth // uses * lengths)[piece])]
        piece = np.flatnonzero(self.uses[at] == 0)
        position, start = (self.offset[at] + nth * lengths)[piece], np.zeros_like(piece)
        while len(piece):
            tail = np.searchsorted(self.ends, position, side="right") - 1
            in_tail = position >= self.whole
            begin = np.where(in_tail, self.ends[tail], position // self.capacity * self.capacity)
            end = np.where(in_tail, self.ends[np.minimum(tail + 1, len(self.ends) - 1)], begin + self.capacity)
            sequence = self.cut_from + np.where(in_tail, self.whole // self.capacity + tail, position // self.capacity)
            size = np.minimum(lengths[piece] - start, end - position)
            parts.append((piece, start, size, sequence, position - begin))
            more = start + size < lengths[piece]
            piece, position, start = piece[more], (position + size)[more], (start + size)[more]
        return tuple(np.concatenate(c) for c in zip(*parts))


def numbered_pieces(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_mark: int = END_MARK) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; ``nth`` numbers those of one length in a ``task``."""
    vocabulary = shared_vocabulary(docs.sparkSession, path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = vocabulary(), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                raw = np.append(ids, end_mark).astype("<u4").tobytes()
                size = len(raw) // 4
                for start in range(0, size, capacity):
                    length = min(capacity, size - start)
                    rows.append((doc_id, start, length, size, raw[4 * start : 4 * (start + length)], task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack_by_patterns(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_mark: int = END_MARK) -> DataFrame:
    """Where every piece of every document stands; ``ids_crc32`` is the checksum of its ids as little-endian uint32."""
    if capacity & (capacity - 1):
        raise ValueError("The length of a sequence must be a power of two")
    # Saved, so that a piece keeps its number if a task runs again.
    pieces = saved(numbered_pieces(docs, path, capacity, end_mark), "patterns-pieces")
    by_task = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "patterns-lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = saved(by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "patterns-numbers")
    plan = docs.sparkSession.sparkContext.broadcast(SequencePlan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, starts, sizes = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "number", "start", "doc_tokens"))
            piece, start, length, sequence, offset = plan.value.places(lengths, numbers)
            ids = batch.column("ids").to_pylist()
            sums = [zlib.crc32(ids[i][4 * a : 4 * (a + n)]) for i, a, n in zip(piece.tolist(), start.tolist(), length.tolist())]
            columns = batch.column("doc_id").take(pa.array(piece)), starts[piece] + start, length, sums, sizes[piece], sequence, offset
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PLACED.split(", ")])

    numbered = pieces.join(earlier, ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("nth") + F.col("earlier")).alias("number"))
    return numbered.mapInArrow(place, PLACED)


def unpadded_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, or a smaller power of two, without padding."""
    return pack_by_patterns(spark.read.parquet(f"{tables_dir}/documents.parquet"))
