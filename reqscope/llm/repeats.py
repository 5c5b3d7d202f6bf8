"""Removal of long repeated passages with suffix arrays.

A byte of a text is removed when a string of ``LENGTH`` bytes that covers it also
starts anywhere else, in the same document or another. Suffix arrays find such
strings: suffixes that share their first ``LENGTH`` bytes stand next to each other.

One suffix array can't hold a large corpus, so the corpus is cut into shards that
can be sorted apart from each other. Every window of ``LENGTH`` bytes is marked by
the smallest hash among the ``GRAM`` bytes long strings inside it. Equal windows have
equal marks, and neighbouring windows mostly find theirs in the same place, so the text
falls into short *stretches* of windows that share one marked place. Then:

* a mark that occurs once has no repeated window and is done;
* stretches that are equal to another one are repeated as a whole;
* the different stretches of a mark are gathered, each once with its count, and a suffix
  array over them tells which windows of those that occur once repeat in others;
* marks with more than ``MAX_STRETCHES`` different stretches (around a passage that
  very many documents share) would make a shard of over 2 MB. Their windows are counted
  one by one, by hash, which Spark spreads over all tasks.

Texts are compared as UTF-8 bytes; null text counts as empty. A row that repeats a
document is compared like any other row. Texts under ``LENGTH`` bytes lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.code import share_code
from reqscope.llm.components import saved
from reqscope.llm.spans import SpanHash, expand, mixed
from reqscope.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 200
GRAM = 64
MAX_STRETCHES = 8192
SHARD_BYTES = 250_000
PART_BYTES = 500_000
#: Never part of UTF-8, so no match runs from one stretch into the next.
_GAP = b"\xff"

#: Kinds of spans: a stretch, one that occurs once (so it isn't repeated as a whole), a repeated range.
STRETCH, ONCE, RANGE = 0, 1, 2

_HASH = SpanHash()
_WINDOWS = LENGTH - GRAM + 1
_PLACE = np.uint64((1 << 28) - 1)


def byte_groups(data: bytes) -> np.ndarray:
    """A mixed number for the eight bytes from each position on."""
    n = len(data)
    padded = data + bytes(16)
    out = np.empty((n // 8 + 1, 8), dtype=np.uint64)
    for i in range(8):
        out[:, i] = np.frombuffer(padded, dtype="<u8", count=len(out), offset=i)
    return mixed(out.ravel()[:n])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, start, windows, mark and content hash of every stretch of windows with one mark."""
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    if not len(texts) or sizes.max() < LENGTH:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    groups = byte_groups(joined)
    grams, size = groups, 8
    while size < GRAM:
        grams = grams[:-size] * np.uint64(0x9FB21C651E98DF25) ^ (grams[size:] + (grams[:-size] >> np.uint64(29)))
        size *= 2
    grams = mixed(grams[: len(joined) - GRAM + 1])
    # Equal grams rank by place, so a window is marked by the first of them.
    lowest, span = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * span <= _WINDOWS:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < _WINDOWS:
        lowest = np.minimum(lowest[: span - _WINDOWS], lowest[_WINDOWS - span :])

    begin = np.cumsum(sizes) - sizes
    long = np.flatnonzero(sizes >= LENGTH)
    stop = begin[long] + sizes[long] - LENGTH + 1
    cut = np.concatenate(([True], lowest[1:] != lowest[:-1]))
    cut[begin[long]] = True
    inside = np.zeros(len(lowest) + 1, dtype=np.int8)
    inside[begin[long]] += 1
    np.subtract.at(inside, stop, 1)
    at = np.flatnonzero(cut & (np.cumsum(inside[:-1], dtype=np.int8) > 0))
    text = np.searchsorted(begin[long], at, side="right") - 1
    mark = grams[lowest[at] & _PLACE]
    # Places in a row with one mark repeat something; the first stays apart, so the mark occurs twice.
    fresh = np.concatenate(([True], (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])))
    kept = fresh | np.concatenate(([False], fresh[:-1]))
    at, text, mark = at[kept], text[kept], mark[kept]
    end = np.minimum(np.append(at[1:], len(joined)), stop[text])
    turn, run = expand(np.zeros(len(at), dtype=np.int64), -(-(end - at) // _WINDOWS))
    at, text, mark = at[run] + _WINDOWS * turn, text[run], mark[run]
    windows = np.minimum(end[run] - at, _WINDOWS)
    content = _HASH.of(_HASH.sums(groups, spread=False), at, at + windows + LENGTH - 8)
    return long[text], at - begin[long[text]], windows, mark, content


def in_turn(batch: pa.RecordBatch, text: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a batch into parts of about ``PART_BYTES`` of text: first row, end, texts."""
    first, size, texts = 0, 0, []
    for i, value in enumerate(batch.column(text)):
        texts.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(texts[-1])
        if size > PART_BYTES:
            yield first, i + 1, texts
            first, size, texts = i + 1, 0, []
    if texts:
        yield first, first + len(texts), texts


def marked_stretches(rows: DataFrame) -> DataFrame:
    """All stretches of ``place, text``: ``place, start, windows, mark, content``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for first, _, texts in in_turn(batch, 1):
                text, start, windows, mark, content = stretches(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[first + text]), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(mark.view(np.int64)), pa.array(content.view(np.int64))],
                    ["place", "start", "windows", "mark", "content"])

    return rows.mapInArrow(find, "place long, start int, windows int, mark long, content long")


def runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true flags that belong to one owner."""
    edge = np.concatenate(([True], owner[1:] != owner[:-1]))
    before = np.concatenate(([False], flags[:-1])) & ~edge
    after = np.concatenate((flags[1:], [False])) & ~np.append(edge[1:], True)
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1


def repeated_windows(texts: list[bytes], windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of some stretches occur twice or more: stretch, first window, end.

    ``counts`` says how often the corpus has each stretch.
    """
    data = np.frombuffer(_GAP.join(texts), dtype=np.uint8)
    order = suffix_array(data)
    alike = common_prefixes(data, order)[order] >= LENGTH
    sizes = np.array([len(t) + 1 for t in texts])
    places, owner = expand(np.cumsum(sizes) - sizes, windows)
    times = np.zeros(len(data), dtype=np.int64)
    times[places] = counts[owner]
    first = np.flatnonzero(~alike)
    total = np.repeat(np.add.reduceat(times[order], first), np.diff(np.append(first, len(order))))
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order] = total > 1
    begin, end = runs(repeated[places], owner)
    stretch = owner[begin]
    offset = (np.cumsum(windows) - windows)[stretch]
    return stretch, begin - offset, end - offset


FOUND = "place long, start int, end int"


def _ranges(place: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(place), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["place", "start", "end"])


def sorted_shards(cuts: DataFrame) -> DataFrame:
    """Byte ranges that repeat in the stretches that occur once, by suffix arrays.

    ``cuts`` has ``mark, times, place, start, windows, bytes``.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def shard() -> pa.RecordBatch:
            _, times, place, start, windows, texts = zip(*rows)
            counts = np.array(times)
            which, first, last = repeated_windows(list(texts), np.array(windows), counts)
            once = counts[which] == 1
            which, first, last = which[once], first[once], last[once]
            begin = np.array(start)[which]
            return _ranges(np.array(place)[which], begin + first, begin + last + LENGTH - 1)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and row[0] != rows[-1][0]:
                    yield shard()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[5])
        if rows:
            yield shard()

    return cuts.repartition("mark").sortWithinPartitions("mark").mapInArrow(sort, FOUND)


def counted_windows(cuts: DataFrame) -> DataFrame:
    """The same ranges of the same rows, found by counting windows one by one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(5).to_pylist()
            windows = batch.column(4).to_numpy().astype(np.int64)
            for a in range(0, len(texts), 1000):
                some, sizes = texts[a : a + 1000], windows[a : a + 1000]
                data = np.frombuffer(b"".join(some), dtype=np.uint8)
                lengths = np.array([len(t) for t in some])
                places, which = expand(np.cumsum(lengths) - lengths, sizes)
                start = expand(batch.column(3).to_numpy()[a : a + 1000].astype(np.int64), sizes)[0]
                hashes = _HASH.of(_HASH.sums(data), places, places + LENGTH).view(np.int64)
                columns = [batch.column(i).to_numpy()[a + which] for i in range(3)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(start.astype(np.int32)), pa.array(hashes)],
                                                 ["mark", "times", "place", "start", "window"])

    each = saved(cuts.mapInArrow(split, "mark long, times long, place long, start int, window long"), "repeats-windows")
    often = each.groupBy("mark", "window").agg(F.sum("times").alias("total")).where("total > 1").drop("total")
    return each.where("times = 1").join(often, ["mark", "window"]).select("place", "start", (F.col("start") + LENGTH).alias("end"))


def place_of(row: str = "doc_id") -> Column:
    """A number that tells documents apart, also those that share an id."""
    return F.xxhash64(F.col(row), F.col("text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``place, spans``: what :func:`merged` turns into the repeated ranges of each document.

    ``docs`` has ``doc_id, text``. Documents without shared marks are absent.
    """
    share_code(docs.sparkSession)
    rows = docs.select(place_of().alias("place"), "text")
    every = saved(marked_stretches(rows), "repeats-stretches")
    marks = every.groupBy("mark").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Written first, as Spark splits a very common mark only in a join of plain shuffles.
    shared = saved(marks.where("n > 1").select("mark", (F.col("low") == F.col("high")).alias("same")), "repeats-marks")
    stretch = saved(every.join(shared, "mark"), "repeats-shared")

    differing = stretch.where("not same").groupBy("mark", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("place", "start", "windows")).alias("one"))
    differing = saved(differing, "repeats-differing")
    many = differing.groupBy("mark").agg(F.count("*").alias("kinds")).where(F.col("kinds") > MAX_STRETCHES).select("mark", F.lit(True).alias("many"))
    wanted = differing.join(many, "mark", "left").select(F.col("one.place").alias("place"), F.struct(
        "mark", "times", "one.start", "one.windows", F.coalesce("many", F.lit(False)).alias("many")).alias("cut"))
    by_place = wanted.groupBy("place").agg(F.collect_list("cut").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, cuts in zip(*batch.columns):
                data = text.as_buffer()
                mark, times, start, windows, many = cuts.values.flatten()
                texts = [data[a : a + w + LENGTH - 1].to_pybytes() for a, w in zip(start.to_pylist(), windows.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [mark, times, pa.array([place.as_py()] * len(texts), pa.int64()), start, windows, pa.array(texts, pa.binary()), many],
                    ["mark", "times", "place", "start", "windows", "bytes", "many"])

    # Rows that repeat a document share a place and are cut twice; their stretches repeat anyway.
    cuts = saved(rows.join(by_place, "place").select("place", "text", "cuts").mapInArrow(
        cut, "mark long, times long, place long, start int, windows int, bytes binary, many boolean"), "repeats-cuts")
    some = sorted_shards(cuts.where("not many").drop("many")).union(counted_windows(cuts.where("many").drop("many")))
    # Each document gets all its stretches of shared marks and leaves out those that occur once.
    spans = stretch.select("place", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"), F.lit(STRETCH).alias("kind"))
    once = differing.where("times = 1").select("one.place", "one.start", F.lit(0).alias("end"), F.lit(ONCE).alias("kind"))
    return spans.union(once).union(some.withColumn("kind", F.lit(RANGE))).groupBy("place").agg(
        F.collect_list(F.struct("start", "end", "kind")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The byte ranges that repeat, joined where they overlap or touch."""
    once = {s["start"] for s in spans or [] if s["kind"] == ONCE}
    repeated = [(s["start"], s["end"]) for s in spans or [] if s["kind"] == RANGE or s["kind"] == STRETCH and s["start"] not in once]
    out: list[list[int]] = []
    for start, end in sorted(repeated):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the merged ``spans``."""
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, the text and its repeated ranges, one row for each row of ``docs``."""
    plain = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    spans = repeated_spans(plain.select("doc_id", "text"))
    return plain.withColumn("place", place_of()).join(spans, "place", "left").select(*keep, "text", "spans")


def removal_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every row."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, digests = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, ranges = text.as_buffer().to_pybytes(), merged(found.as_py())
                sizes.append(len(data))
                removed.append(sum(b - a for a, b in ranges))
                spans.append(len(ranges))
                digests.append(hashlib.sha256(without(data, ranges)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(rows, "doc_id").mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, with repeated passages cut out of ``text``.

    A character that loses some of its bytes goes as a whole. ``n_chars``, where there is
    such a column, is counted anew. Null text becomes empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without(t.as_buffer().to_pybytes(), merged(s.as_py())).decode("utf-8", errors="ignore")
                     for t, s in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["other", "text"])

    other = F.struct(F.lit(True).alias("there"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"])
    rows = with_spans(docs.select("doc_id", "text", other.alias("other")), "other")
    kept = rows.mapInArrow(cut, rows.select("other", "text").schema)
    columns = []
    for i, field in enumerate(docs.schema.fields):
        new = F.col("text") if field.name == "text" else F.char_length("text") if field.name == "n_chars" else F.col(f"other.c{i}")
        columns.append(new.cast(field.dataType).alias(field.name))
    return kept.select(*columns)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all documents lose when every string of 200 bytes that occurs twice is removed."""
    return removal_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
