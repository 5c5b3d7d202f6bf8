"""Best-fit packing of tokenised documents into training sequences.

Every document becomes its token ids and an end mark. Documents longer than a
sequence are cut into whole sequences, the remainder first; nothing else is cut.
The pieces are packed by best-fit decreasing: longest first, each into the open
sequence that it fills best. A segment tree over the remaining capacities finds
that sequence in a logarithmic number of steps.

Packing runs in shards of about ``DOCUMENTS_PER_SHARD`` documents, chosen by a
hash, so no task sees everything and a shard wastes next to nothing. Only piece
lengths are shuffled. A shard sorts its pieces before packing them, so a shard
that is computed again gives the same sequences.

Null text counts as empty: the document is then its end mark alone. Repeated rows
are packed one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.bpe import shared_vocabulary

SEQUENCE_TOKENS = 1024
END_MARK = 2
DOCUMENTS_PER_SHARD = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """The open sequences by remaining capacity, with a segment tree over capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.waiting[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``length``, and its room."""
        filled, node = self.filled, self.leaves + length
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.waiting[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece; ``lengths`` must fall."""
    opened = OpenSequences(capacity)
    sequences, offsets, n = [], [], 0
    for length in lengths:
        found = opened.take(length) if length < capacity else None
        if found:
            sequence, room = found
        else:
            sequence, room, n = n, capacity, n + 1
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            opened.add(sequence, room - length)
    return sequences, offsets


def tokenised_pieces(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS,
                     end_mark: int = END_MARK) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every piece; ids are little-endian uint32."""
    vocabulary = shared_vocabulary(docs.sparkSession, path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                raw = np.append(ids, end_mark).astype("<u4").tobytes()
                size = len(raw) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                rows += [(doc_id, i, a, b - a, raw[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack(pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    The rows travel as they are, so drop what needn't (such as the token ids).
    """
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, offsets = best_fit(table["length"].to_pylist(), capacity)
        shard = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(np.array(sequences, dtype=np.int64) + shard))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches(max_chunksize=50_000)

    return pieces.repartition(shards, "doc_id", "piece").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Where every piece of every document stands: see the module's text.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian uint32.
    """
    shards = 1 + docs.count() // DOCUMENTS_PER_SHARD
    pieces = tokenised_pieces(docs, path).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, shards)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
