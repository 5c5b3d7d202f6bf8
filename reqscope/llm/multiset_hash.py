"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A text falls into paragraphs (lines, cut further after punctuation). Each paragraph
hashes to ``WIDTH`` components of +1 or -1, and a fingerprint is their sum, component by
component, in 32 bits, which no text is long enough to exceed. So the order of
paragraphs doesn't matter, and one that is inserted or deleted is added to or subtracted
from the old fingerprint (:func:`changed`). Equal texts have equal fingerprints.

Sums of such vectors also keep an angle: the cosine between two fingerprints
estimates which share of their paragraphs is the same, within about 0.06.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.code import share_code

WIDTH = 256
ROWS_PER_RANGE = 2_000
MAX_RANGES = 10_000

_ENDS = re.compile(r"(?<=[^\w\s])\s+|\s*\n\s*")
_NO_ID = -(1 << 63)


def paragraphs(text: str) -> list[str]:
    """The paragraphs of a text, each as often as it occurs."""
    return [p for p in _ENDS.split(text) if p]


def sums(pieces: list[str]) -> np.ndarray:
    """The fingerprint of some paragraphs."""
    if not pieces:
        return np.zeros(WIDTH, dtype=np.uint32)
    raw = b"".join([hashlib.blake2b(p.encode(), digest_size=WIDTH // 8).digest() for p in pieces])
    bits = np.unpackbits(np.frombuffer(raw, dtype=np.uint8).reshape(-1, WIDTH // 8), axis=1)
    return (2 * bits.sum(axis=0, dtype=np.int64) - len(pieces)).astype(np.uint32)


def changed(fingerprint: np.ndarray, added: list[str] = (), removed: list[str] = ()) -> np.ndarray:
    """The fingerprint after paragraphs were inserted and deleted."""
    return fingerprint + sums(list(added)) - sums(list(removed))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1; 1 if they are equal."""
    if (a == b).all():
        return 1.0
    x, y = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / size))) if size else 0.0


def written(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, range, follows`` so that each range, in order, holds its documents and one more.

    Ranges of ids are cut at quantiles. The first document of a range is also sent to
    the range before it, marked ``follows``; the very first goes to the last range. Only
    the cuts and first ids, at most ``MAX_RANGES`` of each, come to the driver.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), ids.alias("key"))
    n = min(MAX_RANGES, 1 + docs.count() // ROWS_PER_RANGE)
    cuts = np.unique(np.array(rows.approxQuantile("key", [i / n for i in range(1, n)], 0.1 / n), dtype=np.float64)) if n > 1 else np.empty(0)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(dtype=np.float64), side="right").astype(np.int32))

    first = dict(rows.select("key", range_of("key").alias("range")).groupBy("range").agg(F.min("key")).collect())
    filled = sorted(first)
    before = {first[r]: filled[i - 1] for i, r in enumerate(filled)}

    @F.pandas_udf("array<int>")
    def also(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: [before[k]] if k in before else [])

    own = F.array(F.struct(range_of("key").alias("range"), F.lit(False).alias("follows")))
    more = F.transform(also("key"), lambda r: F.struct(r.alias("range"), F.lit(True).alias("follows")))
    return rows.select("doc_id", "key", "text", F.explode(F.concat(own, more)).alias("to")).select("doc_id", "key", "text", "to.*")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare every document with an edited version of itself and with the next document.

    The edit replaces the last quarter of the characters by the first as many of the
    next document in ``doc_id`` order (after the last one: the first; rows without an id
    come first, rows that share one are ordered by text). Null text counts as empty.
    """
    share_code(docs.sparkSession)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, area, follows in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own = sums(paragraphs(text))
                if last and last[2] == area and not last[4]:
                    size = len(last[1])
                    edited = last[1][: size - size // 4] + text[: size // 4]
                    print_edited = sums(paragraphs(edited))
                    out.append((last[0], size, hashlib.sha256(edited.encode()).hexdigest(), written(last[3]), written(print_edited),
                                likeness(last[3], print_edited), likeness(last[3], own)))
                last = doc_id, text, area, own, follows
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 7, kinds)], names)

    rows = with_next(docs)
    dealt = rows.repartition("range").sortWithinPartitions("range", "follows", "key", "text")
    return dealt.select("doc_id", "text", "range", "follows").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited version."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
