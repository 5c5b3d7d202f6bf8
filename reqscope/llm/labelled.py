"""Labelled documents for training, and the fold that is held out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqscope.llm.components import saved
from reqscope.operators.sizing import bounded_broadcast

FOLDS = 5
#: Classifiers that train on the driver learn from at most this many labelled documents, chosen by a hash.
MAX_TRAINING_ROWS = 100_000


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by the id's checksum; fold 0 is never learnt from."""
    return F.crc32(F.col(doc_id).cast("long").cast("string").cast("binary")) % FOLDS


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label, fold`` outside fold 0, one row per id.

    Rows without an id or a label of 0 or 1 are left out. Of an id with both labels, 1 counts.
    """
    usable = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("label"))
    return usable.withColumn("fold", fold()).where("fold != 0")


def training_documents(docs: DataFrame, labels: DataFrame, label: str, most: int | None = MAX_TRAINING_ROWS) -> DataFrame:
    """``text, label, fold`` of labelled documents outside fold 0.

    At most ``most`` of them are returned, or all if it is None. Labels are broadcast where
    they are few enough, so that the texts stay where they are.
    """
    chosen = saved(usable_labels(labels, label), "labels") if most is None else usable_labels(
        labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(bounded_broadcast(chosen) if most is None else F.broadcast(chosen), "doc_id").select("text", "label", "fold")
