"""Toxicity classifier from two class-conditional Kneser-Ney models.

One model is estimated from toxic documents and one from ordinary ones. As Kneser
and Ney count, a word weighs by the number of different words it follows, not by
how often it occurs, so a repeated slogan counts once. Each count is discounted, and
what that frees goes to a model shared by both classes: a rare word that neither
class knows well is about equally likely in both. The shared model weighs both classes
alike, however many more documents one of them has, so that a word of the smaller class stays likely in it.

A document is scored by the difference of its toxic and its ordinary
log-likelihood, normalised by length, and by the word that differs most, as a long
text may hold few abusive words. A logistic curve, fitted on a fold that the models
have not seen, turns both numbers into a probability.

Spark counts the contexts over all labelled documents, and every word
of theirs counts, however rare. What the ``COMMON_WORDS`` most frequent words add is sent to every executor; the
other words of a text are joined with theirs, so frequent words stay out of that join. A
word that no labelled document has tells nothing. Null text counts as empty; a text
without words gets the score of a text that tells nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from reqscope.llm.code import share_code
from reqscope.llm.components import saved
from reqscope.llm.labelled import fold, training_documents
from reqscope.llm.spans import Lookup
from reqscope.llm.words import in_parts, word_hashes

COMMON_WORDS = 1_000_000
DISCOUNT = 0.75
CALIBRATION_FOLD = 1
TOXIC = 0.5


def word_contexts(rows: DataFrame) -> DataFrame:
    """``word, toxic, ordinary, times``: after how many different words each word stands, by class.

    ``times`` is how often it occurs. ``rows`` has ``text, label``. Words are hashes, of which 32
    bits tell the words before one word apart; a text's start counts as a word.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, done = batch.column(1).to_numpy(), 0
            for texts in in_parts(batch.column(0).to_pylist()):
                words, owner = word_hashes(texts)
                before = np.concatenate((np.zeros(1, dtype=np.uint64), words[:-1]))[: len(words)]
                before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
                columns = words.view(np.int64), before.astype(np.uint32).view(np.int32), labels[done + owner]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "before", "label"])
                done += len(texts)

    seen = rows.select("text", "label").mapInArrow(pairs, "word long, before int, label int")
    kinds = seen.groupBy("word", "before").agg(F.max("label").alias("toxic"), F.max(1 - F.col("label")).alias("ordinary"), F.count("*").alias("times"))
    return kinds.groupBy("word").agg(*(F.sum(n).alias(n) for n in ("toxic", "ordinary", "times")))


class CommonWords:
    """The gains of the words that occur most, for adding them up over texts."""

    def __init__(self, words: np.ndarray, gains: np.ndarray):
        self.gains = np.append(gains, 0.0)
        self.lookup = Lookup(4 * max(1, len(words)))
        self.lookup.add(words, np.arange(len(words)))

    def add_up(self, texts: list[str]) -> list[pa.Array]:
        """Of each text: its number of words, the common ones' sum and highest gain, and the other words."""
        sizes, sums, most = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)), np.full(len(texts), -np.inf)
        rare, rare_sizes, done = [], np.zeros(len(texts), dtype=np.int64), 0
        for part in in_parts(texts):
            words, owner = word_hashes(part)
            at = self.lookup.get(words)
            known, here = at >= 0, slice(done, done + len(part))
            sizes[here] = np.bincount(owner, minlength=len(part))
            sums[here] = np.bincount(owner[known], self.gains[at[known]], minlength=len(part))
            np.maximum.at(most[here], owner[known], self.gains[at[known]])
            rare.append(words[~known].view(np.int64))
            rare_sizes[here] = np.bincount(owner[~known], minlength=len(part))
            done += len(part)
        offsets = np.concatenate(([0], np.cumsum(rare_sizes))).astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare)))
        return [pa.array(sizes), pa.array(sums), pa.array(most, mask=np.isneginf(most)), others]


def log_likelihood(name: str, total: int, kinds: int, shared: Column) -> Column:
    """A class's log-likelihood of a word by its discounted contexts and the shared model."""
    total = float(max(1, total))
    rest = DISCOUNT * kinds / total if kinds else 1.0
    return F.log(F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total + rest * shared)


class ToxicityModel:
    """What each word adds to the toxic side, and the curve from there to a probability.

    ``contexts`` is the result of :func:`word_contexts`, saved.
    """

    def __init__(self, contexts: DataFrame):
        names = "toxic", "ordinary"
        sums = contexts.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names), *(F.count_if(F.col(n) > 0).alias(f"{n}_words") for n in names)).first()
        present = [F.col(n) / float(sums[n]) for n in names if sums[n]] or [F.lit(0.0)]
        shared = sum(present[1:], present[0]) / len(present)
        toxic, ordinary = (log_likelihood(n, sums[n], sums[f"{n}_words"], shared) for n in names)
        gains = contexts.select("word", "times", (toxic - ordinary).alias("gain"))
        by_times = contexts.groupBy("times").count().toPandas().sort_values("times", ascending=False)
        often = by_times["times"][by_times["count"].cumsum() <= COMMON_WORDS]
        least = int(often.min()) if len(often) else 1 << 62
        common = gains.where(F.col("times") >= least).select("word", "gain").toPandas()
        self.common = contexts.sparkSession.sparkContext.broadcast(
            CommonWords(common["word"].to_numpy(dtype=np.int64).view(np.uint64), common["gain"].to_numpy(dtype=np.float64)))
        self.rare = gains.where(F.col("times") < least).select("word", "gain")
        self.centre, self.spread, self.weights = np.zeros(2), np.ones(2), np.array([-2.0, 0.0, 0.0])

    def differences(self, rows: DataFrame) -> DataFrame:
        """Every row with ``mean`` and ``most`` in place of ``text``.

        They are the toxic less the ordinary log-likelihood per word, and of the highest word.
        """
        common, kept = self.common, [c for c in rows.columns if c != "text"]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = common.value.add_up(batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *sums], ["row", *kept, "size", "sum", "most", "others"])

        numbered = rows.select("text", F.monotonically_increasing_id().alias("row"), *kept)
        schema = StructType(numbered.schema.fields[1:]).add("size", "long").add("sum", "double").add("most", "double").add("others", ArrayType(LongType()))
        parts = saved(numbered.mapInArrow(add_up, schema), "toxicity-parts")
        gain = F.coalesce("gain", F.lit(0.0))
        others = parts.select("row", F.explode("others").alias("word")).join(self.rare, "word", "left").groupBy("row").agg(
            F.sum(gain).alias("other_sum"), F.max(gain).alias("other_most"))
        mean = (F.col("sum") + F.coalesce("other_sum", F.lit(0.0))) / F.greatest("size", F.lit(1))
        return parts.join(others, "row", "left").select(
            *kept, mean.alias("mean"), F.coalesce(F.greatest("most", "other_most"), F.lit(0.0)).alias("most"))

    def fit(self, rows: DataFrame) -> None:
        """Fit the logistic curve to ``mean, most, label`` by Newton's method.

        Spark adds up every step's sums over all rows.
        """
        names = "mean", "most"
        found = rows.agg(*(f(n) for f in (F.mean, F.stddev_pop) for n in names), F.min("label"), F.max("label")).first()
        if found[4] == found[5]:
            return
        self.centre, self.spread = np.array(found[:2]), np.array(found[2:4]) + 1e-9
        z = [F.lit(1.0), *((F.col(n) - float(c)) / float(s) for n, c, s in zip(names, self.centre, self.spread))]
        upper = np.triu_indices(3)
        w = np.zeros(3)
        for _ in range(50):
            at = sum((x * float(v) for x, v in zip(z[1:], w[1:])), F.lit(float(w[0])))
            p = 1 / (1 + F.exp(-F.greatest(F.least(at, F.lit(30.0)), F.lit(-30.0))))
            sums = rows.select(*(x.alias(f"z{i}") for i, x in enumerate(z)), p.alias("p"), "label").agg(
                *(F.sum(F.col(f"z{i}") * (F.col("label") - F.col("p"))) for i in range(3)),
                *(F.sum(F.col(f"z{i}") * F.col(f"z{j}") * F.col("p") * (1 - F.col("p"))) for i, j in zip(*upper))).first()
            curvature = np.zeros((3, 3))
            curvature[upper] = sums[3:]
            curvature = curvature + np.triu(curvature, 1).T
            step = np.linalg.solve(curvature + 0.1 * np.eye(3), np.array(sums[:3]) - 0.1 * w)
            w = w + step
            if np.abs(step).max() < 1e-9:
                break
        self.weights = w

    def score(self) -> Column:
        """The probability of ``mean`` and ``most``."""
        z = F.lit(float(self.weights[0]))
        for name, centre, spread, weight in zip(("mean", "most"), self.centre, self.spread, self.weights[1:]):
            z = z + (F.col(name) - float(centre)) / float(spread) * float(weight)
        return 1 / (1 + F.exp(-z))


def plain_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn to tell ``labels.toxic`` 1 from 0, leaving out the held-out fold."""
    share_code(docs.sparkSession)
    rows = training_documents(docs, labels, "toxic", None)
    model = ToxicityModel(saved(word_contexts(rows.where(F.col("fold") != CALIBRATION_FOLD)), "toxicity-contexts"))
    model.fit(saved(model.differences(rows.where(F.col("fold") == CALIBRATION_FOLD).select("text", "label")), "toxicity-calibration"))
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row."""
    model = train_toxicity(docs, labels)
    found = model.differences(docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_text()))
    scored = found.select("doc_id", (fold() == 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is not found toxic."""
    model = train_toxicity(docs, labels)
    digest = F.md5(plain_text().cast("binary"))
    found = model.differences(docs.select(plain_text(), digest.alias("digest")))
    # Saved, so that Spark knows how few they are and leaves the documents in place.
    toxic = saved(found.where(model.score() >= TOXIC).select("digest").distinct(), "toxicity-found")
    return docs.join(toxic, digest == toxic["digest"], "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with models learnt from the labelled ones."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
