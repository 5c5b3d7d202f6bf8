"""What each quality filter removes, in every order in which the filters can run.

A document that several filters would remove is charged to whichever runs first, so a
filter's count depends on the order. This audit gives the counts of every step of every
order, and each filter's Shapley share.

The orders are paths through the lattice of sets of filters that have run. A filter that
runs after a set is an *edge*; what it removes there are the documents that fail it and
pass the whole set, in whatever order the set ran. So the documents are counted once by
the filters that they fail, the edges are counted from that, and every step of an order
is read from its edge. The Shapley share weighs an edge's removals by the number of
orders through it: those that reach its start times those that leave its end.

The five text filters, by the letters that name them (words are runs of characters
between ASCII white space and differ by case):

* ``A`` fails a text of under 50 words.
* ``B`` fails one where less than 65% of the words are different.
* ``C`` fails one where over 5% of the characters are capitals A to Z.
* ``D`` fails one with any of ``#$%&*|``.
* ``E`` fails a copy: a text that a document with a smaller id has, too.

Null text counts as empty, which fails ``A`` only (and ``E``, if repeated). Rows that
repeat an id are each counted, and as neither is smaller, neither makes the other a copy.
A row without an id is counted, never a copy, and has no labels. Of an id with several
labels, any 1 counts. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm.components import saved

TEXT_FILTERS = "ABCDE"
#: Orders grow with the factorial of the number of filters.
MOST_FILTERS = 7
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def edges(filters: int) -> list[tuple[int, int, int]]:
    """``passed, filter, orders``: every step that a filter can be, and the number of orders that take it.

    ``passed`` is the set of filters that have run, as bits, and ``filter`` the next one's bit.
    """
    everything = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reaching, leaving = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in range(everything - 1, -1, -1):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return [(s, b, reaching[s] * leaving[s | b]) for s in range(everything + 1) for b in bits if not s & b]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """``filter_order, step, passed, filter`` of every step of every order."""
    steps = []
    for order in permutations(range(len(names))):
        passed = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[j] for j in order), step, passed, 1 << i))
            passed |= 1 << i
    return steps


def filter_interactions(rows: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, order and step, zeros included.

    ``rows`` has one row per document: ``part``; ``failed``, the filters that it fails, as
    bits in the order of the one-letter ``names``; and the booleans ``good`` and ``toxic``.
    """
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"An audit takes 1 to {MOST_FILTERS} filters")
    kinds = rows.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    every = F.array(*(F.struct(F.lit(s).alias("passed"), F.lit(b).alias("filter"), F.lit(n).cast("long").alias("orders")) for s, b, n in edges(len(names))))
    at = kinds.select("*", F.explode(every).alias("edge")).select("part", "failed", "n", "good", "toxic", "edge.*")
    fails, clean = F.col("failed").bitwiseAND(F.col("filter")) != 0, F.col("failed").bitwiseAND(F.col("passed")) == 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counted = at.groupBy("part", "passed", "filter", "orders").agg(
        total(clean & ~fails).alias("kept"), total(clean & fails).alias("removed"), total(~clean & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(clean & fails, "good").alias("good_lost"), total(clean & fails, "toxic").alias("toxic_lost"))
    shares = counted.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    # As many rows as steps of orders, whatever the input, so they go to every executor.
    steps = rows.sparkSession.createDataFrame(order_steps(names), "filter_order string, step int, passed int, filter int")
    return counted.join(shares, ["part", "filter"]).join(F.broadcast(steps), ["passed", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures() -> Column:
    """The filters ``A`` to ``D`` that ``text`` fails, as bits."""
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failures = (
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` of every document, by the five text filters.

    ``part`` is the document's ``source``, null as empty.
    """
    plain = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    checked = saved(plain.select("doc_id", "part", text_failures().alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-audit")
    first = checked.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Joined by id and text together, so a text with very many copies is no hot key.
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return checked.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five text filters on all documents, by source."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failed_filters(docs, labels), TEXT_FILTERS)
