"""Near-duplicate detection with SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Texts with few edits differ in few bits, so documents whose
fingerprints differ in at most ``MAX_BITS`` bits are linked, and linked
documents form groups.

Links are found with deletion variants. A fingerprint is cut into three segments. If two
fingerprints differ in at most four bits, then either some segment is the same in both, or
two segments differ in exactly one bit each. So a fingerprint is listed under two kinds of
*variants*:

* a segment with one of its bits dropped, for each bit in turn, together with either half of
  the next segment: of two segments with a changed bit each, one half stays the same;
* a whole segment together with one of five parts of the other two, as four changed bits leave
  one of five parts the same.

That makes 143 variants of 29 bits and more. Equal variants are joined, and the distance is
verified. Variants of unrelated fingerprints are rarely equal, so the join grows with the
number of near copies, not with the square of the number of documents.

Large groups of near copies would meet in every variant and give all their
pairs. Two steps avoid that without losing a link between groups:

* Equal fingerprints are merged first, so exact copies cost nothing.
* A few of the variants first put most near copies in groups. Of all variants, only those with members of
  different groups are then joined. Their members are first compared with four of them only, which grouped
  minima pick, and the groups found so far are numbered. Where a variant's members are then still in
  different groups, those outside its largest group are compared with the rest.

Comparing the members of a variant with each other takes the square of their number, so that is only done
for a few members. Those of larger variants are listed under every number that differs from them in at most two
bits. Two fingerprints that differ in at most four bits share such a number, and all that share one
differ in at most four bits, so a single link for each of them is enough and no pairs are formed.

No text: fingerprint zero. Null text counts as empty. Rows that repeat a
``doc_id`` are each fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqscope.llm.code import share_code
from reqscope.llm.components import components, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = (22, 21, 21)
#: The variants that keep a whole segment; they are listed first.
WHOLE_SEGMENTS = slice(0, len(SEGMENTS) * (MAX_BITS + 1))
SEED = 42
#: Variants with more members than this link them by shared neighbours instead of comparing them in pairs.
MAX_COMPARED = 8
#: So many fingerprints list their neighbours at once, about 2,000 numbers each.
LISTED_AT_ONCE = 250


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are lower-cased (A to Z) runs without ASCII white space, shingles are
    space-joined and counted as often as they occur; shorter texts are one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[n - 1 :])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row with ``bits``, the fingerprint of its whole text, in place of ``text``."""

    share_code(rows.sparkSession)
    kept = [c for c in rows.columns if c != "text"]

    def batchwise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.int64())], [*kept, "bits"])

    schema = StructType(rows.select(*kept).schema.fields).add("bits", "long")
    return rows.select(*kept, F.col("text").cast("string")).mapInArrow(batchwise, schema)


def variant_keys(bits: np.ndarray, segments: tuple[int, ...] = SEGMENTS, max_bits: int = MAX_BITS) -> np.ndarray:
    """The variants of each fingerprint, a row each: a variant joins its number and the bits it keeps."""
    keys: list[np.ndarray] = []

    def add(first: np.ndarray, start: int, end: int) -> None:
        second = turned >> np.uint64(start) & np.uint64((1 << end - start) - 1)
        keys.append((first << np.uint64(end - start) | second) << np.uint64(8) | np.uint64(len(keys)))

    starts = np.cumsum((0, *segments[:-1])).tolist()
    # The fingerprint turned so that each segment in turn comes first and the next one follows.
    turns = [bits >> np.uint64(at) | bits << np.uint64(64 - at) if at else bits for at in starts]
    for turned, size in zip(turns, segments):
        cuts = [size + (64 - size) * j // (max_bits + 1) for j in range(max_bits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            add(turned & np.uint64((1 << size) - 1), start, end)
    for i, (turned, size) in enumerate(zip(turns, segments)):
        following = segments[(i + 1) % len(segments)]
        for bit in range(size):
            dropped = turned & np.uint64((1 << size) - 1) & ~np.uint64(1 << bit)
            add(dropped, size, size + following // 2)
            add(dropped, size + following // 2, size + following)
    return np.stack(keys, axis=1)


def variants(prints: DataFrame, max_bits: int = MAX_BITS, chosen: slice = slice(None)) -> DataFrame:
    """Every row of ``prints`` once per variant of its ``bits``, or per chosen one. All columns are longs."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"Variants find fingerprints that differ in up to {MAX_BITS} bits")
    share_code(prints.sparkSession)
    names = prints.columns
    at = names.index("bits")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = variant_keys(batch.column(at).to_numpy().view(np.uint64), max_bits=max_bits)[:, chosen]
            columns = [np.repeat(c.to_numpy(), keys.shape[1]) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, keys.ravel().view(np.int64))], [*names, "variant"])

    return prints.mapInArrow(listed, ", ".join(f"`{n}` long" for n in (*names, "variant")))


def near(a: str, b: str, max_bits: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def shared_members(listed: DataFrame, differs: str) -> DataFrame:
    """The rows of variants whose members differ in the given column, saved."""
    ends = listed.groupBy("variant").agg(F.min(differs).alias("low"), F.max(differs).alias("high"))
    shared = saved(ends.where("low < high").select("variant"), "simhash-variants")
    # The shared variants grow with the input, so they are never collected for a broadcast.
    return saved(listed.join(shared.hint("merge"), "variant", "left_semi"), "simhash-members")


def stars(members: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` from comparing each variant's members with four of them, its hubs; saved.

    A member is linked with the first of the hubs near it. The others near it are linked with that
    hub once for all members alike, so a member gives one link however many hubs it is near.
    """
    shuffled = F.xxhash64("bits")
    ends = F.min("bits"), F.max("bits"), F.min_by("bits", shuffled), F.max_by("bits", shuffled)
    hubs = F.array(*[hub.over(Window.partitionBy("variant")) for hub in ends])
    starred = members.select("bits", F.sort_array(F.array_distinct(hubs)).alias("hubs"))
    near_hubs = F.filter("hubs", lambda hub: (hub != F.col("bits")) & (F.bit_count(hub.bitwiseXOR(F.col("bits"))) <= max_bits))
    near_each = saved(starred.select("bits", near_hubs.alias("hubs")).where(F.size("hubs") > 0).distinct(), "simhash-stars")
    first = F.col("hubs")[0].alias("a")
    alike = near_each.where(F.size("hubs") > 1).select("hubs").distinct()
    between = alike.select(first, F.explode(F.slice("hubs", 2, 3)).alias("b"))
    return saved(near_each.select(first, F.col("bits").alias("b")).union(between).distinct(), "simhash-star-links")


def neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """``bits, group, variant``: every row once per number that differs from ``bits`` in up to ``radius`` bits."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(64), n)]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed = np.array(masks, dtype=np.uint64).view(np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, LISTED_AT_ONCE):
                bits, group = (c.to_numpy() for c in batch.slice(at, LISTED_AT_ONCE).columns)
                columns = np.repeat(bits, len(changed)), np.repeat(group, len(changed)), (bits[:, None] ^ changed).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bits", "group", "variant"])

    return prints.select("bits", "group").mapInArrow(listed, "bits long, `group` long, variant long")


def neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all near fingerprints of different groups, one per fingerprint and shared neighbour.

    Two fingerprints are near if some number is within half of ``max_bits``, rounded down, of one and
    within the other half of the other.
    """
    shared = shared_members(neighbours(prints, (max_bits + 1) // 2), "group")
    hub = F.min(F.when(near("bits", "variant", max_bits // 2), F.col("bits"))).over(Window.partitionBy("variant"))
    return shared.select(hub.alias("a"), F.col("bits").alias("b")).where("a != b").distinct()


def with_groups(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Every row with the ``group`` that the links found so far put its ``bits`` in."""
    kept = [c for c in rows.columns if c != "group"]
    return rows.select(*kept).join(components(found).withColumnRenamed("node", "bits"), "bits", "left").select(
        *kept, F.coalesce("component", "bits").alias("group"))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that connect all that belong together.

    ``prints`` holds distinct ``bits``. Not every near pair is returned, but any
    two fingerprints joined by near pairs are joined by the returned ones.
    """
    # Few bytes make many variants, so the work is dealt out whatever the size.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = stars(shared_members(variants(prints.select("bits").repartition(parts), max_bits, WHOLE_SEGMENTS), "bits"), max_bits)
    grouped = saved(with_groups(prints.select("bits"), first).repartition(parts), "simhash-grouped")
    members = shared_members(variants(grouped, max_bits), "group")
    found = first.union(stars(members, max_bits))
    # A variant whose members are all in one group has nothing left to find.
    left = shared_members(with_groups(members, found), "group")
    sized = left.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("variant", "group")))
    same = Window.partitionBy("variant")
    largest = F.max_by("group", F.struct("size", "group")).over(same).alias("largest")
    left = saved(sized.select("variant", "bits", "group", largest, F.count(F.lit(1)).over(same).alias("members")), "simhash-left")
    few = left.where(F.col("members") <= MAX_COMPARED)
    crowded = left.where(F.col("members") > MAX_COMPARED).select("bits", "group")
    # Of two members in different groups, one is outside the variant's largest group.
    outside = few.where("group != largest").select("variant", "bits", "group")
    other = few.select("variant", F.col("bits").alias("other"), F.col("group").alias("other_group"))
    bridges = outside.join(other, "variant").where(
        (F.col("group") != F.col("other_group")) & near("bits", "other", max_bits)).select(F.col("bits").alias("a"), F.col("other").alias("b"))
    found = found.union(bridges.distinct())
    return found if crowded.isEmpty() else found.union(neighbour_links(crowded.distinct().repartition(parts), max_bits))


def linked_prints(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``bits, smallest, component``: each fingerprint, its rows' smallest ``order``, and its group."""
    distinct = prints.groupBy("bits").agg(F.min(order).alias("smallest"))
    grouped = components(saved(links(distinct.select("bits"), max_bits), "simhash-links"))
    return distinct.join(grouped.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` among all documents that links
    connect with this one, itself included.
    """
    prints = saved(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words), "simhash-prints")
    named = linked_prints(prints, F.col("doc_id"), max_bits)
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(by_print, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns kept, less near copies.

    Of each group the document with the smallest ``doc_id`` stays, and one row of it if it
    is there repeatedly. Rows are told apart by id and text together, so different texts
    that share an id are different documents. Rows without an id come last.
    """
    doc_id = F.col("doc_id").cast("long")
    row_id = F.xxhash64(doc_id, "text").alias("row_id")
    prints = saved(fingerprints(docs.select(doc_id.alias("doc_id"), row_id, "text"), shingle_words), "simhash-prints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    kept = linked_prints(prints, order, max_bits).groupBy("component").agg(F.min("smallest").alias("first"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_id)
    return rows.join(kept.select("first.row_id"), "row_id").dropDuplicates(["row_id"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over four-word shingles differ in up to 4 bits."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
