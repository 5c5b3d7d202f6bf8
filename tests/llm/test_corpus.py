"""Near copies, repeated passages, classifiers, fingerprints and search, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reqscope.llm import labelled as labelled_rows
from reqscope.llm import components, multiset_hash, quality, repeats, simhash, suffix_array, topk, toxicity

DOCS = "doc_id long, text string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_components_equal_a_search(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1060)] + [(5, 5)]
    smallest = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == smallest
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    text = "One TWO three\tfour five É"
    tokens = ["one", "two", "three", "four", "five", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text) & (1 << 64) - 1 == bits
    assert simhash.fingerprint(" \n") == 0


def test_near_fingerprints_share_a_variant(spark):
    rng = random.Random(12)
    pairs = []
    for n in range(1500):
        a = b = rng.getrandbits(64)
        for bit in rng.sample(range(64), n % 5):
            b ^= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    rows = spark.createDataFrame(pairs, "a long, b long")
    keys = {side: {(r.bits, r.variant) for r in simhash.variants(rows.select(F.col(side).alias("bits"))).collect()} for side in "ab"}
    listed = {side: {} for side in "ab"}
    for side in "ab":
        for bits, variant in keys[side]:
            listed[side].setdefault(bits, set()).add(variant)
    assert all(listed["a"][a] & listed["b"][b] for a, b in pairs)
    assert len(listed["a"][pairs[0][0]]) == 143


def test_component_ids_equal_a_search(spark):
    rng = random.Random(13)
    base = [words(rng, 300) for _ in range(6)]
    docs = []
    for i in range(120):
        text = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = "changed"
        docs.append((1000 - i, " ".join(text)))
    docs += [(5, None), (3, ""), (2000, words(rng, 3)), (2001, "two words"), (2001, "two words")]
    prints = {i: simhash.fingerprint(t or "") & (1 << 64) - 1 for i, t in docs}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group) and all(
                group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4):
            break
    found = simhash.near_duplicate_groups(spark.createDataFrame(docs, DOCS)).collect()
    assert len(found) == len(docs)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_links_join_what_brute_force_joins(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(40):
            prints.add(centre)
            for _ in range(rng.randint(0, 4)):
                centre ^= 1 << rng.randrange(64)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]

    def groups(links):
        group = {p: p for p in prints}

        def top(p):
            while group[p] != p:
                p = group[p]
            return p

        for a, b in links:
            x, y = top(a), top(b)
            group[max(x, y)] = min(x, y)
        return {p: top(p) for p in prints}

    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "bits long"))
    assert groups([(r.a, r.b) for r in found.collect()]) == groups(near)


def test_variants_within_one_group_are_not_joined(spark, monkeypatch):
    # One large group of near copies: each fingerprint has up to two of 24 bits set.
    prints = sorted({1 << i | 1 << j for i in range(24) for j in range(24)})
    joined, shared = [], simhash.shared_members
    monkeypatch.setattr(simhash, "shared_members", lambda *args: joined.append(shared(*args)) or joined[-1])
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "bits long"))
    assert components.components(found).select("component").distinct().count() == 1
    assert [rows.isEmpty() for rows in joined] == [False, True, True]


@pytest.mark.parametrize("max_bits", [3, 4])
def test_crowded_fingerprints_are_linked_without_pairs(spark, max_bits):
    # Each has three of ten bits set, or six of ten others: many are near each other, and the two kinds never are.
    prints = [sum(1 << b for b in chosen) for chosen in combinations(range(10), 3)]
    prints += [sum(1 << b + 20 for b in chosen) for chosen in combinations(range(10), 6)]
    found = simhash.neighbour_links(spark.createDataFrame([(p, p) for p in prints], "bits long, `group` long"), max_bits)
    pairs = [(r.a, r.b) for r in found.collect()]
    assert all((a ^ b).bit_count() <= max_bits for a, b in pairs)
    grouped = {r.node: r.component for r in components.components(found).collect()}
    assert grouped == {p: min(q for q in prints if (q < 1 << 20) == (p < 1 << 20)) for p in prints}


def test_members_near_several_hubs_give_one_link_each(spark):
    # Every two of these differ in up to 4 bits, so each is near all hubs of its variant.
    prints = [1 << i | 1 << j for i in range(24) for j in range(i)]
    members = spark.createDataFrame([(p, 7) for p in prints], "bits long, variant long")
    found = simhash.stars(members, 4)
    assert components.components(found).where(f"component = {min(prints)}").count() == len(prints)
    assert found.count() < len(prints) + 4


def test_members_of_a_variant_are_not_joined_to_find_hubs(spark, monkeypatch):
    plans, save = [], simhash.saved
    monkeypatch.setattr(simhash, "saved", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or save(df, name))
    members = spark.createDataFrame([(7, 1), (7, 3), (8, 3), (8, 255)], "variant long, bits long")
    assert sorted(tuple(r) for r in simhash.stars(members, 4).collect()) == [(1, 3), (3, 1)]
    assert "Join" not in plans[0]


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    long = words(rng, 400)
    rows = [(4, long, "a"), (2, long + " end", "b"), (2, long + " end", "b"), (7, words(rng, 50), "c"), (9, None, None), (8, "", "d"), (None, words(rng, 60), "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "e"), (2, "b"), (7, "c"), (8, "d")]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    rng = random.Random(9)
    texts = [words(rng, 50) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (42, texts[2]), (None, texts[3]), (None, texts[4]), (None, None)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, DOCS))
    assert Counter(tuple(r) for r in kept.collect()) == Counter(set(rows))


def test_suffix_array_and_prefixes_equal_brute_force():
    rng = np.random.default_rng(0)
    for letters in (1, 2, 3, 256) * 60:
        text = np.tile(rng.integers(0, letters, rng.integers(1, 40)).astype(np.uint8), int(rng.integers(1, 4)))
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array.suffix_array(text).tolist() == order
        lengths = suffix_array.common_prefixes(text, np.array(order))
        for a, b in zip(order, order[1:]):
            same = next((i for i in range(len(raw)) if raw[a + i : a + i + 1] != raw[b + i : b + i + 1] or max(a, b) + i == len(raw)), 0)
            assert lengths[b] == same


def removed_by_brute_force(texts: list[bytes]) -> list[bytes]:
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


@pytest.mark.parametrize("most", [1, repeats.MAX_STRETCHES])
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", most)
    rng = random.Random(4)
    passage, edited = words(rng, 70), words(rng, 200)
    texts = [words(rng, rng.randint(0, 30)) + f" {passage} " + words(rng, rng.randint(0, 60)) for _ in range(12)]
    texts += [edited, edited[:600] + "X" + edited[600:], "ab" * 400, "line of text\n" * 40, "é" * 150, "0123456789" * 70 + "end", "q" * 700, "-" * 201, "", "short", passage[:199], texts[0], "Ж" + passage]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], DOCS)
    found = {r.doc_id: r for r in repeats.removal_report(rows).collect()}
    for i, (text, kept) in enumerate(zip(texts, removed_by_brute_force([t.encode() for t in texts]))):
        assert (found[i].n_bytes - found[i].n_removed, found[i].kept_sha256) == (len(kept), hashlib.sha256(kept).hexdigest()), text[:50]
    assert found[99].n_bytes == 0


def test_a_long_run_of_one_character_gives_few_stretches(spark):
    text, period = b"a" * 1_000_000, b"0123456789" * 50_000
    assert len(repeats.stretches([text])[0]) <= len(text) // 137 + 2
    assert len(repeats.stretches([b"x" * 50, period, text])[0]) <= (len(text) + len(period)) // 137 + 4
    docs = spark.createDataFrame([(1, "a" * 3_000_000), (2, "b" * 200), (3, "b" * 199 + "c")], DOCS)
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.removal_report(docs).collect()} == {1: (3_000_000, 1), 2: (0, 0), 3: (0, 0)}


def test_cut_documents_keep_their_columns(spark):
    text = words(random.Random(5), 80)
    docs = spark.createDataFrame([(1, text + " own", 9, "a"), (2, text, 9, None), (3, None, None, "c")], "doc_id long, text string, n_chars int, spans string")
    kept = repeats.without_repeats(docs)
    assert kept.dtypes == docs.dtypes
    assert sorted(kept.collect()) == [(1, " own", 4, "a"), (2, "", 0, None), (3, "", 0, "c")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def labelled(spark, marked, plain, label):
    """Made-up documents, the first half of them marked."""
    rng = random.Random(6)
    docs = [(i, marked(rng) if i < 300 else plain(rng)) for i in range(600)]
    labels = [(i, int(i < 300)) for i in range(600)] + [(5000, None), (None, 1)]
    return spark.createDataFrame(docs + [(None, None), (601, "")], DOCS), spark.createDataFrame(labels, f"doc_id long, {label} int")


def held_out_accuracy(scored, last):
    rows = scored.collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < last]
    return sum(r.predicted == (r.doc_id < 300) for r in held) / len(held)


def test_quality_of_unseen_documents(spark):
    docs, labels = labelled(spark, lambda r: words(r, 80) + ".", lambda r: "BUY!! " * r.randint(20, 90), "quality")
    assert held_out_accuracy(quality.score_documents(docs, labels), 600) > 0.98
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_of_unseen_documents(spark):
    # "zzrude" and "zzvile" stand for abusive words.
    docs, labels = labelled(spark, lambda r: f"{words(r, 60)} zzrude {words(r, 20)} zzvile {words(r, 90)}", lambda r: words(r, 170), "toxic")
    assert held_out_accuracy(toxicity.score_documents(docs, labels), 600) > 0.95
    assert toxicity.score_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0


@pytest.mark.parametrize("common", [0, 20, toxicity.COMMON_WORDS])
def test_words_seen_once_tell_apart(spark, monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON_WORDS", common)
    # "zzrude" stands for an abusive word; it occurs in one labelled text only.
    rows = [("the day was zzrude", 1), ("the day was long", 0), ("a long day was the end", 0)]
    contexts = toxicity.word_contexts(spark.createDataFrame(rows, "text string, label int"))
    texts = spark.createDataFrame([(1, "zzrude"), (2, "end"), (3, "neverseen"), (4, ""), (5, "zzrude neverseen")], DOCS)
    found = {r.doc_id: (r["mean"], r["most"]) for r in toxicity.ToxicityModel(contexts).differences(texts).collect()}
    assert found[1][0] == found[1][1] > 0 > found[2][0]
    assert found[3] == found[4] == (0, 0)
    assert found[5] == (found[1][0] / 2, found[1][1])


def test_word_gains_follow_kneser_and_ney(spark):
    rng = random.Random(4)
    rows = [(" ".join(rng.choices("abcdefgh"[: 8 if toxic else 6], k=12)), toxic) for toxic in [1] * 3 + [0] * 20]
    before = [{(p, w) for text, label in rows if label == toxic for p, w in zip(["", *text.split()], text.split())} for toxic in (0, 1)]
    contexts = [{w: sum(w == x for _, x in pairs) for w in "abcdefgh"} for pairs in before]
    shared = {w: sum(c[w] / sum(c.values()) for c in contexts) / 2 for w in "abcdefgh"}

    def likelihood(c, word):
        total, kinds = sum(c.values()), sum(n > 0 for n in c.values())
        return max(c[word] - toxicity.DISCOUNT, 0) / total + toxicity.DISCOUNT * kinds / total * shared[word]

    model = toxicity.ToxicityModel(toxicity.word_contexts(spark.createDataFrame(rows, "text string, label int")))
    found = model.differences(spark.createDataFrame(list(enumerate("abcdefgh")), DOCS)).collect()
    assert len(found) == 8
    for row in found:
        word = "abcdefgh"[row.doc_id]
        assert row["mean"] == pytest.approx(math.log(likelihood(contexts[1], word) / likelihood(contexts[0], word)))


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    learnt, contexts = [], toxicity.word_contexts
    monkeypatch.setattr(toxicity, "word_contexts", lambda rows: learnt.append(rows.count()) or contexts(rows))
    docs = spark.range(160_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    toxicity.train_toxicity(docs, labels)
    assert learnt == [docs.where(~labelled_rows.fold().isin(0, toxicity.CALIBRATION_FOLD)).count()]


def test_toxic_documents_are_dropped(spark):
    # "zzrude" stands for an abusive word.
    docs, labels = labelled(spark, lambda r: f"{words(r, 60)} zzrude {words(r, 60)}", lambda r: words(r, 120), "toxic")
    docs = docs.withColumn("extra", F.lit(1))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    fine = toxicity.score_documents(docs, labels).where("predicted = 0")
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in fine.collect())


def test_fingerprints_add_up():
    rng = random.Random(7)
    parts = [words(rng, 9) + "." for _ in range(60)]
    whole = multiset_hash.sums(parts)
    assert (whole == multiset_hash.sums(parts[::-1])).all()
    assert (multiset_hash.changed(whole, ["new."], parts[:5]) == multiset_hash.sums([*parts[5:], "new."])).all()
    assert 0.6 < multiset_hash.likeness(whole, multiset_hash.sums(parts[:45] + [words(rng, 9) for _ in range(15)])) < 0.9
    assert multiset_hash.likeness(whole, multiset_hash.sums([words(rng, 9) for _ in range(60)])) < 0.3


def test_fingerprints_of_very_repetitive_texts():
    many, fewer = (multiset_hash.sums(["ok."] * n) for n in (40_000, 30_000))
    assert multiset_hash.likeness(many, fewer) > 0.99
    assert multiset_hash.sums(["ok."] * 65_536).any()


@pytest.mark.parametrize("rows_per_range", [2, 1000])
def test_edits_take_from_the_next_document(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(multiset_hash, "ROWS_PER_RANGE", rows_per_range)
    texts = {3: "abcdefgh", 9: None, 11: "é" * 10, 40: "xy", 41: "one. two. three. four."}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    ids = sorted(texts)
    for r in multiset_hash.edited_fingerprints(docs).collect():
        own, after = texts[r.doc_id] or "", texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]] or ""
        edited = own[: len(own) - len(own) // 4] + after[: len(own) // 4]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) <= (r.near_edited == 1)
    assert multiset_hash.edited_fingerprints(docs.limit(1)).count() == 1
    assert multiset_hash.edited_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_rows", [50, 10_000])
def test_search_equals_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(topk, "PART_ROWS", part_rows)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.3, (300, 6)).round(1)
    vectors[50:90] = vectors[50]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, []), (904, [float("inf")] * 6)]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in topk.top_k(whole.where(F.col("vec_id") % 7 == 0), whole, 5).collect())
    x = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 300, 7):
        best = sorted((-int(x[i] @ x[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert found == expected


def test_most_blocks_of_clustered_vectors_are_skipped():
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 40, (40, 16))
    rows = np.floor(centres[rng.integers(0, 40, 40 * topk.BLOCK_ROWS)] + rng.normal(0, 2, (40 * topk.BLOCK_ROWS, 16)))
    found, scored = topk.search(rows[:50], np.arange(50), rows, np.arange(len(rows)), 5)
    assert scored < 50 * 40 / 4
    for query in range(50):
        scores = rows @ rows[query]
        best = sorted((i for i in range(len(rows)) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [(q, i) for q, i, _ in found if q == query] == [(query, i) for i in best]


def test_search_of_empty_tables(spark):
    none = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    some = topk.whole_vectors(spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<float>"))
    assert topk.top_k(none, none, 3).count() == topk.top_k(some, none, 3).count() == topk.top_k(some, some, 3).count() == 0
