"""The whole way from raw documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)) + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(14)
    shared = prose(rng, 80)
    kinds, texts = {}, {}
    for i in range(1, 601):
        # "zzrude" and "zzvile" stand for abusive words, "BUY!!" for text of low quality.
        kind = kinds[i] = ("poor", "toxic", "fine", "fine")[i % 4]
        texts[i] = {"poor": "BUY!! " * rng.randint(20, 90), "toxic": f"{prose(rng, 60)} zzrude {prose(rng, 20)} zzvile {prose(rng, 60)}", "fine": prose(rng, 150)}[kind]
    copied, first, second = 2, 700, 701
    texts |= {650: texts[copied], 651: texts[copied] + " end", first: f"{prose(rng, 90)} {shared} {prose(rng, 90)}", second: f"{prose(rng, 90)} {shared} {prose(rng, 90)}"}
    rows = [(i, t, "en") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(k != "poor"), int(k == "toxic")) for i, k in kinds.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), f"test-{name}")
        if name != "packing":
            assert after.columns == docs.columns
            left[name] = {r.doc_id: r.text for r in after.collect()}
            docs = after
    fine = {i for i in texts if kinds.get(i, "fine") == "fine"}
    assert not any(kinds.get(i) == "poor" for i in left["quality"])
    # Classifiers may take a few clean documents with them; the other stages are exact.
    kept = set(left["toxicity"])
    assert kept <= fine and len(kept) > 0.98 * len(fine) and {copied, 6, 650, 651, first, second} <= kept
    assert set(left["near_copies"]) == set(left["repeats"]) == kept - {650, 651}
    assert all(shared not in left["repeats"][i] and len(left["repeats"][i]) < len(texts[i]) for i in (first, second))
    assert left["repeats"][6] == texts[6]
    assert {r.doc_id for r in after.select("doc_id").distinct().collect()} == kept - {650, 651}
