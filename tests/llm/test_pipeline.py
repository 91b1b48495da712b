"""The stages one by one: what each keeps, and what the whole returns."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.builders import SCHEMA, documents, odd_texts, varied


def texts_with_copies(rng):
    clean = [varied(rng, rng.randrange(80, 300)) for _ in range(60)]
    shared = varied(rng, 60)
    return clean, clean[:5] + [clean[6] + " " + shared, clean[7][:200] + " " + varied(rng, 90) + " " + shared]


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(31)
    clean, copies = texts_with_copies(rng)
    docs = documents(spark, clean + copies + odd_texts(rng))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        kept[name] = docs.collect()
        if name != "pack_sequences":
            assert docs.columns == columns
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert len(ids["quality_rules"] & set(range(60))) >= 57
    assert ids["near_duplicates"] & set(range(60)) == ids["quality_rules"] & set(range(60))
    assert not ids["near_duplicates"] & set(range(60, 65))
    assert len(ids["near_duplicates"]) == len(kept["near_duplicates"])
    shorter = {r.doc_id: r.text for r in kept["repeated_passages"]}
    assert all(shorter[i] == clean[i] for i in ids["repeated_passages"] & set(range(60)))
    assert 66 not in shorter or len(shorter[66]) < len(copies[6]) - 150
    assert ids["mix_sources"] <= ids["repeated_passages"]
    assert sum(r.length for r in kept["pack_sequences"]) == sum(
        {(r.doc_id, r.doc_tokens): r.doc_tokens for r in kept["pack_sequences"]}.values()) or len(
        kept["mix_sources"]) > len(ids["mix_sources"])


def test_missing_and_repeated_ids_lose_no_document(spark, tmp_path):
    rng = random.Random(32)
    clean = [varied(rng, rng.randrange(150, 300)) for _ in range(40)]
    shared = varied(rng, 40)
    texts = clean + [clean[3], clean[35], varied(rng, 200) + " " + shared, varied(rng, 200) + " " + shared]
    ids = [*range(20), *[7] * 10, *[None] * 10, None, 7, 50, None]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name == "quality_rules":
            judged = {(r.doc_id, r.text) for r in docs.collect()}
            assert len(judged) >= 41
    left = [(r.doc_id, r.text) for r in docs.collect()]
    unique = [(ids[n], t) for n, t in enumerate(clean) if n != 35 and (ids[n], t) in judged]
    assert all(left.count(row) == 1 for row in unique)
    assert len({t for _, t in left}) == len(left)
    assert sum(shared in t for _, t in left) == 1


def test_empty_table_passes_through(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
