"""Mixing: targets by hand, even repeats, and texts rebuilt from their blocks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from railpulse.llm import mixing
from railpulse.llm.common import stored
from tests.llm.builders import documents, odd_texts, prose


def test_targets_reshare_what_exceeds_the_limit():
    got = mixing.targets({"a": 10, "b": 100, None: 490, "z": 0}, {"a": 3, "b": 2, None: 1, "z": 5})
    assert got == pytest.approx({"a": 30.0, "b": 300.0, None: 270.0, "z": 0.0})
    assert mixing.targets({}, {}) == {}


def test_permutation_visits_each_block_once():
    for n in (1, 2, 3, 12, 97, 1000):
        a, b = mixing._permutation(n, random.Random(n))
        assert sorted((a * k + b) % n for k in range(n)) == list(range(n))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 900)) for _ in range(120)]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    sizes = stored(mixing.sized(docs).select("_doc.doc_id", "_row", "_order", "_source", "_size"), "test")
    runs = []
    for _ in range(2):
        pieces, per_source = mixing.mixture(sizes, block=32)
        runs.append({r.doc_id: r for r in mixing.taken_words(sizes, pieces, per_source).collect()})
    assert {k: r.taken for k, r in runs[0].items()} == {k: r.taken for k, r in runs[1].items()}
    size, taken, target = Counter(), Counter(), {}
    for i, text in enumerate(texts):
        row = runs[0][i]
        assert row._size == len((text or "").encode().split())
        assert row.taken <= 3 * row._size
        size[row._source] += row._size
        taken[row._source] += row.taken
        target[row._source] = row.target
    for s in size:
        assert abs(taken[s] - target[s]) <= 48


def test_mixed_texts_hold_the_taken_words(spark):
    rng = random.Random(4)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 400)) for _ in range(30)]
    docs = documents(spark, texts, [rng.choice("ab") for _ in texts]).withColumnRenamed("n_chars", "_taken").withColumnRenamed("lang", "_row")
    rows = mixing.mix(docs, {"a": 1, "b": 3}, block=16).collect()
    copies = defaultdict(list)
    for r in rows:
        copies[r.doc_id].append(r.text)
    assert rows[0].__fields__ == docs.columns
    for i, found in copies.items():
        words = Counter(texts[i].encode().split())
        assert len(found) <= 3
        assert all(not Counter(t.encode().split()) - words for t in found)
        assert sum(t == texts[i] for t in found) >= len(found) - 1


def test_mix_does_not_depend_on_file_splits(spark, monkeypatch):
    rng = random.Random(9)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(150)]
    docs = documents(spark, texts, [rng.choice("abc") for _ in texts])
    monkeypatch.setattr(mixing.running_total, "__defaults__", (20,))
    mixed = [Counter(tuple(r) for r in mixing.mix(docs.repartition(n, "text"), block=16).collect()) for n in (1, 7)]
    assert mixed[0] == mixed[1]


def test_empty_table(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
