"""Near duplicates against a comparison of all pairs of sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from railpulse.llm import jaccard
from tests.llm.builders import documents, odd_texts, prose, varied


def plain_sets(texts, size=4):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        out.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def plain_components(sets, percent=85):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(sets))]


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [varied(rng, 1)] * rng.randrange(2)
    return " ".join(words)


def corpus(seed):
    """Families of edited copies around the threshold, a phrase that most texts hold, and odd rows."""
    rng = random.Random(seed)
    phrase = varied(rng, 40)
    texts = odd_texts(rng) + ["one two three", "ONE two  three", "one two three four", "two three"]
    for n, length in ((60, 120), (40, 30), (30, 300), (25, 8), (2, 500), (3, 60)):
        base = varied(rng, length)
        texts += [base, base] + [edited(rng, base, rng.randrange(max(2, length // 12))) for _ in range(n)]
    texts += [f"{varied(rng, rng.randrange(1, 60))} {phrase} {varied(rng, rng.randrange(1, 60))}" for _ in range(80)]
    texts += [phrase] + [f"{phrase} {varied(rng, rng.randrange(1, 4))}" for _ in range(30)] + [prose(rng, 90) for _ in range(40)]
    return texts


@pytest.mark.parametrize("seed, frequent, group", [(1, 32, 1024), (2, 3, 7), (3, 10, 1), (4, 10_000, 20)])
def test_components_match_all_pairs(spark, monkeypatch, seed, frequent, group):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard, "GROUP_SETS", group)
    monkeypatch.setattr(jaccard, "PAIRS_AT_ONCE", 50)
    texts = corpus(seed)
    docs = documents(spark, texts).repartition(5).withColumnRenamed("lang", "sig").withColumnRenamed("source", "home")
    sets = plain_sets(texts)
    rows = {r.doc_id: r for r in jaccard.near_duplicates(docs).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    want = plain_components(sets)
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 80


def test_links_count_tokens_exactly():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, 30).astype(np.uint64)) for _ in range(60)]
    root = jaccard.linked(sets, 60, 60)
    assert root.tolist() == plain_components([set(s.tolist()) for s in sets], 60)


def test_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x y"), (None, None), (7, "a b c"), (7, "q r"), (9, "")],
                                 "doc_id long, text string")
    rows = sorted(jaccard.near_duplicates(docs).collect(), key=str)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == [
        ("7", 1, "7"), ("7", 1, "7"), ("9", 0, "9"), ("None", 0, "None"), ("None", 1, "7"), ("None", 1, "None")]


def test_empty_table(spark):
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0
