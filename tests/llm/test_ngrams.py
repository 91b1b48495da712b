"""N-gram scores against direct counting, and the compact sequences against plain arrays."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.llm import ngrams
from railpulse.llm.elias_fano import EliasFano
from tests.llm.builders import documents, odd_texts, prose


def test_sequences_find_values_and_successors():
    rng = np.random.default_rng(3)
    for n, top in ((1, 1), (1, 900), (50, 60), (400, 10 ** 9), (3000, 1000), (5, 1 << 40)):
        values = np.sort(rng.integers(0, top, n))
        packed = EliasFano(values, top)
        assert np.array_equal(packed.get(np.arange(n)), values)
        asked = np.concatenate([rng.integers(0, top, 500), values])
        assert np.array_equal(packed.successor(asked), np.searchsorted(values, asked))
    assert EliasFano(np.zeros(0, np.int64), 100).successor(np.array([3, 99])).tolist() == [0, 0]


def test_scores_match_direct_counts(spark):
    rng = random.Random(12)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "score")
    rows = {r.doc_id: r for r in ngrams.score(docs, F.col("doc_id") % 4 != 1).collect()}
    split = [[w for w in (t or "").encode().lower().split()] + [None] for t in texts]
    train = [w for i, w in enumerate(split) if i % 4 != 1]
    single = Counter(x for w in train for x in w)
    pairs = Counter(p for w in train for p in zip([None, *w], w))
    triples = Counter(p for w in train for p in zip([None, *w], w, w[1:]))
    total, distinct = sum(single.values()), len(single)
    one, two = ngrams.TRUST
    alone = lambda w: (single[w] + 0.5) / (total + 0.5 * (distinct + 1))
    after = lambda v, w: (pairs[v, w] + one * alone(w)) / (single[v] + one)
    after_pair = lambda u, v, w: (triples[u, v, w] + two * after(v, w)) / (pairs[u, v] + two)
    for i, w in enumerate(split):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(single[x] > 0 for x in w), total)
        assert r.learnt == (i % 4 != 1)
        assert r.base_score == pytest.approx(sum(math.log10(alone(x)) for x in w))
        want = math.log10(after(None, w[0])) + sum(math.log10(after_pair(*x)) for x in zip([None, *w], w, w[1:]))
        assert r.score == pytest.approx(want, abs=1.6e-3 * len(w))


def test_nothing_to_learn_and_empty_table(spark):
    rows = ngrams.score(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [r.base_score for r in rows] == [0.0, 0.0]
    assert ngrams.score(documents(spark, []), F.lit(True)).count() == 0


def test_rows_without_an_id(spark):
    docs = documents(spark, ["a b", "a b", "c"]).withColumn("doc_id", F.when(F.col("text") != "a b", F.col("doc_id")))
    rows = ngrams.score(docs, F.col("doc_id").isNotNull()).collect()
    assert sorted((r.doc_id is None, r.learnt, r.n_tokens, r.train_tokens) for r in rows) == [
        (False, True, 2, 2), (True, False, 3, 2), (True, False, 3, 2)]
