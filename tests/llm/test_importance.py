"""Importance resampling against a plain version that hashes every run of words anew."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from railpulse.llm import importance
from tests.llm.builders import documents, odd_texts, prose


def plain_features(text, max_words):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return [crc32(" ".join(words[i:i + n]).encode()) for i in range(len(words))
            for n in range(1, max_words + 1) if i + n <= len(words)], len(words)


def plain_resample(rows, target, max_words, buckets, min_words, percent):
    source, aim = Counter(), Counter()
    found = {i: plain_features(t, max_words) for i, t in rows}
    for crcs, _ in found.values():
        source.update(c % buckets for c in crcs)
    for t in target:
        aim.update(c % buckets for c in plain_features(t, max_words)[0])
    s_all, t_all = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
    out = {}
    for i, (crcs, _) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(c % buckets) for c in crcs)
        out[i] = [len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    may = sorted((i for i in out if found[i][1] >= min_words), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(may[:percent * len(may) // 100], 1):
        out[i][3] = place
    return {i: tuple(r) for i, r in out.items()}


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 500)])
def test_scores_and_draw_match_the_plain_version(spark, max_words, buckets):
    rng = random.Random(11)
    texts = odd_texts(rng) + ["A-b c3\x7fd{e É ß日本 " * 9, "x" * 70_000 + " y"] + [
        prose(rng, rng.randrange(1, 60)) for _ in range(200)]
    target = [None, "", "Déjà vu"] + [prose(random.Random(5), 40) for _ in range(20)]
    docs = documents(spark, texts, first_id=-3).withColumnRenamed("lang", "weight").withColumnRenamed("source", "_id")
    rows = importance.resample(docs, documents(spark, target), max_words=max_words, buckets=buckets).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert got == plain_resample(list(enumerate(texts, -3)), target, max_words, buckets, 20, 10)
    assert len(rows) == len(texts) and any(r.rank for r in rows)


def test_missing_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (4, "a b"), (4, "a b")], "doc_id long, text string")
    rows = importance.resample(docs, docs, min_words=1, percent=100).collect()
    assert sorted(r.n_features for r in rows) == [0, 2, 2, 3]
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert importance.resample(empty, empty).count() == 0
    assert importance.resample(documents(spark, ["a b"]), empty).count() == 1
