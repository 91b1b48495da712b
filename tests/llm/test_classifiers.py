"""Toxicity, quality grades and page languages on invented texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from railpulse.llm import grading, language, toxicity
from tests.llm.builders import documents, odd_texts, varied

INSULTS = ["snarfle", "grubnik", "snarfles", "plonkard"]  # made-up words in the place of real insults


def test_maximal_segments():
    assert toxicity.maximal_segments([0, 1, 9, 10], [2.0, 2.0, 3.0, 1.0], 1.0) == [(0, 1, 4.0), (9, 10, 4.0)]
    assert toxicity.maximal_segments([2, 4], [2.0, 2.0], 1.0) == [(2, 4, 3.0)]
    assert toxicity.maximal_segments([], [], 1.0) == []


def plain_segments(scores, offset=0):
    """The best run, the shortest of equals, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return (plain_segments(scores[:a], offset) + [(offset + a, offset + b - 1, best[0])]
            + plain_segments(scores[b:], offset + b))


def test_segments_match_the_definition_and_take_linear_time():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-1, -1, -1, rng.randrange(1, 9) + rng.random()]) for _ in range(rng.randrange(25))]
        hits = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(hits, [scores[i] for i in hits], 1.0)
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in plain_segments(scores)]
    begin = time.process_time()
    toxicity.maximal_segments([0, *range(10, 2_000_000, 10)], [1e9] + [2.0] * 199_999, 1.0)
    toxicity.maximal_segments(list(range(0, 2_000_000, 10)), [2.0] * 200_000, 1.0)
    assert time.process_time() - begin < 10


def test_unclosed_markup_takes_linear_time():
    begin = time.process_time()
    for tag in (b"<script>", b"<!-- ", b"<a ", b"<", b"&x"):
        language.HIDDEN.sub(b" ", tag * 200_000)
    assert time.process_time() - begin < 10


def toxic_corpus(spark, rng, n):
    texts, labels = [], []
    for i in range(n):
        words = varied(rng, rng.randrange(30, 200)).split()
        toxic = i % 5 == 0
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(INSULTS + ["ka", "lo"], k=8)
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    return documents(spark, texts + odd_texts(rng)), spark.createDataFrame(
        labels + [(1, None), (n + 500, 1)], "doc_id long, toxic int"), texts


def test_toxic_passages_are_found(spark):
    docs, labels, texts = toxic_corpus(spark, random.Random(4), 600)
    model = toxicity.fit(docs, labels.filter("doc_id % 3 != 0"))
    rows = {r.doc_id: r for r in toxicity.score(docs.withColumnRenamed("lang", "score"), model).collect()}
    held_out = [i for i in range(600) if i % 3 == 0]
    assert np.mean([(rows[i].score >= 0.3) == (i % 5 == 0) for i in held_out]) > 0.97
    for i in held_out:
        for p in rows[i].passages:
            assert i % 5 or set(texts[i].split()[p.first_word:p.last_word + 1]) & set(INSULTS)
    assert all(0 <= r.score < 0.3 for i, r in rows.items() if i >= 600)
    nothing = toxicity.fit(docs, labels.filter("toxic = 0"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_rare_insults_count_however_much_clean_text_is_labelled(spark):
    rng = random.Random(8)
    texts = [varied(rng, 300) for _ in range(1200)]
    rare = [f"{a}{b}" for a in ("snarf", "grubn", "plonk", "zwick") for b in ("le", "ik", "ard")]  # made-up insults
    for i in range(0, 1200, 20):
        texts[i] += " " + " ".join(rng.sample(rare, 4))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(1200)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert sum(w in model.weights for w in rare) >= 10
    assert not [w for w in model.weights if w.strip("*")[:4] not in {r[:4] for r in rare}]


def test_grades_follow_ratings(spark):
    rng = random.Random(5)
    spoil = [lambda w: w, lambda w: w + rng.choice(["", "", "!!"]), lambda w: w + "###"]
    texts = [" ".join(spoil[i % 3](w) for w in varied(rng, rng.randrange(20, 120)).split()) for i in range(450)]
    docs = documents(spark, texts + odd_texts(rng))
    ratings = spark.createDataFrame([(i, 2 - i % 3) for i in range(300)] + [(3, None)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in grading.grade(docs, grading.fit(docs, ratings)).collect()}
    assert np.mean([round(rows[i].expected_grade) == 2 - i % 3 for i in range(300, 450)]) > 0.95
    for r in rows.values():
        assert 1 >= r.at_least[0] >= r.at_least[1] >= 0 and r.expected_grade == pytest.approx(sum(r.at_least))


def test_page_languages(spark):
    words = {"de": "der die das und nicht ein strasse", "en": "the and with from that this street"}
    rng = random.Random(6)
    text = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    known = documents(spark, [text(x, 40) for x in ["de", "en"] * 40], langs=["de", "en"] * 40)
    model = language.letter_model(known, ["de", "en"])
    page = lambda lang, body, host, said: (f"http://{host}/x", f"<html{said}><script>the</script><p>{body}</p></html>")
    pages = [("de", *page("de", text("de", 30), "a.example.de", ' lang="de"')) for _ in range(20)]
    pages += [("en", *page("en", text("en", 30), "b.example.com", "")) for _ in range(20)]
    pages += [("de", *page("de", "", "a.example.de", "")), ("en", *page("en", "", "b.example.com", ' lang="en"')),
              (None, None, None), (None, "", "")]
    frame = spark.createDataFrame([(i, u, h, "x") for i, (_, u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in language.identify(frame, model, ["de", "en"]).collect()}
    assert len(rows) == len(pages)
    assert all(rows[i].language == lang for i, (lang, _, _) in enumerate(pages) if lang)
    assert language.identify(frame.limit(0), model, ["de", "en"]).count() == 0


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 0
    assert grading.grade(docs, grading.fit(docs, labels)).count() == 0
