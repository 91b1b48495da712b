"""Quality rules: plain counts by hand and the verdict on invented junk."""

from __future__ import annotations

import random
from collections import Counter

from railpulse.llm import fertility
from tests.llm.builders import documents, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_counts_and_verdicts(spark):
    rng = random.Random(9)
    clean = [prose(rng, rng.randrange(60, 400)) for _ in range(80)]
    junk = [" ".join(w + rng.choice(["###", "%%%", "&&&"]) for w in t.split()) for t in clean[:8]]
    repeated = ["a b c d e f g\n" * 5, "x y\n\nx y\n \nx y z w v u t s r q p"]
    texts = odd_texts(rng) + clean + junk + repeated
    docs = documents(spark, texts, langs=[None if i % 7 == 0 else "xx" for i in range(len(texts))])
    rows = {r.doc_id: r for r in fertility.judge(docs.withColumnRenamed("n_chars", "n_words")).collect()}
    for i, t in enumerate(texts):
        n = plain_counts(t)
        assert tuple(rows[i][c] for c in fertility.COUNTS) == n, t
        assert rows[i].base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0])
        assert not (rows[i].base_failed and rows[i].kept)
    at = len(odd_texts(rng))
    good = [rows[at + i] for i in range(len(clean))]
    assert sum(r.kept for r in good) >= 0.95 * sum(not r.base_failed for r in good)
    assert not any(rows[at + len(clean) + i].kept for i in range(len(junk)))


class WholeWords:
    """A tokeniser with one piece for each distinct word."""

    def encode(self, words, num_threads):
        return [[i] for i in range(len(words))]

    def get_piece_size(self):
        return 1000

    def is_byte(self, piece):
        return False


def test_entropy_covers_closing_tokens():
    varied = [f"w{i}" for i in range(128)]
    texts = [varied, varied + ["x"] * 127, varied + ["x"], ["x"] * 127 + varied, varied[:9], ["x"] * 300, []]
    found = fertility.measure([" ".join(t).encode() for t in texts], WholeWords())["token_entropy"]
    assert found[0] == found[2] == found[4] == 1 and found[5] == found[6] == 0
    assert 0.5 <= found[1] < 0.6 and 0.5 <= found[3] < 0.6


def test_empty_table(spark):
    assert fertility.judge(documents(spark, [])).count() == 0
