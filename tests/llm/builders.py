"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    letters = "abcdefghijklmnoprstuvé"
    out = []
    for _ in range(n):
        k = int(rng.paretovariate(0.8)) % vocabulary
        out.append("".join(letters[(k * p + p) % len(letters)] for p in (3, 5, 7, 11)[: 2 + k % 3]))
    return out


def prose(rng: random.Random, n: int) -> str:
    return " ".join(words(rng, n))


def documents(spark, texts, sources=None, langs=None, first_id: int = 0):
    rows = [(first_id + i, t, langs[i] if langs else "en", sources[i] if sources else "a",
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty and blank texts, single words, repeats, wide characters and one long text."""
    long_text = prose(rng, 6000)
    return [None, "", "   \n\t ", "word", "word", "two words", "é\U0001f600 café 日本語",
            "Same Text Here again", "same text here AGAIN", long_text, long_text, long_text + " end", "a\x00b \x1c c"]


def varied(rng: random.Random, n: int) -> str:
    """Words of two or three random syllables, so that windows of words hardly repeat."""
    syllables = ["ba", "ter", "lo", "min", "sa", "ron", "ki", "vel", "du", "pen", "ga", "lis"]
    return " ".join("".join(rng.choices(syllables, k=rng.choice((2, 3)))) for _ in range(n))
