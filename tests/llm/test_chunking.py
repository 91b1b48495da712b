"""Fingerprints: equal texts, shifted texts, edits and strangers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from railpulse.llm import chunking
from tests.llm.builders import odd_texts, varied


def plain_cuts(text):
    """The cuts of one text, byte by byte."""
    cuts, start, rolled = [], 0, 0
    for i, byte in enumerate(text):
        rolled = (rolled << 1) + int(chunking.GEAR[byte]) & 0xFFFFFFFF
        size = i + 1 - start
        mask = int(chunking.STRICT if size < chunking.AVERAGE else chunking.LOOSE)
        if size == chunking.MOST or (size >= chunking.LEAST and rolled & mask == 0):
            cuts.append(i + 1)
            start = i + 1
    return cuts + [len(text)] if start < len(text) else cuts


def test_cuts_match_the_rolling_hash():
    rng = random.Random(2)
    texts = [(t or "").encode() for t in odd_texts(rng)] + [varied(rng, 400).encode(), b"a" * 3000]
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    text, cuts = chunking.chunk_cuts(np.frombuffer(b"".join(texts), np.uint8), starts, ends)
    for i, t in enumerate(texts):
        assert (cuts[text == i] - starts[i]).tolist() == plain_cuts(t)


def test_likeness(spark):
    rng = random.Random(3)
    base, other = varied(rng, 500), varied(rng, 500)
    pairs = [(base, base), (base, "moved " + base), (base, base[:len(base) * 3 // 4] + other), (base, other),
             (base, base[:2000]), (None, ""), ("", base)]
    frame = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    rows = chunking.compared(frame, {"x": "a", "y": "b"}, {"near": ("x", "y")}).collect()
    assert rows[0].x == rows[0].y == rows[1].x and rows[5].x == ""
    found = [r.near for r in rows]
    assert found[0] == 1 and found[5] == 1 and found[6] == 0 and found[3] == pytest.approx(0, abs=0.01)
    assert found[1] > 0.9 and 0.6 < found[2] < 0.8 and found[4] > 0.85
