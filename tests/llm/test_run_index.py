"""Matching statistics against direct search."""

from __future__ import annotations

import random

import numpy as np

from railpulse.llm.run_index import RunIndex


def laid_out(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    return data, ends - [len(t) for t in texts], ends


def longest(query, texts):
    k = len(query)
    while k and not any(query[:k] in t for t in texts):
        k -= 1
    return k


def test_longest_matches():
    rng = random.Random(1)
    for letters, count, size in ((b"ab", 5, 12), (b"abc\x00\xff", 8, 30), (b"abcdefgh", 6, 90)):
        for _ in range(12):
            pool = [bytes(rng.choice(letters) for _ in range(rng.randrange(1, size))) for _ in range(count)]
            texts = pool + [rng.choice(pool)[: rng.randrange(1, size)] + rng.choice(pool) for _ in range(count)]
            queries = [bytes(rng.choice(letters + b"z") for _ in range(rng.randrange(1, size))) for _ in range(4)]
            queries += [rng.choice(texts)[2:] + rng.choice(texts) for _ in range(4)] + texts[:3]
            index = RunIndex(*laid_out(texts))
            length, rows = index.match(*laid_out(queries))
            want = [longest(q[i:], texts) for q in queries for i in range(len(q))]
            assert length.tolist() == want
            joined = [q[i:] for q in queries for i in range(len(q))]
            for n, row, rest in zip(length.tolist(), rows.tolist(), joined):
                place = index.rows[row]
                assert (index.text[place:place + n] - 1).tolist() == list(rest[:n])
