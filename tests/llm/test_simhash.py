"""SimHash groups against all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from railpulse.llm.simhash import linked_rows, near_duplicates, near_links, simhashes
from tests.llm.builders import documents, odd_texts, prose


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if j > i and (a ^ b).bit_count() <= radius:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in ids}


def near_prints(rng, n):
    """Fingerprints of which many lie a few bits apart."""
    out = []
    for _ in range(n):
        base = rng.choice(out) if out and rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randrange(5)):
            base ^= 1 << rng.randrange(64)
        out.append(base)
    return out


def test_rows_link_as_in_all_pairs():
    rng = random.Random(5)
    for radius in (0, 1, 3, 4):
        prints = near_prints(rng, 300)
        group = np.sort(np.array([rng.randrange(4) for _ in prints]))
        root = linked_rows(np.array(prints, np.uint64), group, radius)
        for g in range(4):
            rows = np.flatnonzero(group == g).tolist()
            want = plain_components(rows, [prints[i] for i in rows], radius)
            assert {i: int(root[i]) for i in rows} == want


def test_large_groups_are_cut_without_losing_links(spark):
    from railpulse.operators.graph import connected_components
    from railpulse.session import checkpoint_root
    checkpoint_root(spark)
    rng = random.Random(6)
    prints = sorted(set(near_prints(rng, 250) + [7 << 40 | i for i in range(120)]))
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)],
                                  "fingerprint long, first long")
    links = near_links(frame, 3, group_rows=16)
    got = {r.node: r.component for r in connected_components(frame.selectExpr("first AS node"), links).collect()}
    assert got == plain_components(list(range(len(prints))), prints, 3)


def test_documents_match_the_plain_rules(spark):
    rng = random.Random(7)
    base = prose(rng, 400)
    texts = odd_texts(rng) + [base, base.replace(" ", "  ", 3), base + " more", prose(rng, 50), prose(rng, 2)]
    docs = documents(spark, texts, first_id=5).withColumnRenamed("source", "fingerprint")
    rows = near_duplicates(docs).collect()
    prints = [plain_simhash(t) for t in texts]
    want = plain_components(range(5, 5 + len(texts)), prints, 3)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(zip(range(5, 5 + len(texts)), prints))
    assert {r.doc_id: r.component_id for r in rows} == want
    assert simhashes([b""], 3)[0] == 0


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
