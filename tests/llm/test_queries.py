"""The queries over stored tables: digests and figures against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import xxhash

from railpulse.llm import queries
from tests.llm.builders import documents, odd_texts, prose


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def fingerprint(text: str | None) -> str:
    w = words(text)
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_digests_match_plain_versions(spark, tmp_path):
    rng = random.Random(8)
    texts = dict(enumerate([prose(rng, rng.randrange(5, 80)) for _ in range(40)] + odd_texts(rng)))
    documents(spark, list(texts.values())).write.parquet(f"{tmp_path}/documents.parquet")

    groups = {r.doc_id: r for r in queries.near_duplicate_groups(spark, str(tmp_path)).collect()}
    assert {i: r.fingerprint for i, r in groups.items()} == {i: fingerprint(t) for i, t in texts.items()}

    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in [*words(t), None])
    total = sum(counts.values())
    scores = {r.doc_id: r for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert set(scores) == set(texts)
    for i, t in texts.items():
        tokens = [*words(t), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        r = scores[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)

    seen: set[bytes] = set()
    for r in sorted(queries.repeated_passages(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id):
        data = (texts[r.doc_id] or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        covered = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        kept = bytes(b for j, b in enumerate(data) if j not in covered)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(data), len(covered), hashlib.sha256(kept).hexdigest())
