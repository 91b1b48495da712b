"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an insertion
moves only the cuts around it.  Cuts are normalised: rarer before the average length and
more frequent after it, within fixed limits.  The fingerprint is the set of chunk digests,
each weighted by the bytes it stands for; the likeness of two fingerprints is the share of
the shorter text's bytes that lie in common chunks (containment).

A fingerprint is a string of 16 hexadecimal digits per distinct chunk, 8 for the digest and
8 for the bytes, in digest order.  Equal texts have equal fingerprints.

Edge cases: a null or empty text has the empty fingerprint; two of these are alike (1), one
of them and any other are not (0).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from railpulse.llm.common import byte_texts, in_slices

LEAST, AVERAGE, MOST = 32, 80, 256
# A cut needs these bits of the hash to be zero: 7 before the average length, 5 after it.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and end of every chunk of the texts ``data[start:end]``, in order."""
    rolled, reach = GEAR[data], 1
    while reach < 32:  # after each step the hash covers twice as many bytes
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint32(reach)
        rolled, reach = longer, 2 * reach
    far = np.array([len(data) + MOST + 1])
    strict = np.concatenate([np.flatnonzero(rolled & STRICT == 0) + 1, far])
    loose = np.concatenate([np.flatnonzero(rolled & LOOSE == 0) + 1, far])
    text = np.flatnonzero(ends > starts)
    at, texts, cuts = starts[text], [], []
    while len(text):  # one chunk of every unfinished text at a time
        end = ends[text]
        early = strict[np.searchsorted(strict, at + LEAST)]
        late = loose[np.searchsorted(loose, at + AVERAGE)]
        at = np.where(early < at + AVERAGE, early, np.minimum(late, at + MOST))
        at = np.minimum(at, end)
        texts.append(text)
        cuts.append(at)
        text, at = text[at < end], at[at < end]
    if not cuts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts, cuts = np.concatenate(texts), np.concatenate(cuts)
    order = np.argsort(cuts, kind="stable")
    return texts[order], cuts[order]


def _hex_prints(texts: list[bytes]) -> list[str]:
    joined = b"".join(texts)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = np.concatenate([[0], ends[:-1]])
    text, cuts = chunk_cuts(np.frombuffer(joined, np.uint8), starts, ends)
    begins = np.concatenate([[0], cuts[:-1]]) if len(cuts) else cuts  # texts adjoin, so chunks do
    digest = np.fromiter((xxhash.xxh32_intdigest(joined[a:b]) for a, b in zip(begins.tolist(), cuts.tolist())),
                         np.int64, len(cuts))
    keys, which = np.unique(text << 32 | digest, return_inverse=True)
    weight = np.bincount(which, cuts - begins, len(keys))
    records = np.stack([(keys & 0xFFFFFFFF), weight.astype(np.int64)], axis=1).astype(">u4").tobytes().hex()
    stop = np.searchsorted(keys, np.arange(1, len(texts) + 1) << 32).tolist()
    return [records[16 * a:16 * b] for a, b in zip([0, *stop], stop)]


def containment(a: list[str], b: list[str]) -> np.ndarray:
    """Per pair of fingerprints, common bytes as a share of the shorter text."""
    def records(prints: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = np.frombuffer(bytes.fromhex("".join(prints)), ">u4").astype(np.int64).reshape(-1, 2)
        pair = np.repeat(np.arange(len(prints)), [len(p) // 16 for p in prints])
        return pair << 32 | found[:, 0], found[:, 1], np.bincount(pair, found[:, 1], len(prints))

    (keys_a, size_a, total_a), (keys_b, size_b, total_b) = records(a), records(b)
    _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    common = np.bincount(keys_a[at_a] >> 32, np.minimum(size_a[at_a], size_b[at_b]), len(a))
    least = np.minimum(total_a, total_b)
    return np.where(least > 0, common / np.maximum(least, 1), (total_a == total_b).astype(float))


def compared(docs: DataFrame, prints: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``docs`` with fingerprints in the place of texts, and how alike they are.

    ``prints`` names the text column of each new fingerprint column, ``pairs`` the two
    fingerprints of each new likeness column (0 to 1).
    """
    kept = docs.drop(*prints.values())
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    fields += [f"`{c}` string" for c in prints] + [f"`{c}` double" for c in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, next(iter(prints.values()))):
            found = {c: _hex_prints(byte_texts(part[text])) for c, text in prints.items()}
            alike = [pa.array(containment(found[a], found[b])) for a, b in pairs.values()]
            rest = part.drop_columns(list(prints.values()))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array(f, pa.string()) for f in found.values()), *alike],
                [*rest.schema.names, *prints, *pairs])

    return docs.mapInArrow(run, ", ".join(fields))
