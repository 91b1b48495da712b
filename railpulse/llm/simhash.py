"""SimHash near-duplicate groups with bit-sliced distance comparison.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``radius`` bits, and linked documents form components.

Candidates: cut the bits that a group has not yet agreed on into ``radius + 1`` parts;
two fingerprints within the radius agree on one part at least.  Groups that are still
large are cut again, so a group shrinks until one task can compare it, and each level
copies a fingerprint only ``radius + 1`` times.  No link is lost.

Comparison: 64 fingerprints form a block whose bits are stored vertically, one machine
word per bit position.  A fingerprint is compared with a whole block at once: each XOR
adds one bit of 64 distances to carry-save counters, and a block is abandoned as soon
as all its distances exceed the radius.

Edge cases: a null or empty text has fingerprint 0 and is linked like any other; equal
fingerprints always share a component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, in_slices, stored
from railpulse.operators.graph import connected_components
from railpulse.session import checkpoint_root

HASH_SEED = 42
# Largest group of distinct fingerprints that one task compares.
GROUP_ROWS = 8192
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    words = text.lower().split()
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else [], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())),
                       np.uint64, len(starts))


def simhashes(texts: list[bytes], size: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set where more than half of the shingle hashes set it."""
    hashes = [_shingle_hashes(t, size) for t in texts]
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(counts[full]) - counts[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (its 64 bits as a long) for every row of ``docs``."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            prints = simhashes(byte_texts(part["_text"]), shingle)
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(prints.view(np.int64))], ["_id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(run, f"_id {id_type}, fingerprint long").withColumnRenamed("_id", id_col)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair (a, b); every entry of ``root`` ends at its tree's least row."""
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked_rows(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each row the least row connected to it by distances up to ``radius`` in its group.

    ``group`` numbers the groups and never decreases.
    """
    n = len(prints)
    words = -(-n // 64)
    planes = np.zeros((64, words * 64), np.uint8)
    planes[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    rows_bit = np.where(planes[:, :n] == 1, ALL, np.uint64(0))
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    # Row i meets the later rows of its group, which lie in the blocks first .. last.
    end = np.searchsorted(group, group, side="right")
    row = np.arange(n)
    first, last = (row + 1) >> 6, (end - 1) >> 6
    blocks = np.where(end > row + 1, last - first + 1, 0)
    root = np.arange(n)
    counters = max(1, radius.bit_length())
    offset = (1 << counters) - 1 - radius
    done = np.cumsum(blocks)
    begin = 0
    while begin < n:  # about a million blocks at a time
        stop = max(begin + 1, int(np.searchsorted(done, (done[begin - 1] if begin else 0) + (1 << 20), "right")))
        some = row[begin:stop]
        r = np.repeat(some, blocks[begin:stop])
        k = np.repeat(first[begin:stop] - (np.cumsum(blocks[begin:stop]) - blocks[begin:stop]), blocks[begin:stop])
        k = k + np.arange(len(k))
        low = np.clip(r + 1 - (k << 6), 0, 63).astype(np.uint64)
        high = np.clip(end[r] - (k << 6), 1, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))  # rows outside the group count as too far
        count = [np.full(len(r), ALL if offset >> j & 1 else 0, np.uint64) for j in range(counters)]
        for bit in range(64):
            carry = planes[bit, k] ^ rows_bit[bit, r]
            for j in range(counters):
                carry, count[j] = carry & count[j], carry ^ count[j]
            over |= carry
            if bit % 8 == 7:
                near = over != ALL
                if not near.all():
                    r, k, over, count = r[near], k[near], over[near], [c[near] for c in count]
                if not len(r):
                    break
        for a in range(0, len(r), 1 << 14):  # at most 64 pairs per block
            lanes = np.unpackbits((~over[a:a + (1 << 14)]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, lane = np.nonzero(lanes)
            _merge(root, r[a + at], (k[a + at] << 6) + lane)
        begin = stop
    return root


def _link_groups(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            new = (held["mask"].to_numpy()[1:] != held["mask"].to_numpy()[:-1]) | (
                held["key"].to_numpy()[1:] != held["key"].to_numpy()[:-1])
            cut = np.flatnonzero(new)
            if len(cut):  # the last group may go on in the next batch
                yield links(held.iloc[:cut[-1] + 1])
                held = held.iloc[cut[-1] + 1:].reset_index(drop=True)
        if held is not None and len(held):
            yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
        group = np.concatenate([[0], np.cumsum((mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))])
        root = linked_rows(rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64), group, radius)
        joined = np.flatnonzero(root != np.arange(len(root)))
        first = rows["first"].to_numpy()
        return pd.DataFrame({"u": first[joined], "v": first[root[joined]]})

    return run


def _parts(mask: int, parts: int) -> list[int]:
    """``mask`` with, in turn, each of ``parts`` equal shares of its free bits added."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs ``u``, ``v`` of ``first`` values that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` values and an id ``first`` for each.  The pairs
    span each component; they don't list every link.
    """
    level = prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint", "first")
    masks, out = [0], None
    while masks:
        children = {m: _parts(m, radius + 1) for m in masks}
        choice = F.create_map(*[x for m, c in children.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in c]))])
        keyed = (level.select(F.explode(choice[F.col("mask")]).alias("mask"), "fingerprint", "first")
                 .withColumn("key", F.col("mask").bitwiseAND(F.col("fingerprint"))))
        masks = sorted({k for c in children.values() for k in c})
        large = (keyed.groupBy("mask", "key").count().filter(F.col("count") > group_rows)
                 .select("mask", "key").checkpoint())
        more = any(64 - m.bit_count() > 12 for m in masks) and not large.isEmpty()
        small = keyed.join(large, ["mask", "key"], "left_anti") if more else keyed
        pairs = (small.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
                 .select("mask", "key", "fingerprint", "first")
                 .mapInPandas(_link_groups(radius), "u long, v long"))
        out = pairs if out is None else out.unionByName(pairs)
        if not more:
            break
        level = keyed.join(large, ["mask", "key"], "left_semi").select("mask", "fingerprint", "first")
    return out.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least id that links of at most ``radius`` differing bits reach.
    ``id_col`` holds integers; repeated ids give repeated rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(F.col(id_col).cast("long")).alias("first")), "prints")
    links = near_links(distinct, radius).checkpoint()
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    parts = connected_components(nodes, links).select(F.col("node").alias("first"), "component")
    groups = (distinct.join(parts, "first", "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
