"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score just below.

Vectors become integers, so scores (inner products) are exact.  All rows are sorted by label
and along a Hilbert curve and stored in blocks, so that a block holds one label and vectors
that lie close together.  Each block has a zone map: the least and greatest value per dimension.

Both searches, for positives and for negatives, ask the same question: which rows have a
score inside a window?  Interval arithmetic on the zone map bounds the scores of a whole
block, and only blocks whose bounds meet a window of an anchor are read.  The window for
positives starts at what the anchor finds in its own block; the one for negatives follows
from a positive's score.  Anchors travel in packs and meet blocks in chunks, so a task holds
one pack and one chunk whatever the size of the table, and returns a few rows per window.

Edge cases: rows without id or label, and vectors that are null or hold a null or non-finite
component, take no part; of several rows with one id the least (label, vector) counts; short
vectors are filled with zeros; an anchor without positives or negatives has no rows; an empty
table gives an empty result.  Scores are exact below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import stored

STEPS = 256
BLOCK_ROWS = 512
PACK_ANCHORS = 32_768
# Blocks that one task may read for a pack: few enough to fit in memory, many enough to spread.
CHUNK_BLOCKS = (8, 512)
CHUNKS = 512
CURVE_BITS = 2


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Position on the Hilbert curve of each row of cell numbers below ``2**bits``, as sortable bytes."""
    x = np.ascontiguousarray(cells.T).astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        bit, low = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for i in range(len(x)):
            flip = (x[i] & bit) > 0
            swap = np.where(flip, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint32(level) & 1 > 0, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    planes = [x >> np.uint32(level) & 1 for level in range(bits - 1, -1, -1)]
    return [k.tobytes() for k in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of ``dims`` numbers, short lists filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _packed(rows: np.ndarray, kind: str = "<f8") -> bytes:
    return np.ascontiguousarray(rows).astype(kind).tobytes()


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids; ``ids`` ascend, so ties go to the smaller."""
    scores, row = scores.copy(), np.arange(len(scores))
    top, who = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), np.int64)
    for i in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        top[:, i], who[:, i] = scores[row, at], ids[at]
        scores[row, at] = -np.inf
    return top, who


def vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, anchor: Column) -> DataFrame:
    """``id``, ``label``, ``anchor`` and the integer vector ``v`` of each row that takes part."""
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double")).cast("double"))
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~broken)
            .select(F.col(id_col).cast("long").alias("id"), F.struct(
                F.col(label_col).cast("long").alias("label"), whole.alias("v"), anchor.alias("anchor")).alias("_row"))
            .groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.*"))


def blocks(rows: DataFrame, k: int) -> tuple[DataFrame, int]:
    """The stored blocks of ``rows`` and the number of dimensions.

    A block has ``label``, its ``ids`` in ascending order, their ``v``, the zone map ``low`` and
    ``high``, which rows are anchors, and for those the ``k``-th best score inside the block.
    """
    per_dim = (rows.select(F.posexplode("v").alias("d", "x")).groupBy("d")
               .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).orderBy("d").collect())
    mean, spread = np.array([r["mean"] for r in per_dim]), np.array([r["spread"] for r in per_dim])
    dims = len(per_dim)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], dims)
            half = 1 << (CURVE_BITS - 1)
            cells = np.clip(np.floor((v - mean) / np.maximum(spread, 1e-9)) + half, 0, 2 * half - 1)
            keys = hilbert_keys(cells, CURVE_BITS) if dims else [b""] * len(v)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["anchor"], pa.array([_packed(r) for r in v], pa.binary()),
                 pa.array(keys, pa.binary())], ["id", "label", "anchor", "v", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(label)) + 1).tolist(), len(label)]
            for a, b in ((i, min(i + BLOCK_ROWS, end)) for start, end in zip(edges[:-1], edges[1:])
                         for i in range(start, end, BLOCK_ROWS)):
                ids = batch["id"].to_numpy()[a:b]
                order = np.argsort(ids)
                v = np.frombuffer(b"".join(batch["v"].slice(a, b - a).to_pylist()), "<f8").reshape(b - a, dims)[order]
                anchors = np.flatnonzero(batch["anchor"].to_numpy(zero_copy_only=False)[a:b][order])
                scores = v[anchors] @ v.T
                scores[np.arange(len(anchors)), anchors] = -np.inf
                seeds = _best(scores, ids[order], k)[0][:, -1] if len(anchors) else np.zeros(0)
                yield pa.RecordBatch.from_pylist([{
                    "label": int(label[a]), "ids": _packed(ids[order], "<i8"), "v": _packed(v), "low": _packed(v.min(axis=0)),
                    "high": _packed(v.max(axis=0)), "anchors": _packed(anchors, "<i4"), "seeds": _packed(seeds)}], schema=schema)

    schema = pa.schema([("label", pa.int64()), *((c, pa.binary()) for c in ("ids", "v", "low", "high", "anchors", "seeds"))])
    ordered = (rows.mapInArrow(keyed, "id long, label long, anchor boolean, v binary, key binary")
               .repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id"))
    made = ordered.mapInArrow(cut, "label long, ids binary, v binary, low binary, high binary, anchors binary, seeds binary")
    return stored(made.withColumn("block", F.monotonically_increasing_id()), "blocks"), dims


def anchors(stored_blocks: DataFrame, dims: int) -> DataFrame:
    """The anchors in the blocks: ``id``, ``label``, ``v`` and the score ``seed`` that ``k`` positives reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                at, ids = np.frombuffer(r["anchors"], "<i4"), np.frombuffer(r["ids"], "<i8")
                v = np.frombuffer(r["v"], "<f8").reshape(len(ids), dims)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(np.full(len(at), r["label"])), pa.array([_packed(x) for x in v], pa.binary()),
                     pa.array(np.frombuffer(r["seeds"], "<f8"))], ["id", "label", "v", "seed"])

    some = stored_blocks.filter(F.length("anchors") > 0).select("label", "ids", "v", "anchors", "seeds")
    return some.mapInArrow(run, "id long, label long, v binary, seed double")


class _Pack:
    """The anchors of a pack with their windows, and which of them a zone map lets through."""

    def __init__(self, table: pa.Table, dims: int, same_label: bool):
        row = table.to_pylist()[0]
        self.same = same_label
        self.ids, self.labels, self.tags = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels", "tags"))
        self.low, self.high = np.frombuffer(row["low"], "<f8"), np.frombuffer(row["high"], "<f8")
        self.v = np.frombuffer(row["v"], "<f8").reshape(len(self.ids), dims)
        self.owner = np.frombuffer(row["owner"], "<i4")  # which anchor a window belongs to
        self.above, self.below = np.maximum(self.v, 0), np.minimum(self.v, 0)

    def windows(self, block: dict) -> np.ndarray:
        """Windows that scores of the block may meet."""
        low, high = np.frombuffer(block["low"], "<f8"), np.frombuffer(block["high"], "<f8")
        most = self.above @ high + self.below @ low
        least = self.above @ low + self.below @ high
        right = (self.labels == block["label"]) == self.same
        return np.flatnonzero((most[self.owner] >= self.low) & (least[self.owner] <= self.high) & right[self.owner])


def _packs(asked: DataFrame) -> DataFrame:
    """Anchors in packs: one row for up to ``PACK_ANCHORS`` rows of ``id``, ``label``, ``v`` and ``windows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK_ANCHORS):
                part = batch.slice(at, PACK_ANCHORS)
                windows = part["windows"]
                flat = windows.flatten()
                owner = np.repeat(np.arange(part.num_rows), np.diff(windows.offsets.to_numpy()))
                yield pa.RecordBatch.from_pylist([{
                    "ids": _packed(part["id"].to_numpy(), "<i8"), "labels": _packed(part["label"].to_numpy(), "<i8"),
                    "v": b"".join(part["v"].to_pylist()), "owner": _packed(owner, "<i4"),
                    "tags": _packed(flat.field("tag").to_numpy(zero_copy_only=False), "<i8"),
                    "low": _packed(flat.field("low").to_numpy(zero_copy_only=False)),
                    "high": _packed(flat.field("high").to_numpy(zero_copy_only=False))}], schema=schema)

    columns = ("ids", "labels", "v", "owner", "tags", "low", "high")
    schema = pa.schema([(c, pa.binary()) for c in columns])
    parts = math.ceil(asked.count() / PACK_ANCHORS) or 1
    return stored(asked.select("id", "label", "v", "windows").repartition(parts)
                  .mapInArrow(run, ", ".join(f"{c} binary" for c in columns))
                  .withColumn("pack", F.monotonically_increasing_id()), "packs")


def best_in_windows(asked: DataFrame, stored_blocks: DataFrame, dims: int, same_label: bool, k: int) -> DataFrame:
    """For each window of each anchor the ``k`` best rows: ``anchor_id``, ``tag``, ``rank``, ``id``, ``score``.

    ``asked`` is a stored table of anchors with ``windows``: an array of ``tag``, ``low`` and
    ``high``, both bounds included.  Rows have the anchor's label, or with ``same_label`` off
    another one; an anchor never finds itself.  Equal scores come by the smaller id.
    """
    total = stored_blocks.count()
    chunks = max(1, math.ceil(total / min(max(total // CHUNKS, CHUNK_BLOCKS[0]), CHUNK_BLOCKS[1])))
    chunk = F.pmod(F.xxhash64("block"), F.lit(chunks)).alias("chunk")
    packs = _packs(asked).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    zones = stored_blocks.select(chunk, "block", "label", "low", "high")

    def choose(pack: pa.Table, found: pa.Table) -> pa.Table:
        asking = _Pack(pack.slice(0, 1), dims, same_label)
        needed = [r["block"] for r in found.to_pylist() if len(asking.windows(r))]
        name = pack["pack"][0].as_py()
        return pa.table({"pack": pa.array([name] * len(needed), pa.int64()), "block": pa.array(needed, pa.int64())})

    def search(pack: pa.Table, found: pa.Table) -> pa.Table:
        asking = _Pack(pack, dims, same_label)
        top, who = np.full((len(asking.owner), k), -np.inf), np.zeros((len(asking.owner), k), np.int64)
        for r in found.to_pylist():
            ids = np.frombuffer(r["ids"], "<i8")
            rows = np.frombuffer(r["v"], "<f8").reshape(len(ids), dims).T
            open_ = asking.windows(r)
            for at in range(0, len(open_), 4096):
                some = open_[at:at + 4096]
                owner, first = np.unique(asking.owner[some], return_inverse=True)
                scores = (asking.v[owner] @ rows)[first]
                scores[(scores < asking.low[some, None]) | (scores > asking.high[some, None])
                       | (asking.ids[asking.owner[some], None] == ids)] = -np.inf
                some_top, some_who = _best(scores, ids, k)
                both, names = np.hstack([top[some], some_top]), np.hstack([who[some], some_who])
                order = np.lexsort((names, -both), axis=1)[:, :k]
                top[some], who[some] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        window, place = np.nonzero(top > -np.inf)
        return pa.table({"anchor_id": asking.ids[asking.owner[window]], "tag": asking.tags[window],
                         "id": who[window, place], "score": top[window, place].astype(np.int64)})

    # Which blocks a pack must read follows from zone maps alone; only those blocks travel.
    by_chunk = zones.groupBy("chunk").agg(F.collect_list(F.struct("block", "label", "low", "high")).alias("zones"))
    paired = (packs.select("pack", "chunk").join(by_chunk, "chunk").select("pack", "chunk", F.inline("zones"))
              .toDF("pack", "chunk", "block", "label", "low", "high"))
    needed = (packs.groupBy("pack", "chunk").cogroup(paired.groupBy("pack", "chunk"))
              .applyInArrow(choose, "pack long, block long"))
    read = (stored(needed, "needed").join(stored_blocks.select("block", "label", "ids", "v", "low", "high"), "block")
            .withColumn("chunk", chunk))
    asked_for = packs.join(read.select("pack", "chunk").distinct(), ["pack", "chunk"], "left_semi")
    asked_for = asked_for.toDF(*asked_for.columns)
    found = (asked_for.groupBy("pack", "chunk").cogroup(read.groupBy("pack", "chunk"))
             .applyInArrow(search, "anchor_id long, tag long, id long, score long"))
    order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchor`` tells which rows are anchors.  An anchor's positives are the rows of its label with
    the highest scores; negatives have another label and at least ``percent`` in a hundred of the
    positive's score, but not more than it.
    """
    made, dims = blocks(vectors(rows, id_col, label_col, vector_col, anchor), positives)
    asking = stored(anchors(made, dims), "anchors")
    window = lambda tag, low, high: F.struct(tag.cast("long").alias("tag"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    first = asking.withColumn("windows", F.array(window(F.lit(0), F.col("seed"), F.lit(float("inf")))))
    near = stored(best_in_windows(first, made, dims, True, positives)
                  .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    below = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(
        F.col("positive_id"), F.ceil(F.col("positive_score") * percent / 100), F.col("positive_score"))).alias("windows"))
    far = best_in_windows(stored(asking.join(below, "id"), "windows"), made, dims, False, negatives)
    return (far.withColumnRenamed("tag", "positive_id").join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
