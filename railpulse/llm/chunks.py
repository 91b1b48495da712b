"""Corpus-wide lookups for operators that need global counts beside whole texts.

Documents are packed into chunks of a few megabytes.  A chunk asks about its distinct keys
(hashes of words, word pairs or byte strings) once, whatever their number in it; the keys are
dealt by value to buckets, where each key's answers come together; and every chunk gets the
answers for its own keys back, in its own order.  So nothing that grows with the corpus is
broadcast, a very frequent key costs one entry per chunk, and memory is bounded by the chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, stored
from railpulse.session import scratch_path

CHUNK_BYTES = 8 << 20
# Chunks' worth of keys that one bucket takes in.
CHUNKS_PER_BUCKET = 2
MOST_TASKS = 20_000
CHUNK = "chunk long, ids binary, flags binary, ends binary, text binary, n_bytes long"


# What a missing id becomes in a chunk: it comes after all others.
NO_ID = np.iinfo(np.int64).max - 1


class Chunk:
    """The documents of one chunk: ``ids``, ``flags`` and texts, one after the other in ``data``."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.flags = np.frombuffer(row["flags"], np.uint8).astype(bool)
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.data = pa.decompress(row["text"], row["n_bytes"], codec="zstd", asbytes=True) if row["n_bytes"] else b""

    def result_ids(self) -> pa.Array:
        return pa.array(self.ids, mask=self.ids == NO_ID)

    def texts(self) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(self.starts.tolist(), self.ends.tolist())]


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that a task holds one unpacked chunk at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def packed_chunks(docs: DataFrame, id_col: str, text_col: str, flag: Column,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Pack ``docs`` into a stored table of chunks; ``id_col`` holds integers, null texts become empty.

    Missing ids become ``NO_ID``; ``Chunk.result_ids`` has them as nulls again.
    The table is bucketed by chunk, so joining answers to it moves the answers, not the texts.
    """
    def row(number: int, ids: list, flags: list, texts: list[bytes]) -> pa.RecordBatch:
        data = b"".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), "<i8", len(texts)), dtype="<i8")
        fields = [(TaskContext.get().partitionId() << 33) + number, np.array(ids, "<i8").tobytes(),
                  np.array(flags, np.uint8).tobytes(), ends.tobytes(),
                  pa.compress(data, codec="zstd", asbytes=True) if data else b"", len(data)]
        kinds = [pa.int64(), *[pa.binary()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([f], k) for f, k in zip(fields, kinds)],
                                          ["chunk", "ids", "flags", "ends", "text", "n_bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, flags, texts = 0, 0, [], [], []
        for batch in batches:
            columns = batch["_id"].to_pylist(), batch["_flag"].to_pylist(), byte_texts(batch["_text"])
            for i, flagged, text in zip(*columns):
                ids.append(i)
                flags.append(bool(flagged))
                texts.append(text)
                held += len(text)
                if held >= chunk_bytes:
                    yield row(number, ids, flags, texts)
                    number, held, ids, flags, texts = number + 1, 0, [], [], []
        if ids:
            yield row(number, ids, flags, texts)

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.col(text_col).alias("_text"), flag.alias("_flag"))
    spark, name = docs.sparkSession, f"chunks_{uuid.uuid4().hex}"
    (texts.mapInArrow(run, CHUNK).write.option("path", scratch_path(spark, "llm", "chunks")).format("parquet")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").saveAsTable(name))
    return spark.table(name)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys, compressed: steps are short, so their upper bytes are mostly zero."""
    steps = np.diff(keys, prepend=np.zeros(1, np.uint64)).astype("<u8")
    return pack(steps)


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(data, n, "<u8"), dtype=np.uint64)


def pack(values: np.ndarray) -> bytes:
    """An array, compressed byte position by byte position."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, n: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data, n * width, codec="zstd", asbytes=True), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of ascending ``keys`` begins and ends: ``buckets + 1`` places."""
    width = (1 << 64) // buckets + 1
    return np.concatenate([np.searchsorted(keys, np.array([i * width for i in range(buckets)], np.uint64)), [len(keys)]])


def bucket_count(packed: DataFrame) -> int:
    return max(1, -(-packed.count() // CHUNKS_PER_BUCKET))


def by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Rows grouped by bucket, about one bucket per task: buckets cost time, not bytes."""
    return rows.repartition(min(buckets, MOST_TASKS), "bucket").groupBy("bucket")


def look_up(packed: DataFrame, ask: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
            answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]], buckets: int) -> DataFrame:
    """One row per (chunk, bucket) with the ``answers`` for the chunk's keys of that bucket.

    ``ask`` gives a chunk's ascending distinct keys (unsigned 64-bit) and a 32-bit number for
    each; ``answer`` gets a bucket's keys and numbers from all chunks and gives a 32-bit number
    for each entry and a summary.  ``found`` holds the packed answers, ``n`` their number; one
    row of each bucket carries its ``summary``.
    """
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            keys, numbers = ask(Chunk(row))
            edges = bucket_edges(keys, buckets)
            cuts = [(b, x, y) for b, (x, y) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if y > x]
            yield pa.RecordBatch.from_arrays([
                pa.array([b for b, _, _ in cuts], pa.int32()), pa.array([row["chunk"]] * len(cuts), pa.int64()),
                pa.array([y - x for _, x, y in cuts], pa.int32()),
                pa.array([pack_sorted(keys[x:y]) for _, x, y in cuts], pa.binary()),
                pa.array([pack(numbers[x:y].astype("<u4")) for _, x, y in cuts], pa.binary())],
                ["bucket", "chunk", "n", "keys", "numbers"])

    def answers(asked: pa.Table) -> pa.Table:
        sizes = asked["n"].to_pylist()
        keys = np.concatenate([unpack_sorted(k, n) for k, n in zip(asked["keys"].to_pylist(), sizes)])
        numbers = np.concatenate([unpack(c, n, "<u4") for c, n in zip(asked["numbers"].to_pylist(), sizes)])
        found, summary = answer(keys, numbers)
        found = found.astype("<u4")
        ends = np.cumsum(sizes).tolist()
        parts = [pack(found[a:b]) for a, b in zip([0, *ends], ends)]
        return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"], "n": asked["n"],
                         "found": pa.array(parts, pa.binary()),
                         "summary": pa.array([summary, *[None] * (len(parts) - 1)], pa.list_(pa.int64()))})

    asked = packed.mapInArrow(requests, "bucket int, chunk long, n int, keys binary, numbers binary")
    return stored(by_bucket(asked, buckets).applyInArrow(answers, "bucket int, chunk long, n int, found binary, summary array<long>"), "answers")


def with_answers(packed: DataFrame, found: DataFrame) -> DataFrame:
    """Chunks with their answers from all buckets, in bucket order, as ``answers``."""
    per_chunk = found.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "found"))).alias("answers"))
    return packed.join(per_chunk, "chunk", "left")


def answered(row: dict) -> np.ndarray:
    """A chunk's answers in the order of its keys."""
    parts = [unpack(a["found"], a["n"], "<u4") for a in row["answers"] or []]
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
