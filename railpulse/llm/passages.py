"""Removal of passages that an earlier document already has.

A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a document with a
smaller id; matches never cross documents and are judged on the texts as they came.

1. Every window of ``LENGTH`` bytes has an anchor, the least hash among its short byte strings,
   so equal windows have equal anchors wherever they stand.  Neighbouring windows mostly share
   one: a stretch.  A corpus-wide lookup tells each chunk which anchors occur in two documents.
2. Stretches with such anchors are dealt by anchor, each distinct one once per chunk with the
   least id it has there.  Where an anchor's stretches differ, the bucket builds a run-length
   index (``run_index``) over them, streams them through it and so finds, window by window, the
   first document; a stretch that always reads the same is one entry and needs no search.
3. Each chunk gets these answers back and cuts its texts.

A text that many documents share costs one stretch per chunk, whatever their number.

Edge cases: null and empty texts have nothing to remove; texts shorter than ``LENGTH`` stay;
rows with equal ids count as one document, and so do all rows without an id, which comes last; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.llm.chunks import (Chunk, answered, bucket_count, bucket_edges, by_bucket, look_up, pack, pack_sorted,
                                  packed_chunks, single_rows, unpack, unpack_sorted, with_answers)
from railpulse.llm.common import ragged
from railpulse.llm.run_index import RunIndex

LENGTH = 50
GRAM = 16
# Windows of a stretch at most, so that it has 110 bytes at most.
STRETCH = 61
HASH = 0x9E3779B97F4A7C15
SLICE = 1 << 20
# Text that one index holds; its working arrays take some 100 times as much
# and are fastest where they fit a processor's cache.
INDEX_BYTES = 1 << 18
NONE = np.iinfo(np.int64).max
PIECES = "bucket int, chunk long, n int, anchors binary, sizes binary, firsts binary, data binary"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes (a power of two) from each place on."""
    table = np.random.default_rng(16).integers(0, 1 << 63, 256, dtype=np.uint64)
    out, reach = table[data], 1
    while reach < GRAM:
        out = out[:-reach] * np.uint64(pow(HASH, reach, 1 << 64)) + out[reach:]
        reach *= 2
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def stretches(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, anchor and document of each run of windows with one anchor."""
    data = np.frombuffer(chunk.data, np.uint8)
    found = []
    for at in range(0, len(data) - LENGTH + 1, SLICE):  # bounded working arrays, whatever the text
        least = _gram_hashes(data[at:at + SLICE + LENGTH - 1])
        reach, width = 1, LENGTH - GRAM + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
        place = np.arange(at, at + len(least))
        low, high = np.searchsorted(chunk.ends, [at, at + len(least) - 1], side="right")
        edges = np.concatenate([[at], chunk.ends[low:high], [at + len(least)]])
        doc = np.repeat(np.arange(low, high + 1), np.diff(edges))
        inside = place + LENGTH <= chunk.ends[doc]
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]]) & inside
        start = np.flatnonzero(new)
        ends = np.append(start[1:], len(least))
        stop = np.append(np.flatnonzero(~inside), len(least))  # the closing bytes of a document
        size = np.minimum(ends, stop[np.searchsorted(stop, start)]) - start
        parts = -(-size // STRETCH)
        which = np.repeat(np.arange(len(start)), parts)
        skip = STRETCH * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
        anchor = least[start[which]] * np.uint64(HASH)  # spreads what is small by choice over all buckets
        found.append((at + start[which] + skip, np.minimum(size[which] - skip, STRETCH), anchor ^ anchor >> np.uint64(32),
                      doc[start[which]]))
    if not found:
        return *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _ask(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's anchors, each with 2 if two of its documents have it, else 1."""
    _, _, anchor, doc = stretches(chunk)
    order = np.lexsort((chunk.ids[doc], anchor))
    anchor, ids = anchor[order], chunk.ids[doc[order]]
    begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else order
    ends = np.append(begins[1:], len(anchor)) - 1 if len(begins) else begins
    return anchor[begins], 1 + (ids[begins] != ids[ends])


def _shared(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[int]]:
    order = np.argsort(keys)
    begins = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    total = np.add.reduceat(numbers[order].astype(np.int64), begins)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(total > 1, np.diff(np.append(begins, len(keys))))
    return out, []


def _pieces(buckets: int):
    """For each chunk its distinct shared stretches by bucket.

    Where they stand travels along in a bucket beyond the last one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            chunk = Chunk(row)
            start, size, anchor, doc = stretches(chunk)
            keys = np.unique(anchor)
            shared = keys[answered(row) > 0]
            keep = np.flatnonzero(np.isin(anchor, shared))
            keep = keep[np.argsort(anchor[keep], kind="stable")]
            start, size, anchor, doc = start[keep], size[keep], anchor[keep], doc[keep]
            seen: dict[bytes, int] = {}
            data = chunk.data
            text = np.fromiter((seen.setdefault(data[a:b], len(seen)) for a, b in zip(
                start.tolist(), (start + size + LENGTH - 1).tolist())), np.int64, len(start))
            first = np.full(len(seen), NONE)
            np.minimum.at(first, text, chunk.ids[doc])
            _, once = np.unique(text, return_index=True)
            edges = bucket_edges(anchor[once], buckets)
            texts, sizes = list(seen), size[once]
            rows = [(buckets + row["chunk"] % buckets, row["chunk"], len(text), None, pack(text.astype("<u4")),
                     pack(start.astype("<u4")), None)]
            for b, (x, y) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                if y > x:
                    rows.append((b, row["chunk"], y - x, pack_sorted(anchor[once[x:y]]), pack(sizes[x:y].astype("u1")),
                                 pack(first[x:y]), pa.compress(b"".join(texts[x:y]), codec="zstd", asbytes=True)))
            kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["bucket", "chunk", "n", "anchors", "sizes", "firsts", "data"])

    return run


def first_documents(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each window of each text the least id of a text that has it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    index = RunIndex(data, ends - sizes, ends)
    length, rows = index.match(data, ends - sizes, ends)
    classes = index.classes(LENGTH)
    first = np.minimum.reduceat(ids[index.number[index.rows]], np.flatnonzero(np.diff(classes, prepend=-1)))
    window = ragged(ends - sizes, sizes - LENGTH + 1)
    return np.where(length[window] >= LENGTH, first[classes[rows[window]]], NONE)


def _find(asked: pa.Table) -> pa.Table:
    """The first documents of all windows of a bucket's stretches, packed per chunk."""
    if asked["data"].null_count:  # the places of stretches
        return asked.select(["chunk", "bucket", "n", "sizes", "firsts"]).rename_columns(
            ["chunk", "bucket", "n", "sizes", "found"])
    seen, which, firsts, anchors = {}, [], [], []
    for row in asked.to_pylist():
        sizes = unpack(row["sizes"], row["n"], "u1").astype(np.int64) + LENGTH - 1
        ends = np.cumsum(sizes)
        data = pa.decompress(row["data"], int(ends[-1]), codec="zstd", asbytes=True)
        which.append(np.fromiter((seen.setdefault(data[a:b], len(seen)) for a, b in zip(
            (ends - sizes).tolist(), ends.tolist())), np.int64, row["n"]))
        firsts.append(unpack(row["firsts"], row["n"], "<i8"))
        anchors.append(unpack_sorted(row["anchors"], row["n"]))
    texts, ids, anchor = list(seen), np.full(len(seen), NONE), np.zeros(len(seen), np.uint64)
    np.minimum.at(ids, np.concatenate(which), np.concatenate(firsts))
    anchor[np.concatenate(which)] = np.concatenate(anchors)
    windows = np.fromiter(map(len, texts), np.int64, len(texts)) - LENGTH + 1
    begins = np.cumsum(windows) - windows
    # A stretch that reads the same wherever its anchor occurs shares no window with another.
    _, which_anchor, forms = np.unique(anchor, return_inverse=True, return_counts=True)
    found = np.repeat(ids, windows)
    order = np.flatnonzero(forms[which_anchor] > 1)
    # Equal windows have equal anchors, so any cut between anchors gives independent indexes.
    order = order[np.argsort(anchor[order], kind="stable")]
    block = np.cumsum(windows[order] + LENGTH) // INDEX_BYTES
    new = np.diff(which_anchor[order], prepend=-1) != 0
    block = np.maximum.accumulate(np.where(new, block, 0))
    for some in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []:
        found[ragged(begins[some], windows[some])] = first_documents([texts[i] for i in some.tolist()], ids[some])
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "n": asked["n"], "sizes": asked["sizes"],
                     "found": pa.array([pack(found[ragged(begins[w], windows[w])]) for w in which], pa.binary())})


def _removed(chunk: Chunk, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every removed run of bytes, cut where documents meet."""
    gone = np.zeros(len(chunk.data) + 1, np.int32)
    *answers, places = row["answers"]
    if answers:
        text, start = unpack(places["sizes"], places["n"], "<u4"), unpack(places["found"], places["n"], "<u4")
        parts = [unpack(a["sizes"], a["n"], "u1").astype(np.int64) for a in answers]
        first = np.concatenate([unpack(a["found"], int(p.sum()), "<i8") for a, p in zip(answers, parts)])
        sizes = np.concatenate(parts)
        begins = np.cumsum(sizes) - sizes
        for at in range(0, len(text), 50_000):
            some = text[at:at + 50_000]
            window = ragged(start[at:at + 50_000].astype(np.int64), sizes[some])
            own = chunk.ids[np.searchsorted(chunk.ends, window, side="right")]
            window = window[first[ragged(begins[some], sizes[some])] < own]
            gone[window] += 1
            gone[window + LENGTH] -= 1
    covered = np.concatenate([[False], np.cumsum(gone[:-1]) > 0, [False]])
    meet = np.zeros(len(covered), bool)
    meet[chunk.starts + 1] = True
    begin = np.flatnonzero(covered[1:] & (~covered[:-1] | meet[1:]))
    end = np.flatnonzero(covered[:-1] & (~covered[1:] | meet[1:]))
    return begin, end


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in single_rows(batches):
        chunk = Chunk(row)
        begin, end = _removed(chunk, row)
        edges = np.searchsorted(begin, np.append(chunk.starts, len(chunk.data) + 1))
        kept, spans = [], []
        for a, b, i, j in zip(chunk.starts.tolist(), chunk.ends.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
            i = j if a == b else i  # an empty text shares its place with the next one
            gaps = zip([a, *end[i:j].tolist()], [*begin[i:j].tolist(), b])
            kept.append(b"".join(chunk.data[x:y] for x, y in gaps))
            spans.append([{"first": x - a, "end": y - a} for x, y in zip(begin[i:j].tolist(), end[i:j].tolist())])
        yield pa.RecordBatch.from_arrays(
            [chunk.result_ids(), pa.array(chunk.ends - chunk.starts), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
            ["id", "n_bytes", "kept", "removed"])


@F.arrow_udf(T.StringType())
def whole_characters(kept: pa.Array) -> pa.Array:
    """Remaining bytes as text, without the halves of characters that a cut went through."""
    return pa.array([k and k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's remaining bytes, ``kept``, and its ``removed`` runs (first byte, end).

    Columns: ``id_col`` (long), ``n_bytes``, ``kept`` (binary: a cut may fall inside a
    character), ``removed``.
    """
    packed = packed_chunks(docs, id_col, text_col, F.lit(False))
    buckets = 4 * bucket_count(packed)
    shared = look_up(packed, _ask, _shared, buckets)
    pieces = with_answers(packed, shared).mapInArrow(_pieces(buckets), PIECES)
    found = by_bucket(pieces, buckets).applyInArrow(_find, "chunk long, bucket int, n int, sizes binary, found binary")
    answers = found.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "sizes", "found"))).alias("answers"))
    return (packed.join(answers, "chunk")
            .mapInArrow(_cut, "id long, n_bytes long, kept binary, removed array<struct<first:long,end:long>>")
            .withColumnRenamed("id", id_col))
