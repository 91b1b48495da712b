"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

A document is a set of hashed shingles.  Sets that are alike share most of their tokens, so
two linked sets also share some among the first few of each in one common order: frequent
tokens last, the rest by hash.  How frequent a token is comes from a table of counters over
all documents, of fixed size; it changes the cost, never the result.

The token-group matrix: sets with the same first token and a similar size form a group, and
the matrix tells which groups hold a token among the first of their members.  For each set
the tokens it shares with a group bound the overlap with any member, and only groups that
reach the bound are opened: the texts of their members and of the sets that ask are read
again and compared in full.  Members of one group are compared with each other as well.

Hot cases: copies count once; a token that very many near copies share is looked up in
several parts; a large group is opened in blocks.  What leaves a task are links that connect
its sets, not all pairs.

Edge cases: a null or blank text has an empty set and is linked with nothing; fewer words than
a shingle form one shingle; equal sets are always linked; a document without an id has the
component of an equal set, or none; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import coded_words, in_slices, ragged, stored
from railpulse.llm.simhash import _merge
from railpulse.operators.graph import connected_components
from railpulse.session import checkpoint_root

SHINGLE = 4
PERCENT = 85
# Counters for token frequencies, in parts that are summed separately.
COUNTER_BITS, PART_BITS = 25, 16
# A token is frequent where its counter is so much above the average, and above what chance gives.
FREQUENT = 6
# Two linked sets share one token more among the first ones for each so many tokens.
STEP = 20
LOOKUP_PARTS = 8
GROUP_SETS = 1024
PAIRS_AT_ONCE = 1 << 20
# Bits of the table that tells which texts are read again.
ID_BITS = 25


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes."""
    doc, codes, distinct = coded_words(texts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[codes]
    words = np.bincount(doc, minlength=len(texts))
    count = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    at, end = ragged(np.cumsum(words) - words, count), np.repeat(np.cumsum(words), count)
    mixed = np.zeros(len(at), np.uint64)
    for j in range(size):
        inside = at + j < end
        mixed[inside] = (mixed[inside] + hashes[at[inside] + j]) * np.uint64(0x9E3779B97F4A7C15)
        mixed[inside] ^= mixed[inside] >> np.uint64(29)
    cuts = np.cumsum(count)
    return [np.unique(mixed[a:b]) for a, b in zip((cuts - count).tolist(), cuts.tolist())]


def frequent_tokens(texts: DataFrame, size: int) -> np.ndarray:
    """One bit per counter: set where the documents hold its tokens often."""
    parts, width = 1 << (COUNTER_BITS - PART_BITS), 1 << PART_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(parts * width, np.uint8)
        for batch in in_slices(batches, "_text"):
            tokens = np.concatenate(shingle_sets(batch["_text"], size))
            slot, n = np.unique(tokens & np.uint64(len(seen) - 1), return_counts=True)
            seen[slot] = np.minimum(seen[slot] + n, 255)
        for part, counts in enumerate(seen.reshape(parts, width)):
            some = np.flatnonzero(counts)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([some.astype("<u2").tobytes()]), pa.array([counts[some].tobytes()])],
                    ["part", "slots", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(width, np.int64)
        for batch in batches:
            for r in batch.to_pylist():
                if r["part"] != part and part is not None:
                    yield bits(part, total)
                    total[:] = 0
                part = r["part"]
                total[np.frombuffer(r["slots"], "<u2")] += np.frombuffer(r["counts"], np.uint8)
        if part is not None:
            yield bits(part, total)

    def bits(part: int, total: np.ndarray) -> pa.RecordBatch:
        usual = total.mean()
        marked = np.packbits(total > usual + 6 * usual ** 0.5 + FREQUENT, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([marked])], ["part", "bits"])

    out = np.zeros((parts, width // 8), np.uint8)
    for part, marked in (texts.mapInArrow(count, "part long, slots binary, counts binary").repartition("part")
                         .sortWithinPartitions("part").mapInArrow(add, "part long, bits binary").collect()):
        out[part] = np.frombuffer(marked, np.uint8)
    return out.ravel()


def sketches(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its set's ``size`` and ``sig``, its ``home`` group and its first ``tokens``.

    ``n_rare`` of the first tokens are not frequent.  A home's last byte is its class of sizes:
    linked sets are in the same class or in neighbouring ones.
    """
    id_type = texts.schema["_id"].dataType.simpleString()
    marks = frequent_tokens(texts, size)
    growth = np.log(100 / percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            rows = []
            for tokens in shingle_sets(part["_text"], size):
                n = len(tokens)
                if not n:
                    rows.append((0, 0, 0, b"", 0))
                    continue
                slot = (tokens & np.uint64(8 * len(marks) - 1)).astype(np.int64)
                hot = (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                first = min(n, n - (percent * n + 99) // 100 + 1 + n // STEP)
                rare = tokens[~hot]
                chosen = np.concatenate([rare, tokens[hot]])[:first]
                lead = int(chosen[0] if len(rare) >= first else tokens[hot][0])
                home = lead >> 8 << 8 | int(np.log(n) / growth + 1e-9)
                rows.append((n, xxhash.xxh64_intdigest(tokens.tobytes()), home, chosen.tobytes(), min(len(rare), first)))
            n, sig, home, tokens, n_rare = zip(*rows)
            signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([part["_id"], pa.array(n, pa.int64()), signed(sig), signed(home),
                                              pa.array(tokens, pa.binary()), pa.array(n_rare, pa.int64())],
                                             ["_id", "size", "sig", "home", "tokens", "n_rare"])

    return stored(texts.mapInArrow(run, f"_id {id_type}, size long, sig long, home long, tokens binary, n_rare long"), "sets")


def _matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``token``, ``part``, ``kind``, ``home``, ``sig``; a set that a task has seen adds none.

    Rare tokens have part 0 and kind 2.  Of frequent ones, every part holds all groups (kind 0)
    and a share of the sets (kind 1).
    """
    seen: set[int] = set()
    for whole in batches:
        for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
            rows = []
            for r in batch.to_pylist():
                if r["sig"] not in seen:
                    seen.add(r["sig"])
                    rows.append((np.frombuffer(r["tokens"], np.int64), r["n_rare"], r["home"], r["sig"]))
            if not rows:
                continue
            each = lambda i, n: np.repeat(np.array([r[i] for r in rows], np.int64), n)
            rare = [r[1] for r in rows]
            hot = [len(r[0]) - r[1] for r in rows]
            tokens = np.concatenate([r[0][:r[1]] for r in rows])
            yield _rows(tokens, 0, 2, each(2, rare), each(3, rare))
            tokens = np.concatenate([r[0][r[1]:] for r in rows])
            if len(tokens):
                home, sig = each(2, hot), each(3, hot)
                yield _rows(tokens, 1 + sig % LOOKUP_PARTS, 1, home, sig)
                cells = np.unique(np.stack([tokens, home]), axis=1)
                for part in range(1, 1 + LOOKUP_PARTS):
                    yield _rows(cells[0], part, 0, cells[1], np.zeros(cells.shape[1], np.int64))


def _rows(token, part, kind, home, sig) -> pa.RecordBatch:
    full = lambda x: pa.array(np.broadcast_to(np.asarray(x, np.int32), len(token)))
    return pa.RecordBatch.from_arrays([pa.array(token), full(part), full(kind), pa.array(home), pa.array(sig)],
                                      ["token", "part", "kind", "home", "sig"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``sig`` and ``home`` for each token that a set shares with another group of about its size.

    Of two groups the one with the smaller number is opened.  Rows come sorted by token, part,
    kind and home, so a token's groups are known before the sets that ask for them.
    """
    held = None
    for batch in batches:
        rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("token", "part", "kind", "home", "sig")])
        rows = rows if held is None else np.hstack([held, rows])
        new = np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
        last = int(np.flatnonzero(new)[-1])
        if rows[1, last]:  # a frequent token: its groups stay, its sets are done
            yield from _meetings(rows, new)
            held = rows[:, last:][:, rows[2, last:] == 0]
        else:
            yield from _meetings(rows[:, :last], new[:last])
            held = rows[:, last:]
    if held is not None and held.shape[1]:
        yield from _meetings(held, np.arange(held.shape[1]) == 0)


def _meetings(rows: np.ndarray, new: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    run, (kind, home, sig) = np.cumsum(new) - 1, rows[2:]
    offered = np.flatnonzero(kind != 1)
    first = np.append(True, (run[offered][1:] != run[offered][:-1]) | (home[offered][1:] != home[offered][:-1]))
    offered = offered[first[:len(offered)]]
    n = np.bincount(run[offered], minlength=run[-1] + 1)
    start = np.cumsum(n) - n
    asking = np.flatnonzero((kind > 0) & (n[run] > 0) & ((n[run] > 1) | (kind == 1)))
    done = np.cumsum(n[run[asking]])
    at = 0
    while at < len(asking):
        stop = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        some = asking[at:stop]
        group = home[offered[ragged(start[run[some]], n[run[some]])]]
        own, who = np.repeat(home[some], n[run[some]]), np.repeat(sig[some], n[run[some]])
        open_ = (group < own) & (np.abs((group & 255) - (own & 255)) <= 1)
        if open_.any():
            yield pa.RecordBatch.from_arrays([pa.array(who[open_]), pa.array(group[open_])], ["sig", "home"])
        at = stop


def linked(sets: list[np.ndarray], members: int, percent: int) -> np.ndarray:
    """For each set the least one connected to it by links that involve one of the first ``members`` sets."""
    sizes = np.array([len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[code]
    order = np.argsort(number, kind="stable")[np.count_nonzero(number < 0):]
    row, number = np.repeat(np.arange(len(sets)), sizes)[order], number[order]
    overlap = np.zeros((len(sets), members), np.float32)
    width = 4096
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else 0) + width + 1, width))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        held = np.zeros((len(sets), min(width, int(number[-1]) + 1 - i * width) if len(number) else 0), np.float32)
        held[row[a:b], number[a:b] - i * width] = 1
        overlap += held @ held[:members].T
    common = overlap.astype(np.int64)
    u, v = np.nonzero(100 * common >= percent * (sizes[:, None] + sizes[:members] - common))
    root = np.arange(len(sets))
    _merge(root, u, v)
    return root


def _open_groups(size: int, percent: int):
    """Compares members (``asks`` false) and asking sets of each block of a group; rows come sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets, ids, members = None, [], [], 0
        for batch in in_slices(batches, "_text"):
            rows = zip(batch["home"].to_pylist(), batch["block"].to_pylist(), batch["asks"].to_pylist(),
                       batch["sig"].to_pylist(), batch["first"].to_pylist(), shingle_sets(batch["_text"], size))
            for home, block, asks, sig, first, tokens in rows:
                if np.uint64(xxhash.xxh64_intdigest(tokens.tobytes())).view(np.int64) != sig:
                    continue  # another text with the same id
                if (home, block) != key:
                    yield from links(sets, ids, members)
                    key, sets, ids, members = (home, block), [], [], 0
                elif len(sets) >= members + GROUP_SETS and asks:
                    yield from links(sets, ids, members)
                    del sets[members:], ids[members:]
                sets.append(tokens)
                ids.append(first)
                members += not asks
        yield from links(sets, ids, members)

    def links(sets: list[np.ndarray], ids: list[int], members: int) -> Iterator[pa.RecordBatch]:
        if len(sets) > 1 and members:
            root, ids = linked(sets, members, percent), np.array(ids)
            some = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]])], ["u", "v"])

    return run


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``_id`` may be among ``first`` of ``ids``.

    A bitmap of fixed size decides, so that the join that follows moves few other texts.
    """
    slot = lambda c: F.pmod(F.col(c), F.lit(1 << ID_BITS)) + 1
    bits = (ids.groupBy(F.bitmap_bucket_number(slot("first")).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("first"))).alias("_bits")))
    at = F.bitmap_bit_position(slot("_id"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("_bucket", F.bitmap_bucket_number(slot("_id"))).join(F.broadcast(bits), "_bucket")
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*texts.columns))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when their sets have at least ``percent`` in a hundred of their union in
    common; ``component_id`` is the least id that links reach.  ``id_col`` holds integers.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    found = sketches(texts, shingle, percent)
    sets = stored(found.filter("size > 0").groupBy("sig", "size", "home").agg(F.min("_id").alias("first"))
                  .filter(F.col("first").isNotNull()), "distinct")

    matrix = (found.filter("size > 0").select("home", "sig", "tokens", "n_rare")
              .mapInArrow(_matrix_rows, "token long, part int, kind int, home long, sig long"))
    shared = (matrix.repartition("token", "part").sortWithinPartitions("token", "part", "kind", "home")
              .mapInArrow(_shared, "sig long, home long").groupBy("sig", "home").count())
    asking = stored(shared.join(sets.select("sig", "size", "first"), "sig")
                    .filter(f"count >= 1 + ((({percent} * size + 99) DIV 100) DIV {STEP})").select("home", "sig", "first"), "asking")

    groups = sets.groupBy("home").agg(F.count("*").alias("n"))
    opened = (groups.join(asking.select("home", F.lit(True).alias("asked")).distinct(), "home", "left")
              .filter("asked OR n > 1").select("home", F.expr(f"(n - 1) DIV {GROUP_SETS}").alias("last")))
    block = F.pmod(F.xxhash64("first"), F.col("last") + 1)
    members = sets.join(opened, "home").select("home", "sig", "first", "last", block.alias("block"))
    later = (members.filter("block < last").withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.col("last")))))
    others = asking.join(opened, "home").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
    columns = ("home", "block", "asks", "sig", "first")
    read = stored(members.withColumn("asks", F.lit(False)).select(*columns)
                  .unionByName(later.unionByName(others.select(later.columns)).withColumn("asks", F.lit(True)).select(*columns)), "read")
    links = (read.join(_only(texts, read), F.col("first") == F.col("_id")).drop("_id")
             .repartition("home", "block").sortWithinPartitions("home", "block", "asks")
             .mapInArrow(_open_groups(shingle, percent), "u long, v long").distinct().checkpoint())

    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node")))
    parts = connected_components(nodes, links).select(F.col("node").alias("first"), "component")
    classes = sets.join(parts, "first", "left").select("sig", F.coalesce("component", "first").alias("component_id"))
    alone = found.filter("size = 0").select("_id", "size", F.col("_id").alias("component_id"))
    return (found.filter("size > 0").join(classes, "sig", "left").select("_id", "size", "component_id").unionByName(alone)
            .toDF(id_col, "n_shingles", "component_id"))
