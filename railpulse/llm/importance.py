"""Importance resampling towards a target distribution, on hashed runs of words.

A document's features are its runs of one to ``max_words`` words; each falls into a bucket by
its CRC-32.  A bucket gains as much as the target texts hold more of it than the documents do,
a document weighs the sum of its features' gains, and Gumbel noise turns the highest scores
into a draw without replacement, with probabilities that follow the weights.

Each text is scanned once.  Its words are joined by one space, and the CRC of everything read
so far is kept at the start and end of every word.  A CRC is linear over GF(2): the prefix
before a run, carried on over as many zero bytes as the run has, cancels out of the prefix up
to the run's end and leaves the CRC of the run itself.  So runs of any length cost no second
look at the text.  What travels is one number per feature; only the counts per bucket reach
the driver.

Edge cases: a null text or one without words has no features and weight 0; repeated rows count
each on its own; a missing id draws its noise as if it were empty text and comes last among
equal scores; without documents or target texts the result is what the formula gives for
counts of zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import byte_texts, in_slices, ragged, stored

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
# A-Z become a-z, other ASCII characters but a-z and 0-9 separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
             for c in range(256))


def zero_byte_tables(powers: int = 31) -> np.ndarray:
    """Tables that carry a CRC on over 2**k zero bytes, for each byte of the CRC."""
    step = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
    parts = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [step[parts & 255] ^ (parts >> 8)]
    for _ in range(powers - 1):
        tables.append(_carried(tables[-1], tables[-1]))
    return np.stack(tables)


def _carried(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


def over_zeros(tables: np.ndarray, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC carried on over its number of zero bytes."""
    out = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        out[at] = _carried(tables[k], out[at])
    return out


def run_crcs(texts: list[bytes], max_words: int, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``max_words`` words, with features and words per text."""
    before, after, sizes, counts = [], [], [], []
    for text in texts:
        words = text.translate(FOLD).split()
        crc = 0
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
        sizes.extend(map(len, words))
        counts.append(len(words))
    n = np.array(counts, np.int64)
    before, after = np.array(before, np.uint32), np.array(after, np.uint32)
    end = np.cumsum(np.array(sizes, np.int64) + 1) - 1
    start = end - np.array(sizes, np.int64)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(end))  # words from each one to its text's end
    runs = np.minimum(left, max_words)
    first = np.repeat(np.arange(len(end)), runs)
    last = ragged(np.arange(len(end)), runs)
    crcs = after[last] ^ over_zeros(tables, before[first], end[last] - start[first])
    return crcs, np.add.reduceat(np.append(runs, 0), np.cumsum(n) - n) * (n > 0) if len(n) else n, n


def features(docs: DataFrame, id_col: str, text_col: str, max_words: int, buckets: int) -> DataFrame:
    """``_id``, ``n_words``, ``n_features`` and ``buckets`` (32-bit numbers) for every row."""
    id_type = docs.schema[id_col].dataType.simpleString()
    tables = zero_byte_tables()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "_text"):
            crcs, n_features, n_words = run_crcs(byte_texts(part["_text"]), max_words, tables)
            data, ends = (crcs % np.uint32(buckets)).astype("<u4").tobytes(), 4 * np.cumsum(n_features)
            cuts = zip((ends - 4 * n_features).tolist(), ends.tolist())
            yield pa.RecordBatch.from_arrays(
                [part["_id"], pa.array(n_words), pa.array(n_features), pa.array([data[a:b] for a, b in cuts], pa.binary())],
                ["_id", "n_words", "n_features", "buckets"])

    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(run, f"_id {id_type}, n_words long, n_features long, buckets binary"))


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task sums its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch["buckets"]:
                total += np.bincount(np.frombuffer(data.as_buffer(), "<u4"), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in found.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the smoothed log ratio of target to source share per bucket, rounded down."""
    n, source_all, target_all = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (source_all + n) / ((s + 1.0) * (target_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``found`` with ``weight``, the sum of its features' gains, in place of the buckets."""
    kept = found.drop("buckets")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gain[np.frombuffer(data.as_buffer(), "<u4")].sum()) for data in batch["buckets"]]
            rest = batch.drop_columns(["buckets"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(weight, pa.int64())], [*rest.schema.names, "weight"])

    return found.mapInArrow(run, f"{fields}, weight long")


def ranked(df: DataFrame, *order) -> DataFrame:
    """``df`` as a stored table with ``place``: each row's position, from 1, in the given order.

    Rows are sorted in ranges; a table with one row per range holds how many come before it.
    """
    at = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (at.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (at.withColumn("_part", part).join(before, "_part")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_part", "_at", "_before"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", max_words: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             percent: int = DRAWN_PERCENT, seed: str = "2024") -> DataFrame:
    """One row per document: ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn and
    have a ``rank``, 1 for the highest score, equal scores by the smaller id.  The noise of a
    document depends only on ``seed`` and its id, so reruns draw the same documents.
    """
    found = stored(features(docs, id_col, text_col, max_words, buckets), "features")
    aim = features(target.select(F.lit(0).alias("_no"), F.col(target_text_col).alias("_aim")), "_no", "_aim", max_words, buckets)
    gain = gains(bucket_counts(found, buckets), bucket_counts(aim, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("long")
    scored = (weighted(found, gain).withColumn("score", F.col("weight") + noise)
              .withColumn("_may", F.col("n_words") >= min_words))
    eligible = found.filter(F.col("n_words") >= min_words).count()
    rows = ranked(scored, F.desc("_may"), F.desc("score"), F.asc_nulls_last("_id"), F.asc("n_features"))
    drawn = F.col("_may") & (F.col("place") <= percent * eligible // 100)
    return rows.select(F.col("_id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))
