"""Skew-safe ordered scans.

Running values per key (the newest earlier version time of a disruption, the running
count of a stop) are prefix scans in arrival order.  A plain window partitioned by
the key sends every row of a key to one task, and one disruption id can hold a large
share of the log.  Instead the arrival order is cut into blocks of roughly equal row
counts: each row's scan runs inside its (key, block), and a small per-block summary
carries what came before the block.  Groups are then bounded by the block size,
whatever the key distribution.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 250_000
# Stored input per block when the size is taken from the input files.  These are compressed
# columnar bytes; rows in a task's memory take twenty times as much or more.
DEFAULT_BYTES_PER_BLOCK = 16 * 1024 * 1024
# Upper bound on blocks: beyond it blocks grow in size instead of number, which keeps
# the quantile sketch (accuracy 20 x blocks) and the split list small.  At 100 TB of
# input a block then holds about 5 GB, and a key with a third of all rows about
# 1.7 GB per task, which a sort spills comfortably.
MAX_BLOCKS = 20_000
BLOCK = "_blk"


# Above this many input files, sizes are read per folder (one call each) instead of
# per file; a folder may then count a few files the query does not read.
PER_FILE_LIMIT = 1000


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files a DataFrame reads, or None when it reads no files."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def size(p: str, folder: bool) -> int:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(p))
        fs = path.getFileSystem(conf)
        return int(fs.getContentSummary(path).getLength() if folder else fs.getFileStatus(path).getLen())

    if len(files) <= PER_FILE_LIMIT:
        return sum(size(f, False) for f in files)
    return sum(size(folder, True) for folder in {f.rsplit("/", 1)[0] for f in files})


def block_count(df: DataFrame, rows_per_block: int | None, bytes_per_block: int = DEFAULT_BYTES_PER_BLOCK) -> int:
    """Blocks needed: from input file sizes when known, otherwise from a row count."""
    if rows_per_block is None:
        size = input_bytes(df)
        if size is not None:
            return min(MAX_BLOCKS, max(1, math.ceil(size / bytes_per_block)))
        rows_per_block = DEFAULT_ROWS_PER_BLOCK
    return min(MAX_BLOCKS, max(1, math.ceil(df.count() / max(1, rows_per_block))))


def with_order_blocks(df: DataFrame, order_col: str = "seq", rows_per_block: int | None = None,
                      bounds_from: DataFrame | None = None,
                      bytes_per_block: int = DEFAULT_BYTES_PER_BLOCK) -> tuple[DataFrame, int]:
    """Add ``_blk``, a block number that never decreases along ``order_col``.

    Block bounds are approximate quantiles of ``order_col`` (one small aggregate),
    so blocks hold about the same number of rows even when the column is unevenly
    spread.  The block count comes from the input size (``rows_per_block=None``)
    or from a row count.  Returns the frame and the number of blocks; with one
    block the column is the constant 0 and callers may use a plain window instead.

    ``bounds_from`` is a cheaper frame with the same ``order_col`` (say the stored log
    under a frame derived from it); bounds then come from it, which only changes
    how evenly rows spread over blocks, never the result.
    """
    blocks = block_count(df, rows_per_block, bytes_per_block)
    if blocks == 1:
        return df.withColumn(BLOCK, F.lit(0)), 1
    probs = [i / blocks for i in range(1, blocks)]
    accuracy = max(10_000, 20 * blocks)
    source = bounds_from if bounds_from is not None else df
    bounds = source.agg(F.percentile_approx(order_col, probs, accuracy).alias("b")).first()["b"]
    splits = sorted({float(b) for b in (bounds or []) if b is not None})
    splits = [-math.inf, *splits, math.inf]
    if len(splits) < 3:
        return df.withColumn(BLOCK, F.lit(0)), 1
    bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_blk_d")
    order_d = F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf))
    out = (bucketizer.transform(df.withColumn("_order_d", order_d))
           .withColumn(BLOCK, F.col("_blk_d").cast("int"))
           .drop("_order_d", "_blk_d"))
    return out, len(splits) - 1


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[str], value, how: str, out: str,
                     inclusive: bool, rows_per_block: int | None = None,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``value`` per key along ``order``.

    ``inclusive`` includes the current row; otherwise only earlier rows count (null
    for the first row under ``max``, 0 under ``sum``).  Null keys form their own
    group.  The first ``order`` column defines the blocks, so rows that tie on it
    share a block.  With no keys the scan runs over the whole frame, still in
    bounded blocks.  ``bounds_from`` as in ``with_order_blocks``.
    """
    from pyspark.sql import Window

    agg = {"max": F.max, "sum": F.sum}[how]
    end = Window.currentRow if inclusive else -1
    value = F.col(value) if isinstance(value, str) else value
    blocked, blocks = with_order_blocks(df.withColumn("_scan_value", value), order[0], rows_per_block,
                                        bounds_from)
    if blocks == 1:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        running = agg("_scan_value").over(w)
        if how == "sum":
            running = F.coalesce(running, F.lit(0))
        return blocked.withColumn(out, running).drop("_scan_value", BLOCK)
    per_block = blocked.groupBy(*keys, BLOCK).agg(agg("_scan_value").alias("_blk_value"))
    by_block = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry_keys = [f"_carry_key{i}" for i in range(len(keys))]
    carry = per_block.select(*[F.col(k).alias(c) for k, c in zip(keys, carry_keys)],
                             F.col(BLOCK).alias("_carry_blk"),
                             agg("_blk_value").over(by_block).alias("_carry"))
    cond = [blocked[BLOCK] == carry["_carry_blk"]]
    cond += [blocked[k].eqNullSafe(carry[c]) for k, c in zip(keys, carry_keys)]
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = agg("_scan_value").over(inside)
    if how == "max":
        running = F.greatest(F.col("_carry"), local)
    else:
        running = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(local, F.lit(0))
    return (blocked.join(carry, cond)
            .withColumn(out, running)
            .drop("_scan_value", BLOCK, "_carry", "_carry_blk", *carry_keys))


def previous_row(df: DataFrame, key: str, order: str, record, out: str, rows_per_block: int | None = None,
                 bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the struct ``record`` of the row before this one with the same ``key``, null for the first.

    Rows are cut into blocks along ``order`` as in ``prefix_aggregate``; a block's first row of a
    key gets the last record of the key's block before.
    """
    from pyspark.sql import Window

    blocked, blocks = with_order_blocks(df.withColumn("_record", record), order, rows_per_block, bounds_from)
    inside = F.lag("_record").over(Window.partitionBy(key, BLOCK).orderBy(order))
    if blocks == 1:
        return blocked.withColumn(out, inside).drop("_record", BLOCK)
    last = blocked.groupBy(key, BLOCK).agg(F.max_by("_record", order).alias("_last"))
    carry = last.select(F.col(key).alias("_carry_key"), F.col(BLOCK).alias("_carry_blk"),
                        F.lag("_last").over(Window.partitionBy(key).orderBy(BLOCK)).alias("_carry"))
    return (blocked.join(carry, (blocked[BLOCK] == carry["_carry_blk"]) & blocked[key].eqNullSafe(carry["_carry_key"]))
            .withColumn(out, F.coalesce(inside, F.col("_carry")))
            .drop("_record", BLOCK, "_carry", "_carry_blk", "_carry_key"))
