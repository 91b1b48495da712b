"""Helpers shared by the corpus operators: text batches, stored tables, running totals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import scratch_path

# Text handled at once inside a task.  Working arrays take some 50 times as much
# memory, so a slice stays near 100 MB whatever the batch holds.
SLICE_BYTES = 2 << 20
ROWS_PER_CELL = 20_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The lineage ends there: a lost executor costs a re-read, not a recomputation, and
    several readers share one computation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def in_slices(batches: Iterable[pa.RecordBatch], column: str,
              limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def coded_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words of all texts: each word's text number and code, and the distinct words by code.

    Words are runs of anything but ASCII white space; ``lower`` folds A-Z.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    if "" in distinct:  # before a leading or after a closing blank
        full = codes != distinct.index("")
        doc, codes = doc[full], codes[full]
    return doc, codes, distinct


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, limit: int) -> DataFrame:
    """``docs`` joined with the ``limit`` labelled rows that have the smallest hash of their id.

    ``labels`` has ``id_col`` and what to learn.  The bound keeps models that are fitted on one
    machine, and the side that is broadcast, at the same size however many labels there are.
    """
    chosen = labels.orderBy(F.xxhash64(id_col), *labels.columns).limit(limit)
    return docs.join(F.broadcast(chosen), id_col)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges ``[start, start + length)``, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def running_total(df: DataFrame, keys: list[str], row: str, value: Column, out: str,
                  rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one with equal ``keys``.

    ``row`` names a unique column.  Rows follow a fixed pseudo-random order: each falls
    into a cell by its hash, cells hold about ``rows_per_cell`` rows of the table at
    most, and a small table carries each cell's start.  So a key that holds most rows
    is spread over many tasks.  ``df`` is read three times: pass a stored table.
    """
    cells = max(1, math.ceil(df.count() / rows_per_cell))
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(row), F.lit(cells))).withColumn("_value", value.cast("long"))
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy(*keys, "_cell").agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy(*keys, "_cell").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (celled.withColumn("_before", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, [*keys, "_cell"])
            .withColumn(out, F.col("_start") + F.col("_before"))
            .drop("_cell", "_value", "_before", "_start"))
