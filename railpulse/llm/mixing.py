"""Mixing sources to target weights by blocks of words.

Each source's words, document after document, are packed into blocks of fixed length.
The number of blocks a source contributes follows from its target; a multinomial draw
spreads them over the output shards.  A source's n-th slot takes the block that a
pseudorandom permutation of its block numbers puts there, starting over when all blocks
are used, so a source is repeated evenly and no document more often than needed.  Slots
and blocks meet in a join on (source, block); only sizes travel until then.

Targets: sources share the size of all documents by weight, but none gets more than
``max_repeats`` times what it has; the excess goes to the others by weight.

The order of a source's documents follows a hash of their rows, so a rerun on other machines or
with other file splits gives the same mix.

Edge cases: a null source is a source of its own; null and blank texts have size 0 and
contribute nothing; repeated rows count each on its own; an empty table gives no pieces.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.common import running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARDS = 64
# Slots that one row lists before they are dealt out.
SLOTS_PER_ROW = 1 << 16
MAX_REPEATS = 3


def sized(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``_doc``, with its ``_source``, number of words ``_size`` and place ``_order``.

    ``_row`` is a unique number that differs between runs; store the table before using it twice.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.struct(*docs.columns).alias("_doc"), size.alias("_size"), F.col(source_col).alias("_source"),
                       F.struct(F.xxhash64(*docs.columns), F.hash(*docs.columns)).alias("_order"),
                       F.monotonically_increasing_id().alias("_row"))


def targets(sizes: dict, weights: dict, max_repeats: float = MAX_REPEATS) -> dict:
    """Share the total size by weight, none above ``max_repeats`` times its own size."""
    out, free, left = {}, {s for s in sizes if sizes[s] > 0}, float(sum(sizes.values()))
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight > max_repeats * sizes[s]}
        for s in full or free:
            out[s] = float(max_repeats * sizes[s]) if full else left * weights[s] / weight
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return {s: out.get(s, 0.0) for s in sizes}


def _permutation(n: int, rng: random.Random) -> tuple[int, int]:
    """``a``, ``b`` so that k -> (a * k + b) mod n visits each of n blocks once, within 63 bits."""
    top = max(1, min(n - 1, (1 << 61) // max(1, n)))
    a = rng.randint(max(1, top // 3), top)
    while math.gcd(a, n) > 1:
        a = a - 1 if a > 1 else 1
    return a, rng.randrange(n)


def _slots(size: int, target: float, block: int, a: int, b: int, max_repeats: int) -> int:
    """The number of slots whose blocks hold about ``target`` words; the last block may be short."""
    n = -(-size // block)
    passes = min(int(target // size), max_repeats)
    if passes == max_repeats:
        return passes * n
    short_at = (n - 1 - b) * pow(a, -1, n) % n if n > 1 else 0
    words = lambda m: m * block - (n * block - size if m > short_at else 0)
    rest = target - passes * size
    return passes * n + min(range(max(0, int(rest // block) - 1), min(n, int(rest // block) + 2) + 1),
                            key=lambda m: abs(words(m) - rest))


def mixture(sizes: DataFrame, weights: dict | None = None, block: int = BLOCK_WORDS, shards: int = SHARDS,
            max_repeats: int = MAX_REPEATS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The pieces of the mix, and one row per source.

    ``sizes`` is a stored table of ``_row``, ``_order``, ``_source`` and ``_size``.  Pieces have
    ``_row``, ``first_word``, ``n_words``, ``shard`` and ``repeat`` (how often the source had
    been used up before).  Sources have ``_source``, ``source_size`` and ``target``.  Without
    ``weights`` the sources, in code-point order with null last, weigh 1, 2, 3, repeating.
    Only one row per source passes through the driver.
    """
    spark = sizes.sparkSession
    totals = {r[0]: r[1] for r in sizes.groupBy("_source").agg(F.sum("_size")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = weights or {s: i % 3 + 1 for i, s in enumerate(order)}
    target = targets(totals, weights, max_repeats)
    plan, draws = [], np.random.default_rng(seed)
    for i, source in enumerate(order):
        size = totals[source]
        if not size:
            continue
        n = -(-size // block)
        a, b = _permutation(n, random.Random(f"{seed} {i}"))
        slots = _slots(size, target[source], block, a, b, max_repeats)
        at = 0
        for shard, count in enumerate(draws.multinomial(slots, [1 / shards] * shards).tolist()):
            if count:
                plan.append((source, shard, at, at + count - 1, n, a, b))
            at += count
    planned = spark.createDataFrame(plan, "_source string, shard int, low long, high long, n long, a long, b long")
    slots = (planned.select("_source", "shard", "n", "a", "b", "high", F.explode(F.sequence(
                 F.col("low"), F.col("high"), F.lit(SLOTS_PER_ROW).cast("long"))).alias("low"))
             .repartition("shard", "_source", "low")
             .select("*", F.explode(F.sequence(F.col("low"), F.least("high", F.col("low") + (SLOTS_PER_ROW - 1)))).alias("slot"))
             .select(F.col("_source").alias("_slot_source"), "shard",
                     F.expr("(a * (slot % n) + b) % n").alias("_slot_block"),
                     F.expr("CAST(slot DIV n AS INT)").alias("repeat")))
    placed = running_total(sizes.filter("_size > 0").select("_row", "_order", "_source", "_size")
                           .withColumn("_key", F.struct(F.col("_source").isNull(), F.coalesce("_source", F.lit("")))),
                           ["_key"], "_order", F.col("_size"), "_at")
    first = F.lit(block) * F.col("_block")
    # Spark takes the exploded slots for as small as their ranges, so it may not choose the join.
    blocks = (placed.select("_row", "_source", "_size", "_at", F.explode(F.sequence(
                  F.expr(f"_at DIV {block}"), F.expr(f"(_at + _size - 1) DIV {block}"))).alias("_block"))
              .select("_row", "_source", "_block", F.greatest(first - F.col("_at"), F.lit(0)).alias("first_word"),
                      (F.least(first + F.lit(block), F.col("_at") + F.col("_size"))
                       - F.greatest(first, F.col("_at"))).alias("n_words")))
    pieces = (blocks.join(slots.hint("merge"), F.col("_source").eqNullSafe(F.col("_slot_source"))
                          & (F.col("_block") == F.col("_slot_block")))
              .select("_row", "first_word", "n_words", "shard", "repeat"))
    sources = spark.createDataFrame([(s, int(totals[s]), target[s]) for s in order],
                                    "_source string, source_size long, target double")
    return pieces, sources


def taken_words(sizes: DataFrame, pieces: DataFrame, sources: DataFrame) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each row."""
    taken = pieces.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    named = sources.withColumnRenamed("_source", "_named")
    return (sizes.join(F.broadcast(named) if len(named.head(10_001)) <= 10_000 else named,
                       F.col("_source").eqNullSafe(F.col("_named"))).drop("_named")
            .join(taken, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def mix(docs: DataFrame, weights: dict | None = None, source_col: str = "source", text_col: str = "text",
        block: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document appears once for each time the mix uses it.  A whole document keeps its
    text; of a part, the taken words follow one another, separated by spaces.
    """
    kept = stored(sized(docs, source_col, text_col), "mixing")
    pieces, _ = mixture(kept.select("_row", "_order", "_source", "_size"), weights, block, SHARDS, max_repeats, seed)
    copies = pieces.groupBy("_row", "repeat").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"))
    text = F.col("_doc")[text_col]
    words = F.split(F.regexp_replace(text, f"^{BLANK}", ""), BLANK)
    part = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(
        F.col("_words"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), " ")
    return (kept.join(copies, "_row")
            .withColumn("_words", F.when(F.col("_taken") < F.col("_size"), words))
            .withColumn("_part", F.when(F.col("_taken") < F.col("_size"), part).otherwise(text))
            .select(*[F.col("_part").alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns]))
