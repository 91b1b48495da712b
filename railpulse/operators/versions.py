"""Version filtering of the raw log (keep newer versions) and its reports.

Rule: per disruption id, in arrival order (``seq``), the first row passes unparsed;
each later row passes when its ``updated_at`` is valid and strictly later than the
newest version passed so far.  Equal times are dropped even when the content
differs.  When the id's first row has a malformed time nothing later can pass.
Rows with a null id never pass.

Batch form: a row passes iff its time is later than the maximum valid time of all
earlier rows of its id, because a dropped row never exceeds the stored time.  That
maximum is a prefix scan, computed in arrival-order blocks (``operators.scan``) so
that a disruption id holding a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.times import parse_updated_at
from railpulse.operators.scan import BLOCK, input_bytes, with_order_blocks

PASSING_REASONS = ("first", "newer")
_TS = "_version_ts"
# Stored input per partition of whole rows.  Up to so many partitions a task writes rows as they
# come; beyond, it holds them in memory to sort them by partition, so more are only used for
# partitions that would outgrow the second size.
BYTES_PER_PART, MOST_BYTES_PER_PART = 4 * 1024 * 1024, 64 * 1024 * 1024
UNSORTED_PARTS = 200


def _reason(first_seq, first_valid, prev_max) -> F.Column:
    ts = F.col(_TS)
    return (F.when(F.col("seq") == first_seq, F.lit("first"))
            .when(~first_valid, F.lit("blocked"))
            .when(ts.isNull(), F.lit("malformed"))
            .when(ts > prev_max, F.lit("newer"))
            .when(ts == prev_max, F.lit("equal"))
            .otherwise(F.lit("older")))


def mark_versions(log: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Rows of ``log`` with a non-null id, plus ``reason`` and ``passed``.

    ``reason`` is one of first, blocked, malformed, newer, equal, older.
    """
    keyed = log.filter(F.col("id").isNotNull()).withColumn(_TS, parse_updated_at("updated_at"))
    keyed, blocks = with_order_blocks(keyed, "seq", rows_per_block)
    valid = F.col(_TS).isNotNull()
    if blocks == 1:
        ordered = Window.partitionBy("id").orderBy("seq")
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        reason = _reason(F.first("seq").over(whole), F.first(valid).over(whole), F.max(_TS).over(before))
        marked = keyed.withColumn("reason", reason)
    else:
        # As many partitions as blocks: rows this narrow compress so well that sizes would put millions in one task.
        keyed = keyed.repartition(blocks, "id", BLOCK)
        per_block = keyed.groupBy("id", BLOCK).agg(
            F.max(_TS).alias("_blk_max"),
            F.min("seq").alias("_blk_first_seq"),
            F.min_by(valid, F.col("seq")).alias("_blk_first_valid"))
        by_block = Window.partitionBy("id").orderBy(BLOCK)
        whole = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carry = per_block.select(
            "id", BLOCK,
            F.max("_blk_max").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
            F.first("_blk_first_seq").over(whole).alias("_first_seq"),
            F.first("_blk_first_valid").over(whole).alias("_first_valid"))
        inside = Window.partitionBy("id", BLOCK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        prev_max = F.greatest(F.col("_carry"), F.max(_TS).over(inside))
        marked = (keyed.join(carry, ["id", BLOCK])
                  .withColumn("reason", _reason(F.col("_first_seq"), F.col("_first_valid"), prev_max))
                  .drop("_carry", "_first_seq", "_first_valid"))
    return (marked.withColumn("passed", F.col("reason").isin(*PASSING_REASONS))
            .drop(_TS, BLOCK))


def row_partitions(log: DataFrame) -> int | None:
    """Partitions for whole rows of a stored log; None where Spark's own choice does."""
    size = input_bytes(log) or 0
    if size <= BYTES_PER_PART:
        return None
    return max(min(UNSORTED_PARTS, -(-size // BYTES_PER_PART)), -(-size // MOST_BYTES_PER_PART))


def whole_rows(log: DataFrame, passed: DataFrame, parts: int | None = None) -> DataFrame:
    """The rows of ``log`` whose ``seq`` and ``id`` are in ``passed``, in ``parts`` partitions if given."""
    if parts is None:
        return log.join(passed.hint("shuffle_hash"), ["seq", "id"], "left_semi").select(*log.columns)
    # Catalyst would move a semi join below the repartition and shuffle the rows twice.
    once = passed.repartition(parts, "seq", "id").distinct()
    return log.repartition(parts, "seq", "id").join(once.hint("shuffle_hash"), ["seq", "id"]).select(*log.columns)


def keep_newer_versions(log: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """The accepted versions (the unique log), with the columns of ``log``.

    Only ids, order and times are sorted to decide; the whole rows, which ``seq`` and ``id`` name,
    then pass by a hash table of the accepted ones, so no task holds or sorts them.
    """
    passed = mark_versions(log.select("seq", "id", "updated_at"), rows_per_block).filter("passed").select("seq", "id")
    return whole_rows(log, passed, row_partitions(log))


def version_verdicts(log: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """One row per log row: seq, id, passed and the reason of the decision."""
    keyed = mark_versions(log.select("seq", "id", "updated_at"), rows_per_block)
    null_ids = (log.filter(F.col("id").isNull())
                .select("seq", "id", F.lit(False).alias("passed"), F.lit("null_id").alias("reason")))
    return keyed.select("seq", "id", "passed", "reason").unionByName(null_ids)


def current_disruptions(versions: DataFrame) -> DataFrame:
    """The last accepted version of each id (the store of current disruptions).

    A partial ``max_by`` per id: each task pre-reduces its rows, so an id with
    many versions costs one small record per task in the shuffle.
    """
    cols = [c for c in versions.columns if c != "id"]
    return (versions.groupBy("id")
            .agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_last"))
            .select("id", "_last.*")
            .select(*versions.columns))


def blocked_disruption_ids(log: DataFrame) -> DataFrame:
    """Ids whose first row has a malformed time, so that every later row is dropped."""
    first = F.min_by(F.struct(F.col("updated_at"), parse_updated_at("updated_at").isNotNull().alias("ok")),
                     F.col("seq"))
    return (log.filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("seq").alias("first_seq"), first.alias("_first"), F.count(F.lit(1)).alias("_n"))
            .filter(~F.col("_first.ok"))
            .select("id", "first_seq", F.col("_first.updated_at").alias("first_updated_at"),
                    (F.col("_n") - 1).alias("blocked_rows")))


def disruption_version_history(log: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Per id: versions received and accepted, accepted update-time span, ingest span."""
    marked = mark_versions(log.select("seq", "id", "updated_at", "ingest_ts"), rows_per_block)
    accepted_seq = F.when(F.col("passed"), F.col("seq"))
    return (marked.groupBy("id")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(F.col("passed")).alias("accepted"),
                 F.min_by("updated_at", accepted_seq).alias("first_updated_at"),
                 F.max_by("updated_at", accepted_seq).alias("last_updated_at"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts")))


def require_message(versions: DataFrame) -> DataFrame:
    """Accepted versions with a non-null message (an empty message passes)."""
    return versions.filter(F.col("message").isNotNull())


def admit_disruptions(disruptions: DataFrame) -> DataFrame:
    """Records the normaliser admits to the raw log: a non-null message and a stop."""
    return disruptions.filter(F.col("message").isNotNull() & (F.size("stops") > 0))
