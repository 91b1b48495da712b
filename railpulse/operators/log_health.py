"""Health of the key/value log: per-partition summary and redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.feed_health import exact_repeats
from railpulse.operators.scan import prefix_aggregate


def log_partition_summary(records: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Per partition: records, offsets, tombstones, null keys, timestamps, out-of-order records.

    A record is out of order when its timestamp is earlier than the greatest timestamp
    at smaller offsets of its partition (a prefix maximum, computed in bounded blocks).
    """
    flags = records.select("partition", "offset", "timestamp", F.col("key").isNull().alias("_null_key"),
                           F.col("value").isNull().alias("_tombstone"))
    scanned = prefix_aggregate(flags,
                               ["partition"], ["offset"], "timestamp", "max", "_seen",
                               inclusive=False, rows_per_block=rows_per_block)
    return (scanned.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if("_tombstone").alias("tombstones"),
                 F.count_if("_null_key").alias("null_keys"),
                 F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
                 F.count_if(F.col("timestamp") < F.col("_seen")).alias("out_of_order")))


def redelivered_log_records(records: DataFrame) -> DataFrame:
    """Groups of records with the same key and value bytes at several offsets of a partition."""
    kept = (records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("partition", "offset", F.concat(F.col("key"), F.lit(b"\x00"), F.col("value")).alias("_kv"),
                    F.length("key").alias("_klen")))
    reps = exact_repeats(kept, ["partition", "_klen"], "_kv", "offset")
    return reps.select("partition", F.col("first_id").alias("first_offset"),
                       F.col("last_id").alias("last_offset"), "copies")
