"""Queries over the key/value log dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import log_health as L
from railpulse.sources import log_records as R
from railpulse.sources.tables import log_records


def drop_null_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records with both key and value present."""
    return R.drop_null_records(log_records(spark, base_dir)).select("partition", "offset", "key", "value")


def log_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log decoded from the key/value records."""
    return R.raw_log_from_records(log_records(spark, base_dir))


def log_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log partition: records, offsets, tombstones, null keys, out-of-order records."""
    return L.log_partition_summary(log_records(spark, base_dir))


def redelivered_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once: same key and value bytes in one partition."""
    return L.redelivered_log_records(log_records(spark, base_dir))


# Equivalent SQL (DuckDB); tests compare each query with it.
DROP_NULL_RECORDS_SQL = """
SELECT "partition", "offset", "key", "value" FROM log_records WHERE "key" IS NOT NULL AND "value" IS NOT NULL"""

LOG_PARTITION_SUMMARY_SQL = """
WITH s AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM log_records)
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE "value" IS NULL) AS tombstones, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE "timestamp" < seen) AS out_of_order
FROM s GROUP BY "partition" """

REDELIVERED_LOG_RECORDS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM log_records WHERE "key" IS NOT NULL AND "value" IS NOT NULL
GROUP BY "partition", "key", "value" HAVING count(*) >= 2"""
