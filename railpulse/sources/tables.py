"""Readers for the three stored inputs.

``disruption_log`` is the raw log of admitted disruption versions (one row per
received version, ``seq`` giving arrival order); ``feed_responses`` holds the landed
responses of the feed API; ``log_records`` is a key/value dump of the raw log topic.
Readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DISRUPTION_LOG = "disruption_log"
FEED_RESPONSES = "feed_responses"
LOG_RECORDS = "log_records"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def disruption_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DISRUPTION_LOG)


def feed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FEED_RESPONSES)


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG_RECORDS)
