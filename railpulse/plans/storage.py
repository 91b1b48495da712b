"""Storage round trips: Avro datasets and keyed log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.plans.unique_log import KEEP_NEWER_VERSIONS_SQL, accepted_versions
from railpulse.session import scratch_path
from railpulse.sinks.avro import read_avro, write_avro
from railpulse.sinks.log import raw_log_records, write_log
from railpulse.sources.log_records import raw_log_from_records
from railpulse.sources.tables import disruption_log


def avro_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unique log written as typed Avro and read back."""
    path = scratch_path(spark, "avro_roundtrip")
    write_avro(accepted_versions(spark, base_dir), path)
    return read_avro(spark, path)


def log_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw log appended as key/value records of its topic, and decoded back."""
    path = scratch_path(spark, "log_sink")
    write_log(raw_log_records(disruption_log(spark, base_dir)), path)
    return raw_log_from_records(spark.read.parquet(path))


def rekey(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop-cause statistic as records keyed by (stop name, message), for a keyed sink."""
    from railpulse.plans.statistics import stop_cause_stats
    from railpulse.sinks.log import keyed_records
    return keyed_records(stop_cause_stats(spark, base_dir), ["name", "text"], "stop-cause-stats")


# Equivalent SQL (DuckDB): each round trip returns its input unchanged.
AVRO_ROUNDTRIP_SQL = KEEP_NEWER_VERSIONS_SQL
LOG_SINK_SQL = "SELECT * FROM disruption_log"
