"""Keyed log records: the layout a Kafka topic (or its dump) holds.

``to_log_records`` encodes rows as UTF-8 JSON key and value bytes, ready for
``write.format("kafka")`` where the connector is on the class path, or for files in
the layout of the stored ``log_records`` table.  ``sources.log_records`` decodes
them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.scan import prefix_aggregate
from railpulse.sinks.documents import JSON_OPTIONS
from railpulse.sources.log_records import SEQ_HEADER
from railpulse.streaming.files import exists

PARTITIONS = 12
DISRUPTION_FIELDS = ("id", "status", "updated_at", "name", "message", "cause", "priority", "train", "stops")


def to_log_records(df: DataFrame, key_cols: list[str], value_cols: list[str] | tuple[str, ...],
                   topic: str) -> DataFrame:
    """Key/value records (key and value as UTF-8 JSON bytes) with the topic name."""
    return df.select(
        F.to_json(F.struct(*key_cols), JSON_OPTIONS).cast("binary").alias("key"),
        F.to_json(F.struct(*value_cols), JSON_OPTIONS).cast("binary").alias("value"),
        F.lit(topic).alias("topic"))


def raw_log_records(log: DataFrame, topic: str = "disruptions-raw", partitions: int = PARTITIONS,
                    rows_per_block: int | None = None) -> DataFrame:
    """The raw log as records of its topic.

    A record's partition follows from its key, so all versions of a disruption lie in one, in
    arrival order.  Offsets are counted in blocks of the log at once, from 0 and without gaps.
    ``seq`` travels in a header, so decoding the records gives back the same rows.
    """
    key = F.to_json(F.struct("id"), JSON_OPTIONS).cast("binary")
    placed = prefix_aggregate(log.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")),
                              ["partition"], ["seq"], F.lit(1).cast("long"), "sum", "offset", inclusive=False,
                              rows_per_block=rows_per_block, bounds_from=log)
    header = F.struct(F.lit(SEQ_HEADER).alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))
    return placed.select(
        key.alias("key"), F.to_json(F.struct(*DISRUPTION_FIELDS), JSON_OPTIONS).cast("binary").alias("value"),
        F.lit(topic).alias("topic"), "partition", "offset", F.col("ingest_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.array(header).alias("headers"))


def write_log(records: DataFrame, path_or_servers: str, fmt: str = "parquet") -> None:
    """Append records to files, or to a Kafka topic with ``fmt="kafka"``.

    In files the offsets go on where each partition of the stored log ends.
    """
    spark = records.sparkSession
    if fmt == "kafka":
        records.write.format("kafka").option("kafka.bootstrap.servers", path_or_servers).option("includeHeaders", "true").save()
        return
    if exists(spark, path_or_servers):
        ends = (spark.read.format(fmt).load(path_or_servers).groupBy("partition")
                .agg((F.max("offset") + 1).alias("_next")))
        records = (records.join(ends, "partition", "left")
                   .withColumn("offset", F.col("offset") + F.coalesce("_next", F.lit(0))).select(*records.columns))
    records.write.format(fmt).mode("append").save(path_or_servers)


def rekey(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Replace the record key with a struct of ``key_cols`` (before a keyed sink)."""
    return df.withColumn("key", F.struct(*key_cols))


def keyed_records(df: DataFrame, key_cols: list[str], topic: str) -> DataFrame:
    """Rows of an output as key/value records keyed by ``key_cols`` (all columns in the value)."""
    return to_log_records(df, key_cols, df.columns, topic)
