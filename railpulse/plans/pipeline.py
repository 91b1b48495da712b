"""Whole-chain jobs: feed responses to raw log, unique log, delay report, the ten
statistics and their document exports.

Intermediate tables are written (not cached) below a fresh folder of the shared
checkpoint root, which cuts lineage and lets a lost executor's work be re-read
instead of recomputed from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.delays import delay_report
from railpulse.operators.feed_health import chosen_responses
from railpulse.operators.stats import STATS, stat_tables
from railpulse.operators.versions import keep_newer_versions
from railpulse.session import checkpoint_root, scratch_path
from railpulse.sinks.documents import update_documents, version_documents, write_bulk
from railpulse.sources.feed_pages import normalize_disruptions, to_raw_log
from railpulse.sources.tables import disruption_log, feed_responses

# Index names of the twelve exports.
INDEXES = {
    "unique": "unique-disruptions", "delays": "delays",
    "stop_stats": "stop-stats", "train_stats": "train-stats", "cause_stats": "cause-stats",
    "stop_cause_stats": "stop-cause-stats", "stop_train_stats": "stop-train-stats",
    "train_cause_stats": "train-cause-stats", "stop_train_cause_stats": "stop-train-cause-stats",
    "stop_stats_daily": "stop-stats-per-day", "train_stats_daily": "train-stats-per-day",
    "cause_stats_daily": "cause-stats-per-day",
}


def _key_columns(name: str) -> list[str]:
    spec = STATS[name]
    keys = [out for out, _ in spec.keys]
    return (["window_start"] if spec.daily else []) + keys


def export_documents(spark: SparkSession, unique: DataFrame, out: str, batch_id: int = 0) -> DataFrame:
    """Write the twelve document sets of one batch; returns (index, path) rows.

    ``unique`` should be a written table: the statistics read it once per grain.
    """
    written = []
    written.append((INDEXES["unique"], write_bulk(version_documents(unique, INDEXES["unique"]),
                                                  f"{out}/{INDEXES['unique']}", INDEXES["unique"], batch_id)))
    report = delay_report(unique)
    written.append((INDEXES["delays"], write_bulk(update_documents(report, INDEXES["delays"], batch_id, ["seq"]),
                                                  f"{out}/{INDEXES['delays']}", INDEXES["delays"], batch_id)))
    for name, table in stat_tables(unique).items():
        index = INDEXES[name]
        docs = update_documents(table, index, batch_id, _key_columns(name))
        written.append((index, write_bulk(docs, f"{out}/{index}", index, batch_id)))
    return spark.createDataFrame(written, "index string, path string")


def _document_counts(spark: SparkSession, out: str) -> DataFrame:
    """Documents per index, read back from the written bulk files (two lines each)."""
    lines = spark.read.text(f"{out}/*/batch=*").withColumn("_file", F.input_file_name())
    index = F.regexp_extract("_file", r"/([^/]+)/batch=[^/]+/[^/]+$", 1)
    return (lines.groupBy(index.alias("output"))
            .agg((F.count(F.lit(1)) / 2).cast("long").alias("rows")))


def document_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the unique log, the delay report and the ten statistics as documents."""
    root = scratch_path(spark, "document_export_job")
    unique_path = f"{root}/unique"
    keep_newer_versions(disruption_log(spark, base_dir)).write.parquet(unique_path)
    export_documents(spark, spark.read.parquet(unique_path), f"{root}/documents")
    return _document_counts(spark, f"{root}/documents")


def end_to_end_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed responses -> raw log -> unique log -> report, statistics and documents.

    Returns the row count of every written output.
    """
    root = scratch_path(spark, "end_to_end_refresh")
    raw = to_raw_log(normalize_disruptions(chosen_responses(feed_responses(spark, base_dir))))
    raw.write.parquet(f"{root}/raw")
    keep_newer_versions(spark.read.parquet(f"{root}/raw")).write.parquet(f"{root}/unique")
    unique = spark.read.parquet(f"{root}/unique")
    delay_report(unique).write.parquet(f"{root}/delays")
    for name, table in stat_tables(unique).items():
        table.write.parquet(f"{root}/stats/{name}")
    export_documents(spark, unique, f"{root}/documents")
    tables = [("raw_log", f"{root}/raw"), ("unique_log", f"{root}/unique"), ("delay_report", f"{root}/delays")]
    tables += [(name, f"{root}/stats/{name}") for name in STATS]
    counts = None
    for label, path in tables:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("output"),
                                                                                  "rows")
        counts = c if counts is None else counts.unionByName(c)
    docs = _document_counts(spark, f"{root}/documents").select(
        F.concat(F.lit("documents:"), F.col("output")).alias("output"), "rows")
    return counts.unionByName(docs)


def document_export(spark: SparkSession, base_dir: str, batch_id: int = 0) -> DataFrame:
    """One search document per accepted version of the stored raw log, written as bulk NDJSON.

    The documents are checkpointed once, written under ``batch=<batch_id>`` of a fresh
    export folder, and returned.
    """
    checkpoint_root(spark)
    docs = version_documents(keep_newer_versions(disruption_log(spark, base_dir)), INDEXES["unique"]).checkpoint()
    root = scratch_path(spark, "document_export")
    write_bulk(docs.select("doc_id", "body"), f"{root}/{INDEXES['unique']}", INDEXES["unique"], batch_id)
    return docs
