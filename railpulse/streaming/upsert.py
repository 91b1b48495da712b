"""Current statistic tables maintained by merging micro-batch deltas by key.

Each micro-batch is reduced to a delta per key (count, latest values and their
order), merged with the stored rows of those keys and stored as the batch's changes
(``kept_table``); rows of other keys are not written again.  Replaying a batch rebuilds
the same rows from the same inputs, so a replay is a no-op.  Counts add up; latest
values keep the row with the greater (seq, stop_pos).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.times import processing_time_text
from railpulse.operators.stats import STATS, StatSpec, grain_rows
from railpulse.streaming.kept_table import VERSION, changes_of, store_changes, table_before

COUNT = "number_disruption"


def delta(rows: DataFrame, spec: StatSpec) -> DataFrame:
    """Per-key delta of one batch of grain rows: keys, count, _latest, _order."""
    if spec.require_message:
        rows = rows.filter(F.col("message").isNotNull())
    group = [F.col(src).alias(out) for out, src in spec.keys]
    if spec.daily:
        group.insert(0, F.window("ingest_ts", "1 day").alias("_window"))
    order = F.struct(*spec.order)
    aggs = [F.count(F.lit(1)).alias(COUNT), F.max(order).alias("_order")]
    if spec.latest:
        aggs.append(F.max_by(F.struct(*[F.col(src).alias(out) for out, src in spec.latest]), order)
                    .alias("_latest"))
    return rows.groupBy(*group).agg(*aggs)


def table_keys(spec: StatSpec) -> list[str]:
    return (["_window"] if spec.daily else []) + [out for out, _ in spec.keys]


def merge(previous: DataFrame | None, batch_delta: DataFrame, spec: StatSpec) -> DataFrame:
    """Union of stored rows and a delta, re-aggregated by key."""
    if previous is None:
        return batch_delta
    both = previous.drop(VERSION).unionByName(batch_delta)
    aggs = [F.sum(COUNT).alias(COUNT), F.max("_order").alias("_order")]
    if spec.latest:
        aggs.append(F.max_by("_latest", "_order").alias("_latest"))
    return both.groupBy(*table_keys(spec)).agg(*aggs)


def deltas(versions_batch: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """Deltas of several statistics, by name, from one grouping-sets aggregate per grain.

    The aggregates are computed here and kept on two executors, since a merge reads a delta twice.
    """
    from railpulse.functions.times import utc_day_start
    from railpulse.operators.stats import _GRAIN_LATEST, _GRAIN_SETS

    out = {}
    for grain, sets in _GRAIN_SETS.items():
        wanted = {n: k for n, k in sets.items() if n in names}
        if not wanted:
            continue
        start = utc_day_start("ingest_ts")
        rows = grain_rows(versions_batch, grain).withColumn(
            "window_start", start).withColumn(
            "_window", F.struct(start.alias("start"), (start + F.expr("INTERVAL 1 DAY")).alias("end")))
        columns = sorted({c for k in wanted.values() for c in k} | ({"_window"} if any(
            STATS[n].daily for n in wanted) else set()))
        columns = [c for c in columns if c != "window_start"]
        sets_cols = [[("_window" if c == "window_start" else c) for c in k] for k in wanted.values()]
        order = F.struct("seq", "stop_pos") if grain == "stop" else F.struct("seq")
        agg = (rows.groupingSets(sets_cols, *columns)
               .agg(F.count(F.lit(1)).alias(COUNT), F.max(order).alias("_order"),
                    F.max_by(F.struct(*_GRAIN_LATEST[grain]), order).alias("_lat"),
                    F.grouping_id(*columns).alias("_gid"))
               .localCheckpoint(storageLevel=StorageLevel.MEMORY_AND_DISK_2))
        for (name, keys), cols in zip(wanted.items(), sets_cols):
            spec = STATS[name]
            gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
            part = agg.filter(F.col("_gid") == gid)
            if spec.require_message:
                part = part.filter(F.col("message").isNotNull())
            select = (["_window"] if spec.daily else []) + [F.col(src).alias(o) for o, src in spec.keys]
            select += [COUNT, "_order"]
            if spec.latest:
                select.append(F.struct(*[F.col(f"_lat.{src}").alias(o) for o, src in spec.latest]).alias("_latest"))
            out[name] = part.select(*select)
    return out


def upsert_batch(spark: SparkSession, versions_batch: DataFrame, batch_id: int, folder: str,
                 names: list[str]) -> None:
    """Merge one micro-batch of accepted versions into the stored tables ``names``."""
    batch_deltas = deltas(versions_batch, names)
    for name in names:
        spec, table = STATS[name], f"{folder}/{name}"
        previous = table_before(spark, table, table_keys(spec), batch_id, touched=batch_deltas[name])
        store_changes(spark, table, table_keys(spec), batch_id, merge(previous, batch_deltas[name], spec))


def current_table(spark: SparkSession, folder: str, name: str, updated: Column | None = None) -> DataFrame:
    """Statistic ``name`` as last stored, in its published columns."""
    from railpulse.operators.stats import finish

    stored = table_before(spark, f"{folder}/{name}", table_keys(STATS[name]))
    if stored is None:
        raise FileNotFoundError(f"no stored version of {name} under {folder}")
    return finish(stored, STATS[name], updated if updated is not None else processing_time_text())


def batch_updates(spark: SparkSession, folder: str, name: str, batch_id: int) -> DataFrame:
    """The rows of statistic ``name`` that batch ``batch_id`` changed, with their new values."""
    from railpulse.operators.stats import finish

    return finish(changes_of(spark, f"{folder}/{name}", batch_id), STATS[name], processing_time_text())
