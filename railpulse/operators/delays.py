"""Delays at every stop entry and the per-version delay report.

All per-row work is column expressions (``functions.delays``) and higher-order
array functions, so the report needs no shuffle: it is a projection of each
accepted version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import delays as D
from railpulse.functions.times import utc_day
from railpulse.operators.explode import stop_values


def arrival_departure_delays(versions: DataFrame) -> DataFrame:
    """Arrival and departure delay (clock mode) of every stop entry."""
    both = stop_values(versions, lambda s: F.struct(
        D.arrival_delay(s["times"], "clock").alias("arrival_delay"),
        D.departure_delay(s["times"], "clock").alias("departure_delay")), "_both")
    return both.select("seq", "id", "stop_pos", "stop_id", "_both.*")


def stop_delays(versions: DataFrame, mode: str = "clock", *extra: str) -> DataFrame:
    """One delay per stop entry, in ``clock`` or ``elapsed`` mode (plus ``extra`` version columns)."""
    return stop_values(versions, lambda s: D.stop_delay(s["times"], mode), "delay", *extra)


def delay_report(versions: DataFrame, mode: str = "clock") -> DataFrame:
    """One report record per accepted version: stops, delays and stop causes in order.

    ``clock``: delays skip entries whose delay is null, so the array can be shorter
    than the stops.  ``elapsed``: one element per stop, null kept, arrays in line.
    The status is always null, as in the report schema it fills.
    """
    stops = F.col("stops")
    delays = F.transform(stops, lambda s: D.stop_delay(s["times"], mode).cast("string"))
    if mode == "clock":
        delays = F.filter(delays, lambda d: d.isNotNull())
    return versions.select(
        "seq", "id", F.lit(None).cast("string").alias("status"), "updated_at", "message",
        F.col("train.id").alias("train_id"), F.col("train.name").alias("train_name"),
        F.transform(stops, lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"),
                                              s["latitude"].alias("latitude"),
                                              s["longitude"].alias("longitude"))).alias("stops"),
        delays.alias("delays"),
        F.transform(stops, lambda s: s["times"]["cause"]).alias("causes"))


def stop_delay_summary(versions: DataFrame) -> DataFrame:
    """Per stop id: entries, mean, max and min corrected delay, and late entries."""
    d = stop_delays(versions, "elapsed").filter(F.col("delay").isNotNull())
    return d.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.min("delay").alias("min_delay"),
        F.count_if(F.col("delay") > 0).alias("late_entries"))


def cause_delay_summary(versions: DataFrame) -> DataFrame:
    """Per message: delayed stop entries with their mean and maximum corrected delay."""
    e = stop_delays(versions, "elapsed", "message")
    return (e.filter(F.col("delay").isNotNull())
            .groupBy(F.col("message").alias("text"))
            .agg(F.count(F.lit(1)).alias("entries"), F.avg("delay").alias("mean_delay"),
                 F.max("delay").alias("max_delay")))


def train_day_max_delay(versions: DataFrame) -> DataFrame:
    """Per train id and UTC ingest day: accepted versions and worst corrected delay.

    The worst delay of a version is folded with array functions first, so the
    aggregate reads one row per version and no stop rows are shuffled.
    """
    worst = F.array_max(F.transform("stops", lambda s: D.stop_delay(s["times"], "elapsed")))
    return (versions
            .select(F.col("train.id").alias("train_id"), utc_day("ingest_ts").alias("day"),
                    worst.alias("_worst"))
            .groupBy("train_id", "day")
            .agg(F.count(F.lit(1)).alias("versions"), F.max("_worst").alias("max_delay")))


def malformed_stop_times(log: DataFrame) -> DataFrame:
    """Every stop time in the raw log that is present but not six ASCII digits."""
    fields = ["base_departure_time", "base_arrival_time", "new_departure_time", "new_arrival_time"]
    entries = log.select("seq", F.posexplode("stops").alias("stop_pos", "stop"))
    cells = entries.select(
        "seq", "stop_pos",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col("stop.times")[f].alias("value"))
                            for f in fields])).alias("cell"))
    return (cells.select("seq", "stop_pos", "cell.field", "cell.value")
            .filter(F.col("value").isNotNull() & ~F.col("value").rlike(r"^[0-9]{6}\z")))
