"""Stop entries: one row per element of a version's stop list.

Every listed stop counts, delayed or not, and a stop listed twice gives two rows.
``stop_pos`` (from 0) keeps the route order and, with ``seq``, orders entries for
the "latest value" columns of the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the wide stop-entry table; narrower views select from it and Catalyst
# prunes the unused nested fields from the scan.
ENTRY_COLUMNS = ["seq", "stop_pos", "disruption_id", "stop_id", "stop_name", "latitude", "longitude",
                 "updated_at", "message", "train_id", "train_name", "ingest_ts", "times"]


def stop_entries(versions: DataFrame) -> DataFrame:
    """All stop entries of the given versions, with the version's fields beside them.

    ``times`` is carried when the stops still hold it (see ``narrow_stops``).
    """
    stop_fields = versions.schema["stops"].dataType.elementType.fieldNames()
    times = [F.col("stop.times").alias("times")] if "times" in stop_fields else []
    return (versions
            .select("seq", "ingest_ts", F.col("id").alias("disruption_id"), "updated_at", "message",
                    F.col("train.id").alias("train_id"), F.col("train.name").alias("train_name"),
                    F.posexplode("stops").alias("stop_pos", "stop"))
            .select("seq", "stop_pos", "disruption_id",
                    F.col("stop.id").alias("stop_id"), F.col("stop.name").alias("stop_name"),
                    F.col("stop.latitude").alias("latitude"), F.col("stop.longitude").alias("longitude"),
                    "updated_at", "message", "train_id", "train_name", "ingest_ts", *times))


def explode_stops(versions: DataFrame) -> DataFrame:
    """Stop entries with identity and coordinates: the input of stop statistics."""
    return stop_entries(versions).select("seq", "stop_pos", "stop_id", "stop_name", "latitude", "longitude")


def explode_stop_messages(versions: DataFrame) -> DataFrame:
    """Stop entries with the version's disruption id, update time and message."""
    return stop_entries(versions).select("seq", "stop_pos", "disruption_id", "stop_id", "stop_name",
                                         "latitude", "longitude", "updated_at", "message")


def explode_stop_trains(versions: DataFrame) -> DataFrame:
    """Stop entries with disruption id, update time, message and train."""
    return stop_entries(versions).select("seq", "stop_pos", "disruption_id", "stop_id", "stop_name",
                                         "latitude", "longitude", "updated_at", "message",
                                         "train_id", "train_name")


def version_rows(versions: DataFrame) -> DataFrame:
    """One flat row per version: the input of train and cause statistics."""
    return versions.select("seq", "ingest_ts", F.col("id").alias("disruption_id"), "updated_at", "message",
                           F.col("train.id").alias("train_id"), F.col("train.name").alias("train_name"))


CLOCK_TIMES = ("base_departure_time", "base_arrival_time", "new_departure_time", "new_arrival_time")
STOP_IDENTITY = ("id", "name", "latitude", "longitude")


def narrow_stops(df: DataFrame, fields: tuple[str, ...] | list[str] = STOP_IDENTITY) -> DataFrame:
    """Keep only ``fields`` of each stop.

    Catalyst cannot prune nested fields through the version filter's shuffle; done
    before it, the scan reads only these fields and the shuffle carries only them.
    """
    zipped = F.arrays_zip(*[F.col(f"stops.{f}").alias(f) for f in fields])
    return df.withColumn("stops", zipped)


def timed_stops(df: DataFrame) -> DataFrame:
    """Keep only each stop's id and its four clock times, all that a delay needs.

    Like ``narrow_stops``, to be applied before the version filter.
    """
    flat = F.arrays_zip(F.col("stops.id").alias("id"), *[F.col(f"stops.times.{t}").alias(t) for t in CLOCK_TIMES])
    return df.withColumn("stops", F.transform(flat, lambda s: F.struct(
        s["id"].alias("id"), F.struct(*[s[t].alias(t) for t in CLOCK_TIMES]).alias("times"))))


def stop_values(versions: DataFrame, value, name: str, *extra: str) -> DataFrame:
    """One row per stop entry with a value computed from the stop (e.g. its delay).

    The value is computed inside the stop array before exploding, so a later filter
    on it does not evaluate it again.  Columns: seq, id, stop_pos, stop_id, ``name``
    and the ``extra`` version columns.
    """
    pairs = F.transform("stops", lambda s: F.struct(s["id"].alias("stop_id"), value(s).alias(name)))
    return (versions.select("seq", "id", *extra, F.posexplode(pairs).alias("stop_pos", "_p"))
            .select("seq", "id", "stop_pos", F.col("_p.stop_id").alias("stop_id"), F.col(f"_p.{name}").alias(name),
                    *extra))
