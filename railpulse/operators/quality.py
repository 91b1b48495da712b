"""Data-quality and network views over the raw and the unique log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import delays as D
from railpulse.functions.text import fold_text, is_coordinate
from railpulse.functions.times import utc_day
from railpulse.operators.explode import explode_stops
from railpulse.operators.scan import prefix_aggregate
from railpulse.operators.versions import current_disruptions, keep_newer_versions, mark_versions


def stop_identity_conflicts(versions: DataFrame) -> DataFrame:
    """Stop ids seen with more than one name or coordinate pair (null is a value)."""
    e = explode_stops(versions).filter(F.col("stop_id").isNotNull())
    return (e.groupBy("stop_id")
            .agg(F.count_distinct(F.struct("stop_name")).alias("names"),
                 F.count_distinct(F.struct("latitude", "longitude")).alias("coordinates"),
                 F.count(F.lit(1)).alias("entries"))
            .filter((F.col("names") > 1) | (F.col("coordinates") > 1)))


def shared_stop_names(versions: DataFrame) -> DataFrame:
    """Stop names used by two or more stop ids; they merge in statistics keyed on names."""
    e = explode_stops(versions).filter(F.col("stop_name").isNotNull() & F.col("stop_id").isNotNull())
    return (e.groupBy("stop_name")
            .agg(F.count_distinct("stop_id").alias("stop_ids"), F.count(F.lit(1)).alias("entries"))
            .filter(F.col("stop_ids") >= 2))


def invalid_stop_coordinates(log: DataFrame) -> DataFrame:
    """Stop entries of the raw log with a missing or invalid latitude or longitude."""
    e = log.select("seq", F.posexplode("stops").alias("stop_pos", "stop")).select(
        "seq", "stop_pos", F.col("stop.id").alias("stop_id"),
        F.col("stop.latitude").alias("latitude"), F.col("stop.longitude").alias("longitude"))
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    valid = is_coordinate(F.col("latitude"), 90) & is_coordinate(F.col("longitude"), 180)
    return (e.filter(missing | ~valid)
            .withColumn("reason", F.when(missing, F.lit("missing")).otherwise(F.lit("invalid"))))


def stop_register(versions: DataFrame) -> DataFrame:
    """One record per stop id: its usual name, its usual valid coordinates and when it was listed.

    Of equally frequent names the first in text order counts, of equally frequent places the one with the
    least latitude, then longitude.  Every entry votes once for its name and once for its place; votes
    are counted before they meet, so a stop that most versions list costs little more than others.
    """
    e = versions.select("ingest_ts", F.explode("stops").alias("stop")).filter(F.col("stop.id").isNotNull())
    valid = is_coordinate(F.col("stop.latitude"), 90) & is_coordinate(F.col("stop.longitude"), 180)
    place = F.when(valid, F.struct(F.col("stop.latitude").try_cast("double").alias("latitude"),
                                   F.col("stop.longitude").try_cast("double").alias("longitude")))
    none = F.lit(None)
    votes = F.array(F.struct(F.col("stop.name").alias("name"), none.cast("struct<latitude:double,longitude:double>").alias("place")),
                    F.struct(none.cast("string").alias("name"), place.alias("place")))
    counted = (e.select(F.col("stop.id").alias("stop_id"), "ingest_ts", F.inline(votes))
               .groupBy("stop_id", "name", "place")
               .agg((-F.count(F.lit(1))).alias("rank"), F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")))
    usual = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.struct("rank", c)))
    return (counted.groupBy("stop_id")
            .agg(usual("name").alias("name"), usual("place").alias("place"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .select("stop_id", "name", "place.latitude", "place.longitude", "first_seen", "last_seen"))


def cause_text_variants(versions: DataFrame) -> DataFrame:
    """Messages that differ only in case or white space, grouped by their folded form."""
    m = versions.filter(F.col("message").isNotNull()).select("message", fold_text("message").alias("folded"))
    return (m.groupBy("folded")
            .agg(F.count_distinct("message").alias("variants"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("variants") >= 2))


def current_disruptions_by_status(log: DataFrame) -> DataFrame:
    """Current disruptions of a raw log per (status, severity name) with their stop entries.

    Stops are counted before the version filter, so its shuffle carries numbers and not lists.
    """
    counted = log.select("seq", "id", "updated_at", "status", "name", F.size("stops").alias("stop_entries"))
    cur = current_disruptions(keep_newer_versions(counted))
    return (cur.groupBy("status", "name")
            .agg(F.count(F.lit(1)).alias("disruptions"),
                 F.sum("stop_entries").alias("stop_entries")))


def top_stops(stop_stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stop ids with the most entries, ties by id; a top-k report."""
    top = (stop_stats.filter(F.col("id").isNotNull())
           .orderBy(F.col("number_disruption").desc(), F.col("id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("number_disruption").desc(), F.col("id").asc()))
    return top.select(rank.alias("rank"), "id", "name", "number_disruption")


def segment_rows(versions: DataFrame) -> DataFrame:
    """Consecutive stop pairs (from_stop, to_stop) of each version, both ids non-null."""
    ids = F.col("stops.id")
    n = F.size("stops")
    pairs = F.arrays_zip(F.slice(ids, 1, n - 1).alias("from_stop"), F.slice(ids, 2, n - 1).alias("to_stop"))
    return (versions.filter(F.size("stops") > 1)
            .select(F.explode(pairs).alias("p"))
            .select(F.col("p.from_stop").alias("from_stop"), F.col("p.to_stop").alias("to_stop"))
            .filter(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull()))


def segment_stats(versions: DataFrame) -> DataFrame:
    """Accepted versions per directed pair of consecutive stops."""
    return segment_rows(versions).groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("number_disruption"))


def late_rows_report(versions: DataFrame, rows_per_block: int | None = None,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Accepted versions whose ingest day is before a day already seen earlier in arrival order."""
    scanned = prefix_aggregate(versions.select("seq", "id", "ingest_ts"), [], ["seq"], "ingest_ts",
                               "max", "_seen_ts", inclusive=False, rows_per_block=rows_per_block,
                               bounds_from=bounds_from)
    own, seen = utc_day("ingest_ts"), utc_day("_seen_ts")
    return (scanned.filter(own < seen)
            .select("seq", "id", "ingest_ts", seen.alias("seen_day"),
                    F.datediff(seen, own).alias("lag_days")))


def on_time_versions(versions: DataFrame, rows_per_block: int | None = None,
                     bounds_from: DataFrame | None = None, seen: dt.datetime | None = None) -> DataFrame:
    """Accepted versions without those that ``late_rows_report`` lists.

    ``seen`` is the latest ingest time among versions that came before all of these.
    """
    scanned = prefix_aggregate(versions, [], ["seq"], "ingest_ts", "max", "_seen_ts", inclusive=False,
                               rows_per_block=rows_per_block, bounds_from=bounds_from)
    before = F.col("_seen_ts") if seen is None else F.greatest("_seen_ts", F.lit(seen))
    late = F.coalesce(utc_day("ingest_ts") < utc_day(before), F.lit(False))
    return scanned.filter(~late).drop("_seen_ts")


def stage_row_counts(log: DataFrame) -> DataFrame:
    """Rows of a raw log passing each stage: log, non-null id, accepted, stop entries, delays, reports.

    Stops and delays are counted before the version filter, so its shuffle carries numbers and not lists.
    """
    passed = F.col("passed")
    delays = F.filter(F.transform("stops", lambda s: D.stop_delay(s["times"], "clock")), lambda d: d.isNotNull())
    counted = log.select("seq", "id", "updated_at", F.size("stops").alias("_stops"), F.size(delays).alias("_delays"))
    keyed = mark_versions(counted).agg(
        F.count(F.lit(1)).alias("non_null_id"),
        F.count_if(passed).alias("accepted_versions"),
        F.sum(F.when(passed, F.col("_stops"))).alias("stop_entries"),
        F.sum(F.when(passed, F.col("_delays"))).alias("delay_rows"),
        F.count_if(passed).alias("report_rows"))
    stages = ["non_null_id", "accepted_versions", "stop_entries", "delay_rows", "report_rows"]
    long_keyed = keyed.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("rows"))
        for s in stages])).alias("r")).select("r.*")
    total = log.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("log_rows").alias("stage"), "rows")
    return total.unionByName(long_keyed)
