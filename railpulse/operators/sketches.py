"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are built-in mergeable sketches (HyperLogLog++, Greenwald-Khanna) or exact
partial counts, so they aggregate on the map side and shuffle one small buffer per
key and task, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import delays as D
from railpulse.functions.times import utc_day
from railpulse.operators.explode import stop_entries, stop_values

# HyperLogLog++ relative standard deviation: 1% gives a 3% bound at three sigmas.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_trains_per_stop_daily(versions: DataFrame) -> DataFrame:
    """Estimated distinct trains per stop and UTC ingest day."""
    e = stop_entries(versions).filter(F.col("stop_id").isNotNull())
    return (e.groupBy(utc_day("ingest_ts").alias("day"), "stop_id")
            .agg(F.approx_count_distinct("train_id", DISTINCT_RSD).cast("double").alias("distinct_trains")))


def approx_distinct_disruptions_daily(log: DataFrame) -> DataFrame:
    """Estimated distinct disruption ids received per UTC ingest day."""
    return (log.filter(F.col("id").isNotNull())
            .groupBy(utc_day("ingest_ts").alias("day"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("distinct_ids")))


def approx_delay_quantiles_by_stop(versions: DataFrame) -> DataFrame:
    """Median and 90th percentile of the corrected delay per stop (one of its values)."""
    d = stop_values(versions, lambda s: D.stop_delay(s["times"], "elapsed"), "delay").filter(
        F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (d.groupBy("stop_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("stop_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def heavy_hitter_messages(versions: DataFrame, share: float = 0.01) -> DataFrame:
    """Messages holding at least ``share`` of the accepted versions, with their counts.

    Counts are exact partial aggregates; the threshold comes from the same
    aggregate's total, joined as a one-row side.
    """
    m = versions.filter(F.col("message").isNotNull()).select("message")
    counts = m.groupBy("message").agg(F.count(F.lit(1)).alias("versions"))
    total = m.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .filter(F.col("versions") >= F.col("_total") * F.lit(share))
            .select(F.col("message").alias("text"), F.col("versions").cast("double").alias("versions")))
