"""What disruptions did to the calls of trains, from each disruption's last accepted version.

A disruption is published again and again; only its last version counts, so a call is
counted once.  Both summaries are partial aggregates, so a busy stop or segment costs one
record per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.delays import stop_delay
from railpulse.operators.versions import current_disruptions


def stop_service_changes(versions: DataFrame) -> DataFrame:
    """Per stop id: calls, and how many of them were deleted, added or detoured.

    A null stop id is a group of its own; a stop listed twice gives two calls.
    """
    calls = current_disruptions(versions).select(F.explode("stops").alias("s"))
    marked = {f"{kind}_{side}s": F.count_if(F.col(f"s.times.{side}_status") == kind)
              for kind in ("deleted", "added") for side in ("arrival", "departure")}
    return calls.groupBy(F.col("s.id").alias("stop_id")).agg(
        F.count(F.lit(1)).alias("calls"), *[c.alias(name) for name, c in marked.items()],
        F.count_if(F.col("s.times.is_detour")).alias("detours"))


def segment_delay_changes(versions: DataFrame) -> DataFrame:
    """Per pair of consecutive stops: the change of the corrected delay between them, in minutes.

    Negative changes regained time.  Pairs with a missing stop id or delay are left out.
    """
    listed = current_disruptions(versions).select(F.transform("stops", lambda s: F.struct(
        s["id"].alias("id"), stop_delay(s["times"], "elapsed").alias("delay"))).alias("d"))
    pairs = (listed.filter(F.size("d") > 1)
             .select(F.explode(F.arrays_zip(F.expr("slice(d, 1, size(d) - 1)").alias("a"),
                                            F.expr("slice(d, 2, size(d) - 1)").alias("b"))).alias("p"))
             .select(F.col("p.a.id").alias("from_stop"), F.col("p.b.id").alias("to_stop"),
                     (F.col("p.b.delay") - F.col("p.a.delay")).alias("change"))
             .dropna())
    return pairs.groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("change").alias("mean_change"), F.max("change").alias("max_change"),
        F.min("change").alias("min_change"), F.count_if(F.col("change") > 0).alias("losing"))
