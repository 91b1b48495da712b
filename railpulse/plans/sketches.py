"""Approximate-aggregate queries over the stored raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import sketches as K
from railpulse.plans.sql_common import ACCEPTED_VERSIONS_CTE
from railpulse.operators.explode import STOP_IDENTITY
from railpulse.plans.unique_log import accepted_versions, timed_versions
from railpulse.sources.tables import disruption_log


def approx_distinct_trains_per_stop_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct trains per stop and UTC ingest day."""
    return K.approx_distinct_trains_per_stop_daily(accepted_versions(spark, base_dir, STOP_IDENTITY))


def approx_distinct_disruptions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct disruption ids per UTC ingest day."""
    return K.approx_distinct_disruptions_daily(disruption_log(spark, base_dir))


def approx_delay_quantiles_by_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the corrected delay per stop."""
    return K.approx_delay_quantiles_by_stop(timed_versions(spark, base_dir))


def heavy_hitter_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages holding at least one percent of the accepted versions."""
    return K.heavy_hitter_messages(accepted_versions(spark, base_dir))


# Equivalent SQL (DuckDB) for the one exact member of this family; tests compare the two.
HEAVY_HITTER_MESSAGES_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE},
m AS (SELECT message, count(*) AS versions FROM accepted WHERE message IS NOT NULL GROUP BY message)
SELECT message AS text, CAST(versions AS DOUBLE) AS versions FROM m
WHERE versions >= 0.01 * (SELECT count(*) FROM accepted WHERE message IS NOT NULL)"""
