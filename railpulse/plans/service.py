"""Service changes and delay changes along the route, over the stored raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import service as S
from railpulse.plans.unique_log import accepted_versions, timed_versions


def stop_service_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stop: calls of disrupted trains that were deleted, added or detoured."""
    return S.stop_service_changes(accepted_versions(spark, base_dir, ("id", "times")))


def segment_delay_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per network segment: where trains lose or regain time."""
    return S.segment_delay_changes(timed_versions(spark, base_dir))
