"""Delay queries over the stored raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import delays as D
from railpulse.plans.sql_common import (ACCEPTED_VERSIONS_CTE, STOP_ENTRIES_CTE, UTC_DAY, clock_delay, clock_pair,
                                        elapsed_delay)
from railpulse.plans.unique_log import accepted_versions, timed_versions
from railpulse.sources.tables import disruption_log


def arrival_departure_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival and departure delay of every stop entry, in the report's clock arithmetic."""
    return D.arrival_departure_delays(timed_versions(spark, base_dir))


def stop_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One delay per stop entry: the larger of arrival and departure, after the minute remainder."""
    return D.stop_delays(timed_versions(spark, base_dir), "clock")


def stop_delays_elapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected delay per stop entry: elapsed minutes on a 24-hour clock, across midnight."""
    return D.stop_delays(timed_versions(spark, base_dir), "elapsed")


def delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted version: stops, delays and stop causes as parallel arrays in stop order."""
    return D.delay_report(accepted_versions(spark, base_dir), "clock")


def delay_report_elapsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay report with corrected delays, one per stop (null kept)."""
    return D.delay_report(accepted_versions(spark, base_dir), "elapsed")


def stop_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stop id: entries, mean, maximum and minimum corrected delay, late entries."""
    return D.stop_delay_summary(timed_versions(spark, base_dir))


def cause_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: delayed stop entries with their mean and maximum corrected delay."""
    return D.cause_delay_summary(timed_versions(spark, base_dir))


def train_day_max_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per train id and UTC ingest day: accepted versions and the worst corrected delay."""
    return D.train_day_max_delay(timed_versions(spark, base_dir))


def malformed_stop_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop time in the raw log that is present but not six digits."""
    return D.malformed_stop_times(disruption_log(spark, base_dir))


# Equivalent SQL (DuckDB); tests compare each query with it.
ARRIVAL_DEPARTURE_DELAYS_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, disruption_id AS id, stop_pos, stop_id,
       {clock_pair('times.base_arrival_time', 'times.new_arrival_time')} AS arrival_delay,
       {clock_pair('times.base_departure_time', 'times.new_departure_time')} AS departure_delay
FROM entries"""

STOP_DELAYS_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, disruption_id AS id, stop_pos, stop_id, {clock_delay('times')} AS delay FROM entries"""

STOP_DELAYS_ELAPSED_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, disruption_id AS id, stop_pos, stop_id, {elapsed_delay('times')} AS delay FROM entries"""

DELAY_REPORT_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT seq, id, NULL::VARCHAR AS status, updated_at, message, train.id AS train_id, train.name AS train_name,
       list_transform(stops, lambda s: struct_pack(id := s.id, name := s.name, latitude := s.latitude,
                                             longitude := s.longitude)) AS stops,
       list_filter(list_transform(stops, lambda s: CAST({clock_delay('s.times')} AS VARCHAR)),
                   lambda d: d IS NOT NULL) AS delays,
       list_transform(stops, lambda s: s.times.cause) AS causes
FROM accepted"""

DELAY_REPORT_ELAPSED_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT seq, id, NULL::VARCHAR AS status, updated_at, message, train.id AS train_id, train.name AS train_name,
       list_transform(stops, lambda s: struct_pack(id := s.id, name := s.name, latitude := s.latitude,
                                             longitude := s.longitude)) AS stops,
       list_transform(stops, lambda s: CAST({elapsed_delay('s.times')} AS VARCHAR)) AS delays,
       list_transform(stops, lambda s: s.times.cause) AS causes
FROM accepted"""

STOP_DELAY_SUMMARY_SQL = f"""WITH {STOP_ENTRIES_CTE},
d AS (SELECT stop_id, {elapsed_delay('times')} AS delay FROM entries)
SELECT stop_id, count(*) AS entries, avg(delay) AS mean_delay, max(delay) AS max_delay,
       min(delay) AS min_delay, count(*) FILTER (WHERE delay > 0) AS late_entries
FROM d WHERE delay IS NOT NULL GROUP BY stop_id"""

CAUSE_DELAY_SUMMARY_SQL = f"""WITH {STOP_ENTRIES_CTE},
d AS (SELECT message, {elapsed_delay('times')} AS delay FROM entries)
SELECT message AS text, count(*) AS entries, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM d WHERE delay IS NOT NULL GROUP BY message"""

TRAIN_DAY_MAX_DELAY_SQL = f"""WITH {STOP_ENTRIES_CTE},
v AS (SELECT train.id AS train_id, {UTC_DAY.format(c='ingest_ts')} AS day, count(*) AS versions
      FROM accepted GROUP BY ALL),
d AS (SELECT train_id, {UTC_DAY.format(c='ingest_ts')} AS day, max({elapsed_delay('times')}) AS max_delay
      FROM entries GROUP BY ALL)
SELECT v.train_id, v.day, v.versions, d.max_delay
FROM v LEFT JOIN d ON v.train_id IS NOT DISTINCT FROM d.train_id AND v.day = d.day"""

MALFORMED_STOP_TIMES_SQL = """
WITH e AS (SELECT seq, generate_subscripts(stops, 1) - 1 AS stop_pos, unnest(stops) AS s FROM disruption_log),
c AS (
  SELECT seq, stop_pos, 'base_departure_time' AS field, s.times.base_departure_time AS value FROM e
  UNION ALL SELECT seq, stop_pos, 'base_arrival_time', s.times.base_arrival_time FROM e
  UNION ALL SELECT seq, stop_pos, 'new_departure_time', s.times.new_departure_time FROM e
  UNION ALL SELECT seq, stop_pos, 'new_arrival_time', s.times.new_arrival_time FROM e)
SELECT * FROM c WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]{6}')"""
