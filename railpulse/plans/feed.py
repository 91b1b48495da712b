"""Feed-page normalisation and poller-health queries over stored feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import feed_health as H
from railpulse.sources import feed_pages as P
from railpulse.sources.tables import feed_responses


def unnest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per disruption element of every successful page, as JSON text."""
    return P.unnest_pages(feed_responses(spark, base_dir))


def normalize_disruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed elements mapped to disruption records (rejects left out)."""
    return P.normalize_disruptions(feed_responses(spark, base_dir)).drop("since", "until", "requested_at")


def extract_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The train of every normalised feed record."""
    return P.extract_train(P.normalize_disruptions(feed_responses(spark, base_dir)))


def normalize_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stop of every normalised feed record, with identity and coordinates."""
    return P.normalize_stops(P.normalize_disruptions(feed_responses(spark, base_dir)))


def extract_stop_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times, statuses and cause of every feed stop, missing times chained."""
    return P.extract_stop_times(P.normalize_disruptions(feed_responses(spark, base_dir)))


def extract_stop_times_independent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times, statuses and cause of every feed stop, each time read on its own."""
    return P.extract_stop_times(P.normalize_disruptions(feed_responses(spark, base_dir), independent_times=True))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful responses and elements that cannot be normalised, with a reason."""
    return P.feed_rejects(feed_responses(spark, base_dir))


def admit_disruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-log rows built from the responses the poller would use."""
    return P.to_raw_log(P.normalize_disruptions(H.chosen_responses(feed_responses(spark, base_dir))))


def select_slice_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetched slice: the first successful attempt, attempts and failures."""
    return H.select_slice_responses(feed_responses(spark, base_dir))


def feed_slice_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps, overlaps and never-successful slices of the polled period."""
    return H.feed_slice_coverage(feed_responses(spark, base_dir))


def fetch_attempt_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and distinct slices per UTC day of request and HTTP status."""
    return H.fetch_attempt_summary(feed_responses(spark, base_dir))


def feed_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods to request from the feed again, because no complete response covers them."""
    return H.backfill_plan(feed_responses(spark, base_dir))


def page_cap_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that reached the request limit or report more results than they hold."""
    return H.page_cap_hits(feed_responses(spark, base_dir))


def duplicate_response_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses landed more than once for one slice with identical bodies."""
    return H.duplicate_response_landings(feed_responses(spark, base_dir))


# Equivalent SQL (DuckDB); tests compare each query with it.
SELECT_SLICE_RESPONSES_SQL = """
SELECT since, until, min(response_id) FILTER (WHERE http_status = 200) AS response_id,
       count(*) AS attempts, count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
       arg_min(requested_at, response_id) FILTER (WHERE http_status = 200) AS requested_at
FROM feed_responses GROUP BY since, until
HAVING count(*) FILTER (WHERE http_status = 200) > 0"""

FETCH_ATTEMPT_SUMMARY_SQL = """
SELECT CAST(date_trunc('day', requested_at AT TIME ZONE 'UTC') AS DATE) AS day, http_status,
       count(*) AS attempts, count(DISTINCT struct_pack(s := since, u := until)) AS slices
FROM feed_responses GROUP BY ALL"""

FEED_SLICE_COVERAGE_SQL = """
WITH sl AS (SELECT since, until, bool_or(http_status = 200) AS ok FROM feed_responses GROUP BY since, until),
r AS (SELECT *, max(until) OVER (ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM sl)
SELECT since, until, 'gap' AS kind, reach AS gap_from, since AS gap_to FROM r WHERE since > reach
UNION ALL
SELECT since, until, 'overlap', since, least(until, reach) FROM r WHERE since < reach
UNION ALL
SELECT since, until, 'failed', since, until FROM sl WHERE NOT coalesce(ok, FALSE)"""

DUPLICATE_RESPONSE_LANDINGS_SQL = """
SELECT since, until, count(*) AS copies, min(response_id) AS first_response_id,
       max(response_id) AS last_response_id
FROM feed_responses WHERE http_status = 200 AND body IS NOT NULL
GROUP BY since, until, body HAVING count(*) >= 2"""

# Status-200 pages whose body is a JSON object with a disruptions array, and their elements.
_PAGES_CTE = """
pages AS (
  SELECT response_id, since, until, body FROM feed_responses
  WHERE http_status = 200
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                      AND json_type(body, '$.disruptions') = 'ARRAY' END, FALSE)),
elements AS (
  SELECT response_id, CAST(pos AS INTEGER) AS pos, json_extract(body, '$.disruptions[' || pos || ']') AS e
  FROM (SELECT response_id, body,
               unnest(range(CAST(json_array_length(body, '$.disruptions') AS BIGINT))) AS pos FROM pages)),
checked AS (
  SELECT response_id, pos, e,
         CASE WHEN coalesce(json_type(e, '$.severity'), 'NULL') = 'NULL' THEN 'missing_severity'
              WHEN coalesce(json_array_length(e, '$.impacted_objects'), 0) = 0 THEN 'no_impacted_object'
              WHEN coalesce(json_type(e, '$.impacted_objects[0].pt_object.trip'), 'NULL') = 'NULL'
                THEN 'missing_trip'
              WHEN json_extract_string(e, '$.messages[0].text') IS NOT NULL AND
                   EXISTS (SELECT 1 FROM range(CAST(coalesce(json_array_length(e,
                             '$.impacted_objects[0].impacted_stops'), 0) AS BIGINT)) r(i)
                           WHERE coalesce(json_type(e, '$.impacted_objects[0].impacted_stops[' || r.i
                                          || '].stop_point.coord'), 'NULL') = 'NULL')
                THEN 'missing_coord' END AS reason
  FROM elements),
normalized AS (
  SELECT response_id, pos, e,
         json_extract_string(e, '$.messages[0].text') AS message FROM checked WHERE reason IS NULL),
stops AS (
  SELECT response_id, pos, CAST(i AS INTEGER) AS stop_pos,
         json_extract(e, '$.impacted_objects[0].impacted_stops[' || i || ']') AS s
  FROM (SELECT response_id, pos, e,
               unnest(range(CAST(coalesce(json_array_length(e, '$.impacted_objects[0].impacted_stops'), 0)
                                 AS BIGINT))) AS i
        FROM normalized WHERE message IS NOT NULL))"""

UNNEST_PAGES_SQL = f"""WITH {_PAGES_CTE}
SELECT response_id, pos, CAST(e AS VARCHAR) AS element FROM elements"""

PAGE_CAP_HITS_SQL = f"""WITH {_PAGES_CTE},
sized AS (SELECT response_id, since, until, CAST(json_array_length(body, '$.disruptions') AS INTEGER) AS items,
                 TRY_CAST(json_extract_string(body, '$.pagination.total_result') AS BIGINT) AS total_result
          FROM pages)
SELECT * FROM sized WHERE items >= 500 OR total_result > items"""

FEED_BACKFILL_PLAN_SQL = f"""WITH {_PAGES_CTE},
complete AS (
  SELECT since, until FROM pages
  WHERE until > since AND json_array_length(body, '$.disruptions') < 500
    AND coalesce(TRY_CAST(json_extract_string(body, '$.pagination.total_result') AS BIGINT)
                 <= json_array_length(body, '$.disruptions'), TRUE)),
asked AS (SELECT since, until FROM feed_responses WHERE until > since),
times AS (SELECT since AS t FROM feed_responses UNION SELECT until FROM feed_responses),
pieces AS (SELECT t AS a, lead(t) OVER (ORDER BY t) AS b FROM times
           WHERE t BETWEEN (SELECT min(since) FROM feed_responses) AND (SELECT max(until) FROM feed_responses)),
uncovered AS (SELECT a, b FROM pieces WHERE b IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM complete c WHERE c.since <= a AND c.until >= b)),
marked AS (SELECT a, b, CASE WHEN lag(b) OVER (ORDER BY a) = a THEN 0 ELSE 1 END AS opens FROM uncovered),
numbered AS (SELECT a, b, sum(opens) OVER (ORDER BY a) AS n FROM marked),
periods AS (SELECT min(a) AS since, max(b) AS until FROM numbered GROUP BY n)
SELECT p.since, p.until, count(r.since) AS attempts
FROM periods p LEFT JOIN asked r ON r.since < p.until AND r.until > p.since GROUP BY p.since, p.until"""

FEED_REJECTS_SQL = f"""WITH {_PAGES_CTE}
SELECT response_id, CAST(NULL AS INTEGER) AS pos, 'body_not_json' AS reason
FROM feed_responses WHERE http_status = 200 AND response_id NOT IN (SELECT response_id FROM pages)
UNION ALL
SELECT response_id, pos, reason FROM checked WHERE reason IS NOT NULL"""

EXTRACT_TRAIN_SQL = f"""WITH {_PAGES_CTE}
SELECT response_id, pos, json_extract_string(e, '$.impacted_objects[0].pt_object.trip.id') AS train_id,
       json_extract_string(e, '$.impacted_objects[0].pt_object.trip.name') AS train_name,
       CAST(NULL AS VARCHAR) AS train_type,
       json_extract_string(e, '$.impacted_objects[0].pt_object.trip.name') AS display_name
FROM normalized"""

NORMALIZE_STOPS_SQL = f"""WITH {_PAGES_CTE}
SELECT response_id, pos, stop_pos, json_extract_string(s, '$.stop_point.id') AS stop_id,
       json_extract_string(s, '$.stop_point.name') AS stop_name,
       json_extract_string(s, '$.stop_point.coord.lat') AS latitude,
       json_extract_string(s, '$.stop_point.coord.lon') AS longitude
FROM stops"""


def _stop_times_sql(chained: bool) -> str:
    bd = "json_extract_string(s, '$.base_departure_time')"
    ba = "json_extract_string(s, '$.base_arrival_time')"
    nd = "json_extract_string(s, '$.amended_departure_time')"
    na = "json_extract_string(s, '$.amended_arrival_time')"
    if chained:
        ba = f"CASE WHEN {bd} IS NOT NULL THEN {ba} END"
        nd = f"CASE WHEN ({ba}) IS NOT NULL THEN {nd} END"
        na = f"CASE WHEN ({nd}) IS NOT NULL THEN {na} END"
    return f"""WITH {_PAGES_CTE}
SELECT response_id, pos, stop_pos, {bd} AS base_departure_time, {ba} AS base_arrival_time,
       {nd} AS new_departure_time, {na} AS new_arrival_time,
       json_extract_string(s, '$.departure_status') AS departure_status,
       json_extract_string(s, '$.arrival_status') AS arrival_status,
       json_extract_string(s, '$.cause') AS cause,
       CASE json_extract_string(s, '$.is_detour') WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_detour
FROM stops"""


EXTRACT_STOP_TIMES_SQL = _stop_times_sql(True)
EXTRACT_STOP_TIMES_INDEPENDENT_SQL = _stop_times_sql(False)
