"""Shared pieces of the equivalent SQL that tests run in DuckDB beside the Spark queries.

Each query module states, next to its plan, a SQL text computing the same result
over views named like the stored tables.  The pieces below are the common steps.
"""

# Accepted versions of the raw log: per id in seq order, the first row, then rows
# whose valid update time is later than every earlier valid time, unless the
# first row's time is malformed.
ACCEPTED_VERSIONS_CTE = """
marked AS (
  SELECT *,
         CASE WHEN regexp_full_match(updated_at, '[0-9]{8}T[0-9]{6}')
              THEN try_strptime(updated_at, '%Y%m%dT%H%M%S') END AS vts
  FROM disruption_log WHERE id IS NOT NULL),
scanned AS (
  SELECT *,
         first_value(seq) OVER (PARTITION BY id ORDER BY seq) AS first_seq,
         first_value(vts IS NOT NULL) OVER (PARTITION BY id ORDER BY seq) AS first_valid,
         max(vts) OVER (PARTITION BY id ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM marked),
verdicts AS (
  SELECT *,
         CASE WHEN seq = first_seq THEN 'first'
              WHEN NOT first_valid THEN 'blocked'
              WHEN vts IS NULL THEN 'malformed'
              WHEN vts > prev_max THEN 'newer'
              WHEN vts = prev_max THEN 'equal'
              ELSE 'older' END AS reason
  FROM scanned),
accepted AS (
  SELECT seq, ingest_ts, id, status, updated_at, name, message, cause, priority, train, stops
  FROM verdicts WHERE reason IN ('first', 'newer'))"""

# Stop entries of accepted versions, stop_pos from 0.
STOP_ENTRIES_CTE = ACCEPTED_VERSIONS_CTE + """,
entries0 AS (
  SELECT seq, ingest_ts, id AS disruption_id, updated_at, message,
         train.id AS train_id, train.name AS train_name,
         generate_subscripts(stops, 1) - 1 AS stop_pos, unnest(stops) AS s
  FROM accepted),
entries AS (
  SELECT seq, stop_pos, disruption_id, s.id AS stop_id, s.name AS stop_name,
         s.latitude AS latitude, s.longitude AS longitude, updated_at, message,
         train_id, train_name, ingest_ts, s.times AS times
  FROM entries0)"""

# Seconds of the day of a six-digit time, on the feed's clock (hour 12 read as 0)
# and on a 24-hour clock.
_H = "TRY_CAST(substr({t}, 1, 2) AS INTEGER)"
_MS = "TRY_CAST(substr({t}, 3, 2) AS INTEGER) * 60 + TRY_CAST(substr({t}, 5, 2) AS INTEGER)"


def secs12(t: str) -> str:
    h = _H.format(t=t)
    return f"((CASE WHEN {h} = 12 THEN 0 ELSE {h} END) * 3600 + {_MS.format(t=t)})"


def secs24(t: str) -> str:
    return f"({_H.format(t=t)} * 3600 + {_MS.format(t=t)})"


def six(t: str) -> str:
    return f"regexp_full_match({t}, '[0-9]{{6}}')"


def clock_pair(b: str, n: str) -> str:
    return (f"(CASE WHEN {b} IS NULL OR {n} IS NULL THEN 0 "
            f"WHEN NOT ({six(b)} AND {six(n)}) THEN NULL "
            f"ELSE CAST(trunc(({secs12(n)} - {secs12(b)}) / 60.0) AS INTEGER) % 60 END)")


def elapsed_pair(b: str, n: str) -> str:
    d = f"({secs24(n)} - {secs24(b)})"
    return (f"(CASE WHEN {b} IS NULL OR {n} IS NULL THEN NULL "
            f"WHEN NOT ({six(b)} AND {six(n)}) THEN NULL "
            f"ELSE CAST(trunc(((((({d} + 43200) % 86400) + 86400) % 86400) - 43200) / 60.0) AS INTEGER) END)")


def bad_pair(b: str, n: str) -> str:
    return f"({b} IS NOT NULL AND {n} IS NOT NULL AND NOT ({six(b)} AND {six(n)}))"


def clock_delay(t: str) -> str:
    a = clock_pair(f"{t}.base_arrival_time", f"{t}.new_arrival_time")
    d = clock_pair(f"{t}.base_departure_time", f"{t}.new_departure_time")
    return f"(CASE WHEN {a} IS NULL OR {d} IS NULL THEN NULL ELSE greatest({a}, {d}) END)"


def elapsed_delay(t: str) -> str:
    a = elapsed_pair(f"{t}.base_arrival_time", f"{t}.new_arrival_time")
    d = elapsed_pair(f"{t}.base_departure_time", f"{t}.new_departure_time")
    bad = (f"({bad_pair(f'{t}.base_arrival_time', f'{t}.new_arrival_time')} OR "
           f"{bad_pair(f'{t}.base_departure_time', f'{t}.new_departure_time')})")
    return f"(CASE WHEN {bad} THEN NULL ELSE greatest({a}, {d}) END)"


UTC_DAY = "CAST(date_trunc('day', {c} AT TIME ZONE 'UTC') AS DATE)"
UTC_DAY_START = "date_trunc('day', {c} AT TIME ZONE 'UTC')"
NOW_TEXT = "strftime(now() AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y')"
