"""The ten statistics and the stop-entry views, over the stored raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import explode as X
from railpulse.operators.stats import STATS, statistic
from railpulse.plans.sql_common import NOW_TEXT, STOP_ENTRIES_CTE, UTC_DAY_START
from railpulse.plans.unique_log import accepted_versions
from railpulse.session import checkpoint_root


STAT_DOCS = {
    "stop_stats": "Stop entries per stop id, with the stop's latest name and coordinates.",
    "train_stats": "Accepted versions per train id, with the latest train number.",
    "cause_stats": "Accepted versions per exact customer message (the cause).",
    "stop_cause_stats": "Stop entries per (stop name, message), with the latest stop id and coordinates.",
    "stop_train_stats": "Stop entries per (stop name, train number), with the latest stop and train ids.",
    "train_cause_stats": "Accepted versions per (train number, message), with the latest train id.",
    "stop_train_cause_stats": "Stop entries per (stop name, train number, message), with latest ids and coordinates.",
    "stop_stats_daily": "Stop entries per UTC ingest day and stop id.",
    "train_stats_daily": "Accepted versions per UTC ingest day and train id.",
    "cause_stats_daily": "Accepted versions per UTC ingest day and exact message.",
}


def _stat(name: str):
    fields = X.STOP_IDENTITY if STATS[name].grain == "stop" else None

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return statistic(accepted_versions(spark, base_dir, fields), name)
    run.__name__ = name
    run.__doc__ = STAT_DOCS[name]
    return run


stop_stats = _stat("stop_stats")
train_stats = _stat("train_stats")
cause_stats = _stat("cause_stats")
stop_cause_stats = _stat("stop_cause_stats")
stop_train_stats = _stat("stop_train_stats")
train_cause_stats = _stat("train_cause_stats")
stop_train_cause_stats = _stat("stop_train_cause_stats")
stop_stats_daily = _stat("stop_stats_daily")
train_stats_daily = _stat("train_stats_daily")
cause_stats_daily = _stat("cause_stats_daily")


def explode_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stop entry of every accepted version: identity and coordinates."""
    return X.explode_stops(accepted_versions(spark, base_dir, X.STOP_IDENTITY))


def explode_stop_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop entries with their version's disruption id, update time and message."""
    return X.explode_stop_messages(accepted_versions(spark, base_dir, X.STOP_IDENTITY))


def explode_stop_trains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop entries with disruption id, update time, message and train."""
    return X.explode_stop_trains(accepted_versions(spark, base_dir, X.STOP_IDENTITY))


# Equivalent SQL (DuckDB) for the statistics and stop-entry views; tests compare the two.


def _stat_sql(source: str, keys: dict[str, str], latest: dict[str, str], order: str, columns: list[str],
              daily: bool = False, where: str = "TRUE") -> str:
    group = [f"{src} AS {out}" for out, src in keys.items()]
    if daily:
        group.insert(0, UTC_DAY_START.format(c="ingest_ts") + " AS window_start")
    pick = ", ".join(f"{out} := {src}" for out, src in latest.items())
    last = f", arg_max(struct_pack({pick}), {order}) AS l" if latest else ""
    names = [g.split(" AS ")[-1] for g in group]
    inner = (f"SELECT {', '.join(group)}, count(*) AS number_disruption{last} "
             f"FROM {source} WHERE {where} GROUP BY ALL")
    outer = []
    for c in columns:
        if c == "window_end":
            outer.append("window_start + INTERVAL 1 DAY AS window_end")
        elif c == "updated":
            outer.append(f"{NOW_TEXT} AS updated")
        elif c in latest:
            outer.append(f"l.{c} AS {c}")
        else:
            outer.append(c)
    assert all(n in columns for n in names)
    return f"WITH {STOP_ENTRIES_CTE}\nSELECT {', '.join(outer)} FROM ({inner}) q"


_STOP_ORDER = "(seq::HUGEINT * 100000 + stop_pos)"
_VERSION_ORDER = "seq"
_STOP_LATEST = {"name": "stop_name", "latitude": "latitude", "longitude": "longitude"}

STOP_STATS_SQL = _stat_sql("entries", {"id": "stop_id"}, _STOP_LATEST, _STOP_ORDER,
                           ["id", "name", "latitude", "longitude", "number_disruption", "updated"])
TRAIN_STATS_SQL = _stat_sql("accepted", {"id": "train.id"}, {"name": "train.name"}, _VERSION_ORDER,
                            ["id", "name", "number_disruption", "updated"])
CAUSE_STATS_SQL = _stat_sql("accepted", {"text": "message"}, {}, _VERSION_ORDER,
                            ["text", "number_disruption", "updated"], where="message IS NOT NULL")
STOP_CAUSE_STATS_SQL = _stat_sql(
    "entries", {"name": "stop_name", "text": "message"},
    {"id": "stop_id", "latitude": "latitude", "longitude": "longitude"}, _STOP_ORDER,
    ["id", "name", "latitude", "longitude", "text", "number_disruption", "updated"])
STOP_TRAIN_STATS_SQL = _stat_sql(
    "entries", {"name": "stop_name", "train_name": "train_name"},
    {"id": "stop_id", "latitude": "latitude", "longitude": "longitude", "train_id": "train_id"}, _STOP_ORDER,
    ["id", "name", "latitude", "longitude", "train_id", "train_name", "number_disruption", "updated"])
TRAIN_CAUSE_STATS_SQL = _stat_sql(
    "accepted", {"train_name": "train.name", "text": "message"}, {"train_id": "train.id"}, _VERSION_ORDER,
    ["train_id", "train_name", "text", "number_disruption", "updated"])
STOP_TRAIN_CAUSE_STATS_SQL = _stat_sql(
    "entries", {"name": "stop_name", "train_name": "train_name", "text": "message"},
    {"id": "stop_id", "latitude": "latitude", "longitude": "longitude", "train_id": "train_id"}, _STOP_ORDER,
    ["id", "name", "latitude", "longitude", "text", "train_id", "train_name", "number_disruption", "updated"])
STOP_STATS_DAILY_SQL = _stat_sql(
    "entries", {"id": "stop_id"}, _STOP_LATEST, _STOP_ORDER,
    ["window_start", "window_end", "id", "name", "latitude", "longitude", "number_disruption", "updated"],
    daily=True)
TRAIN_STATS_DAILY_SQL = _stat_sql(
    "accepted", {"id": "train.id"}, {"name": "train.name"}, _VERSION_ORDER,
    ["window_start", "window_end", "id", "name", "number_disruption", "updated"], daily=True)
CAUSE_STATS_DAILY_SQL = _stat_sql(
    "accepted", {"text": "message"}, {}, _VERSION_ORDER,
    ["window_start", "window_end", "text", "number_disruption", "updated"], daily=True,
    where="message IS NOT NULL")

EXPLODE_STOPS_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, stop_pos, stop_id, stop_name, latitude, longitude FROM entries"""
EXPLODE_STOP_MESSAGES_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, stop_pos, disruption_id, stop_id, stop_name, latitude, longitude, updated_at, message FROM entries"""
EXPLODE_STOP_TRAINS_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, stop_pos, disruption_id, stop_id, stop_name, latitude, longitude, updated_at, message,
       train_id, train_name FROM entries"""


def all_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten statistics from one read of the unique log, in long form."""
    from railpulse.operators.stats import all_stats as compute
    checkpoint_root(spark)
    return compute(accepted_versions(spark, base_dir, X.STOP_IDENTITY).checkpoint())


def stats_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The update stream of the stop statistic, one row per stop entry."""
    from railpulse.operators.stats import stop_stats_changelog
    from railpulse.sources.tables import disruption_log
    return stop_stats_changelog(accepted_versions(spark, base_dir, X.STOP_IDENTITY),
                                bounds_from=disruption_log(spark, base_dir))


STATS_CHANGELOG_SQL = f"""WITH {STOP_ENTRIES_CTE}
SELECT seq, stop_pos, stop_id AS id, stop_name AS name, latitude, longitude,
       count(*) OVER (PARTITION BY stop_id ORDER BY seq, stop_pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number_disruption
FROM entries"""


def _long_sql() -> str:
    """The ten statistics' SQL in the long form of ``all_stats``."""
    from railpulse.operators.stats import LONG_COLUMNS, STATS as SPECS
    parts = []
    for name, spec in SPECS.items():
        sql = globals()[f"{name.upper()}_SQL"]
        cols = [f"'{name}' AS statistic"]
        for c in LONG_COLUMNS[1:]:
            if c in spec.columns:
                cols.append(c)
            elif c in ("window_start", "window_end"):
                cols.append(f"CAST(NULL AS TIMESTAMP) AS {c}")
            elif c == "number_disruption":
                cols.append(c)
            else:
                cols.append(f"CAST(NULL AS VARCHAR) AS {c}")
        parts.append(f"SELECT {', '.join(cols)} FROM ({sql}) q_{name}")
    return "\nUNION ALL\n".join(parts)


ALL_STATS_SQL = _long_sql()
