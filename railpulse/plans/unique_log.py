"""The version filter and what reads its decisions, over the stored raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import versions as V
from railpulse.operators.explode import narrow_stops, timed_stops
from railpulse.plans.sql_common import ACCEPTED_VERSIONS_CTE
from railpulse.sources.tables import disruption_log


def accepted_versions(spark: SparkSession, base_dir: str, stop_fields: tuple[str, ...] | None = None) -> DataFrame:
    """The unique log: accepted versions of the raw log.

    ``stop_fields`` keeps only those fields of each stop and the train's id and name, so that
    the scan and the version filter's shuffle carry nothing a query does not read.
    """
    log = disruption_log(spark, base_dir)
    if stop_fields is not None:
        # Left whole, the train would lose one of these fields when Catalyst prunes it through the filter's join.
        train = F.struct(F.col("train.id").alias("id"), F.col("train.name").alias("name"))
        log = narrow_stops(log, stop_fields).withColumn("train", F.when(F.col("train").isNotNull(), train))
    return V.keep_newer_versions(log)


def timed_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unique log with only what delays need of each stop: its id and clock times."""
    return V.keep_newer_versions(timed_stops(disruption_log(spark, base_dir)))


def version_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw-log row with whether the version filter passes it and why."""
    return V.version_verdicts(disruption_log(spark, base_dir))


def blocked_disruption_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids whose first version has a malformed time, so that every later version is dropped."""
    return V.blocked_disruption_ids(disruption_log(spark, base_dir))


def disruption_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id: versions received and accepted, accepted update-time span, ingest span."""
    return V.disruption_version_history(disruption_log(spark, base_dir))


def current_disruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last accepted version of every disruption id."""
    return V.current_disruptions(accepted_versions(spark, base_dir))


def require_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted versions with a message (the input of the cause statistics)."""
    return V.require_message(accepted_versions(spark, base_dir)).select("seq", "id", "message")


# Equivalent SQL (DuckDB); tests compare each query with it.
KEEP_NEWER_VERSIONS_SQL = f"WITH {ACCEPTED_VERSIONS_CTE}\nSELECT * FROM accepted"

VERSION_VERDICTS_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT seq, id, reason IN ('first', 'newer') AS passed, reason FROM verdicts
UNION ALL
SELECT seq, id, FALSE AS passed, 'null_id' AS reason FROM disruption_log WHERE id IS NULL"""

BLOCKED_DISRUPTION_IDS_SQL = """
SELECT id, min(seq) AS first_seq, arg_min(struct_pack(u := updated_at), seq).u AS first_updated_at,
       count(*) - 1 AS blocked_rows
FROM disruption_log WHERE id IS NOT NULL
GROUP BY id
HAVING NOT coalesce(arg_min(struct_pack(ok := regexp_full_match(updated_at, '[0-9]{8}T[0-9]{6}')
                                   AND try_strptime(updated_at, '%Y%m%dT%H%M%S') IS NOT NULL), seq).ok, FALSE)"""

DISRUPTION_VERSION_HISTORY_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT id, count(*) AS received, count(*) FILTER (WHERE reason IN ('first', 'newer')) AS accepted,
       arg_min(struct_pack(u := updated_at), seq) FILTER (WHERE reason IN ('first', 'newer')).u AS first_updated_at,
       arg_max(struct_pack(u := updated_at), seq) FILTER (WHERE reason IN ('first', 'newer')).u AS last_updated_at,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM verdicts GROUP BY id"""

REQUIRE_MESSAGE_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT seq, id, message FROM accepted WHERE message IS NOT NULL"""

CURRENT_DISRUPTIONS_SQL = f"""WITH {ACCEPTED_VERSIONS_CTE}
SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""
