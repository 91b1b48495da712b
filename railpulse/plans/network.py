"""Network queries: connected parts and stationary rank of the disrupted stop graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.explode import STOP_IDENTITY, explode_stops
from railpulse.operators.graph import connected_components, stationary_rank
from railpulse.operators.quality import segment_rows, segment_stats
from railpulse.plans.sql_common import STOP_ENTRIES_CTE
from railpulse.plans.unique_log import accepted_versions
from railpulse.session import checkpoint_root


def stop_link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop id with the least stop id reachable through segments, and the part's size."""
    checkpoint_root(spark)
    versions = accepted_versions(spark, base_dir, STOP_IDENTITY)
    nodes = explode_stops(versions).filter(F.col("stop_id").isNotNull()).select(F.col("stop_id").alias("node"))
    pairs = segment_rows(versions).select(F.col("from_stop").alias("u"), F.col("to_stop").alias("v")).distinct()
    return connected_components(nodes, pairs).select(F.col("node").alias("stop_id"), "component", "size")


def stop_network_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stationary rank of stops over segments weighted by their disruption counts."""
    checkpoint_root(spark)
    seg = segment_stats(accepted_versions(spark, base_dir, STOP_IDENTITY))
    edges = seg.select(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"),
                       F.col("number_disruption").cast("double").alias("weight"))
    return stationary_rank(edges).select(F.col("node").alias("stop_id"), "rank")


# Equivalent SQL (DuckDB); tests compare the query with it.  Every node walks the
# undirected segment graph; its component is the least node it reaches.
STOP_LINK_COMPONENTS_SQL = f"""WITH RECURSIVE {STOP_ENTRIES_CTE},
seg AS (
  SELECT stop_id AS u, lead(stop_id) OVER (PARTITION BY seq ORDER BY stop_pos) AS v,
         lead(stop_pos) OVER (PARTITION BY seq ORDER BY stop_pos) AS next_pos
  FROM entries),
edges AS (
  SELECT DISTINCT u, v FROM seg WHERE next_pos IS NOT NULL AND u IS NOT NULL AND v IS NOT NULL AND u <> v
  UNION SELECT DISTINCT v, u FROM seg WHERE next_pos IS NOT NULL AND u IS NOT NULL AND v IS NOT NULL AND u <> v),
nodes AS (SELECT DISTINCT stop_id AS node FROM entries WHERE stop_id IS NOT NULL),
walk(node, reached) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, e.v FROM walk w JOIN edges e ON e.u = w.reached),
comp AS (SELECT node, min(reached) AS component FROM walk GROUP BY node)
SELECT node AS stop_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
