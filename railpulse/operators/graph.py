"""Graph analytics over the disrupted network of consecutive stops.

Both algorithms are iterative DataFrame jobs.  The loop on the driver only reads one
number per round (changed edges, rank movement); the data stays distributed.  Every
few rounds the working table is checkpointed into the shared checkpoint folder,
which bounds the lineage a lost executor would have to recompute.

* Connected components: alternating large-star and small-star rounds (Kiveris,
  Lattanzi, Mirrokni, Rastogi, Vassilvitskii, "Connected Components in MapReduce
  and Beyond", SoCC 2014), which converge in O(log^2 n) rounds even on long paths,
  where label propagation needs as many rounds as the diameter.
* Stationary rank: power iteration of the damped random walk over weighted directed
  edges; nodes without out-edges spread their rank uniformly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Undirected edges as both directed pairs (u, v), without self loops or repeats."""
    both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = edges.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = edges.filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    out = (smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(m.select("u", F.col("m").alias("v"))))
    return _symmetric(out)


def connected_components(nodes: DataFrame, pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node``, ``component`` (least node reachable), ``size`` for every node.

    ``nodes`` has a column ``node``; ``pairs`` has ``u`` and ``v`` (undirected edges).
    """
    # Each round reads its input twice (edges and their mirror), so the plan would
    # double per round; a reliable checkpoint per round keeps it to one round.
    edges = _symmetric(pairs).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint()
        changed = nxt.exceptAll(edges).count() + edges.exceptAll(nxt).count()
        edges = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    star = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    labelled = (nodes.select("node").distinct()
                .join(star.withColumnRenamed("u", "node"), "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def stationary_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                    max_rounds: int = 500) -> DataFrame:
    """``node``, ``rank``: the damped random walk's stationary vector (ranks sum to 1).

    ``edges`` has ``src``, ``dst`` and a positive ``weight``; nodes are all endpoints.
    """
    edges = edges.checkpoint()
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct().checkpoint())
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    moves = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
             .join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
             .checkpoint())
    rank = nodes.withColumn("rank", F.lit(1.0 / max(1, n))).persist()
    if n == 0:
        return rank
    for round_no in range(1, max_rounds + 1):
        flow = (moves.join(rank.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        kept = flow.agg(F.sum("_in")).first()[0] or 0.0
        spread = (1.0 - damping) / n + damping * (1.0 - kept) / n
        nxt = (nodes.join(flow, "node", "left")
               .select("node", (F.lit(spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        nxt = nxt.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else nxt.persist()
        delta = (nxt.join(rank.withColumnRenamed("rank", "_old"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        rank.unpersist()
        rank = nxt
        if delta < tolerance:
            return rank
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
