"""Approximate aggregates against exact counts, graph results against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.operators import sketches as K
from railpulse.operators.explode import stop_entries
from railpulse.operators.graph import connected_components, stationary_rank
from railpulse.operators.delays import stop_delays
from railpulse.operators.versions import keep_newer_versions
from railpulse.plans import network
from railpulse.sources.tables import disruption_log


@pytest.fixture(scope="module")
def versions(spark, sf_mid):
    return keep_newer_versions(disruption_log(spark, sf_mid)).persist()


def test_distinct_trains_within_bounds(spark, versions):
    exact = (stop_entries(versions).filter(F.col("stop_id").isNotNull())
             .groupBy(F.to_date("ingest_ts").alias("day"), "stop_id")
             .agg(F.count_distinct("train_id").alias("exact")))
    got = K.approx_distinct_trains_per_stop_daily(versions)
    rows = got.join(exact, ["day", "stop_id"], "full").collect()
    assert rows and all(r.exact is not None and r.distinct_trains is not None for r in rows)
    for r in rows:
        bound = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.distinct_trains - r.exact) <= bound


def test_quantiles_are_near_rank(spark, versions):
    d = stop_delays(versions, "elapsed").filter(F.col("delay").isNotNull())
    by_stop = defaultdict(list)
    for r in d.select("stop_id", "delay").collect():
        by_stop[r.stop_id].append(r.delay)
    for r in K.approx_delay_quantiles_by_stop(versions).collect():
        values = sorted(by_stop[r.stop_id])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_heavy_hitters_exact_threshold(spark, versions):
    msgs = Counter(r.message for r in versions.select("message").collect() if r.message is not None)
    total = sum(msgs.values())
    got = {r.text: r.versions for r in K.heavy_hitter_messages(versions).collect()}
    assert set(got) == {m for m, c in msgs.items() if c >= 0.01 * total}
    assert all(got[m] == msgs[m] for m in got)


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    # A long path (many label-propagation rounds), a small cycle and a lone node.
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    cycle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1")]
    nodes = sorted({n for e in path + cycle for n in e} | {"lone"})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(path + cycle, "u string, v string"))
    want = _brute_components(nodes, path + cycle)
    assert {r.node: (r.component, r.size) for r in got.collect()} == want


def test_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0),
             ("b", "b", 1.0)]
    got = {r.node: r.rank for r in stationary_rank(
        spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-8


def test_components_of_the_stored_network(spark, sf_small):
    got = network.stop_link_components(spark, sf_small).collect()
    versions = keep_newer_versions(disruption_log(spark, sf_small))
    nodes = {r.stop_id for r in stop_entries(versions).select("stop_id").collect() if r.stop_id is not None}
    edges = []
    for r in versions.select("stops").collect():
        ids = [s.id for s in r.stops]
        edges += [(a, b) for a, b in zip(ids, ids[1:]) if a is not None and b is not None]
    want = _brute_components(sorted(nodes), edges)
    assert {r.stop_id: (r.component, r.size) for r in got} == want
