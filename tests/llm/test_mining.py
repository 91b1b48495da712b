"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railpulse.llm import mining

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string"


def plain_negatives(rows, is_anchor, percent=80):
    valid = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            valid[i] = min(valid.get(i, new), new)
    score = lambda a, b: sum(x * y for x, y in zip(valid[a][1], valid[b][1]))
    out = set()
    for a in filter(is_anchor, valid):
        ranked = sorted((-score(a, b), b) for b in valid if b != a)
        same = [r for r in ranked if valid[r[1]][0] == valid[a][0]][:5]
        other = [r for r in ranked if valid[r[1]][0] != valid[a][0]]
        for p, positive in same:
            fit = [r for r in other if percent * -p <= 100 * -r[0] <= 100 * -p][:5]
            out |= {(a, positive, n, negative, -p, -s) for n, (s, negative) in enumerate(fit, 1)}
    return out


def made_up_rows(seed, n, dims, labels):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(dims)] for _ in range(labels)]
    rows = []
    for i in range(n):
        label = rng.choice([0, *range(labels)])
        rows.append((i * 3, label, [c + rng.gauss(0, 0.2) for c in rng.choice([centres[label], centres[0]])]))
    copies = [(i + 1, label, v) for i, label, v in rows[:40]] + [(i + 1, (label + 1) % labels, v) for i, label, v in rows[40:60]]
    odd = [(5000, None, [0.1] * dims), (5001, 1, None), (5002, 1, [None] * dims), (5003, 1, [float("nan")] * dims),
           (5004, 1, [float("inf")] * dims), (5006, 1, []), (5007, 99, [0.5] * dims), (5010, 2, [-1.5, 2.0]), (None, 1, [0.1] * dims)]
    return rows + copies + odd


@pytest.mark.parametrize("seed, dims, labels, block", [(1, 8, 4, 16), (2, 3, 2, 512), (3, 1, 3, 5)])
def test_negatives_match_all_pairs(spark, monkeypatch, seed, dims, labels, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "PACK_ANCHORS", 25)
    rows = made_up_rows(seed, 400, dims, labels)
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[7:9]], SCHEMA)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 20
    assert set(found) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = mining.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        steps = np.abs(np.diff(cells[sorted(range(len(keys)), key=keys.__getitem__)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_zone_maps_leave_out_far_blocks(spark):
    rows = [(i, i % 2, [10.0 * (i % 3), 1.0 - i % 3]) for i in range(300)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    made, dims = mining.blocks(mining.vectors(table, "vec_id", "label", "embedding", F.col("vec_id") == 2), 5)
    pack = mining._packs(mining.anchors(made, dims).withColumn("windows", F.expr(
        "array(struct(0L AS tag, seed AS low, double('inf') AS high))"))).toArrow()
    asking = mining._Pack(pack, dims, True)
    needed = [len(asking.windows(b)) for b in made.toArrow().to_pylist()]
    assert 0 < sum(needed) < len(needed)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
