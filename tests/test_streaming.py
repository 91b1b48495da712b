"""Streaming forms equal their batch forms, across batch sizes and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railpulse.operators.delays import delay_report
from railpulse.operators.stats import STATS, statistic
from railpulse.operators.versions import keep_newer_versions
from railpulse.session import scratch_path
from railpulse.sources.tables import disruption_log
from railpulse.streaming.upsert import current_table, upsert_batch
from railpulse.streaming.versions import passing_mask
from tests.builders import log_frame, version


def same(a, b, drop=("updated",)):
    cols = [c for c in a.columns if c not in drop]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_passing_mask_carries_state():
    nan = float("nan")
    mask, valid, newest = passing_mask([5.0, 5.0, 7.0, nan, 6.0], False, False, nan)
    assert list(mask) == [True, False, True, False, False] and valid and newest == 7.0
    mask, valid, newest = passing_mask([7.0, 8.0], True, True, 7.0)
    assert list(mask) == [False, True] and newest == 8.0
    mask, valid, _ = passing_mask([nan, 9.0], False, False, nan)
    assert list(mask) == [True, False] and not valid


def test_upsert_computes_a_batch_once(spark):
    # Made-up versions.
    log = log_frame(spark, [version(i, f"D{i}") for i in range(30)])
    root, read = scratch_path(spark, "test_upsert_once"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    upsert_batch(spark, log, 0, root, ["stop_stats"])
    upsert_batch(spark, log.mapInArrow(counted, log.schema), 1, root, ["stop_stats"])
    assert read.value == 30
    assert [r.number_disruption for r in current_table(spark, root, "stop_stats").collect()] == [60]


def test_upsert_replay_is_a_no_op(spark, sf_small):
    accepted = keep_newer_versions(disruption_log(spark, sf_small))
    root = scratch_path(spark, "test_upsert")
    halves = accepted.randomSplit([0.5, 0.5], seed=7)
    upsert_batch(spark, halves[0], 0, root, ["stop_stats", "cause_stats_daily"])
    upsert_batch(spark, halves[1], 1, root, ["stop_stats", "cause_stats_daily"])
    before = current_table(spark, root, "stop_stats", F.lit("t")).collect()
    upsert_batch(spark, halves[1], 1, root, ["stop_stats", "cause_stats_daily"])
    after = current_table(spark, root, "stop_stats", F.lit("t")).collect()
    assert sorted(before) == sorted(after)
    expected = statistic(accepted, "stop_stats", F.lit("t"))
    assert same(current_table(spark, root, "stop_stats", F.lit("t")), expected)
    assert same(current_table(spark, root, "cause_stats_daily", F.lit("t")),
                statistic(accepted, "cause_stats_daily", F.lit("t")))


def test_upsert_of_all_ten_statistics(spark, sf_small):
    accepted = keep_newer_versions(disruption_log(spark, sf_small))
    root = scratch_path(spark, "test_upsert_all")
    names = list(STATS)
    cut = F.col("seq") < 170_990_000_000_000_000
    upsert_batch(spark, accepted.filter(cut), 0, root, names)
    upsert_batch(spark, accepted.filter(~cut), 1, root, names)
    for name in names:
        assert same(current_table(spark, root, name, F.lit("t")), statistic(accepted, name, F.lit("t"))), name
