"""Changes over time on hand-worked versions, in one block and in many."""

from __future__ import annotations

import datetime as dt

import pytest
from railpulse.operators.stats import STATS, all_stats_changes, statistic
from railpulse.operators.versions import keep_newer_versions
from railpulse.sources.tables import disruption_log
from tests.builders import  stop, times


def late(sid, minutes):
    return stop(sid, sid, times("100000", "100000", f"10{minutes:02d}00", f"10{minutes:02d}00"))


def test_last_change_of_each_key_is_the_statistic(spark, sf_small):
    from pyspark.sql import functions as F
    accepted = keep_newer_versions(disruption_log(spark, sf_small)).persist()
    changes = all_stats_changes(accepted, rows_per_block=400).persist()
    for name, spec in STATS.items():
        columns = [c for c in spec.columns if c != "updated"]
        last = (changes.filter(F.col("statistic") == name).groupBy("key")
                .agg(F.max_by(F.struct(*columns), F.struct("seq", "stop_pos")).alias("v")).select("v.*"))
        want = statistic(accepted, name).select(*columns)
        assert last.exceptAll(want).count() == 0 and last.count() == want.count() > 0, name


def test_changes_are_made_after_the_shuffle(spark, sf_small):
    """Versions are dealt to tasks, not the thirty changes that each of them gives."""
    changes = all_stats_changes(disruption_log(spark, sf_small), rows_per_block=100)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan.split("Generate inline")[0]
