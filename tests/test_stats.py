"""The ten statistics on a worked example, their laws, and the one-read form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse.operators import stats as S
from railpulse.operators.explode import stop_entries
from railpulse.operators.versions import keep_newer_versions
from railpulse.sources.tables import disruption_log
from tests.builders import UTC, log_frame, stop, version


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        version(1, "D1", "20190701T100000", "Signal", ("T1", "6601"),
                [stop("S1", "North"), stop("S2", "East")], dt.datetime(2019, 7, 1, 10, 0, 0, tzinfo=UTC)),
        version(2, "D1", "20190701T110000", "Signal", ("T1", "6601"),
                [stop("S1", "North")], dt.datetime(2019, 7, 1, 23, 59, 59, tzinfo=UTC)),
        version(3, "D2", "20190701T100000", "Storm", ("T2", "6601"),
                [stop("S1", "North"), stop("S3", "North")], dt.datetime(2019, 7, 2, 0, 0, 0, tzinfo=UTC)),
    ]
    return keep_newer_versions(log_frame(spark, rows))


def counts(df, *keys):
    return {tuple(r[k] for k in keys): r.number_disruption for r in df.collect()}


def test_worked_example(example):
    assert counts(S.statistic(example, "stop_stats"), "id") == {("S1",): 3, ("S2",): 1, ("S3",): 1}
    assert counts(S.statistic(example, "train_stats"), "id") == {("T1",): 2, ("T2",): 1}
    assert counts(S.statistic(example, "cause_stats"), "text") == {("Signal",): 2, ("Storm",): 1}
    sc = {(r.name, r.text): (r.number_disruption, r.id) for r in S.statistic(example, "stop_cause_stats").collect()}
    assert sc == {("North", "Signal"): (2, "S1"), ("East", "Signal"): (1, "S2"), ("North", "Storm"): (2, "S3")}
    st = {(r.name, r.train_name): (r.number_disruption, r.id, r.train_id)
          for r in S.statistic(example, "stop_train_stats").collect()}
    assert st == {("North", "6601"): (4, "S3", "T2"), ("East", "6601"): (1, "S2", "T1")}
    tc = {(r.train_name, r.text): (r.number_disruption, r.train_id)
          for r in S.statistic(example, "train_cause_stats").collect()}
    assert tc == {("6601", "Signal"): (2, "T1"), ("6601", "Storm"): (1, "T2")}
    stc = {(r.name, r.train_name, r.text): (r.number_disruption, r.id, r.train_id)
           for r in S.statistic(example, "stop_train_cause_stats").collect()}
    assert stc == {("North", "6601", "Signal"): (2, "S1", "T1"), ("East", "6601", "Signal"): (1, "S2", "T1"),
                   ("North", "6601", "Storm"): (2, "S3", "T2")}
    day1, day2 = dt.datetime(2019, 7, 1), dt.datetime(2019, 7, 2)
    assert counts(S.statistic(example, "stop_stats_daily"), "window_start", "id") == {
        (day1, "S1"): 2, (day1, "S2"): 1, (day2, "S1"): 1, (day2, "S3"): 1}
    assert counts(S.statistic(example, "train_stats_daily"), "window_start", "id") == {
        (day1, "T1"): 2, (day2, "T2"): 1}
    assert counts(S.statistic(example, "cause_stats_daily"), "window_start", "text") == {
        (day1, "Signal"): 2, (day2, "Storm"): 1}


def test_laws_on_stored_log(spark, sf_mid):
    versions = keep_newer_versions(disruption_log(spark, sf_mid))
    n_versions = versions.count()
    n_entries = stop_entries(versions).count()
    def total(name):
        return S.statistic(versions, name).agg(F.sum("number_disruption")).first()[0]
    for name in ("stop_stats", "stop_cause_stats", "stop_train_stats", "stop_train_cause_stats", "stop_stats_daily"):
        assert total(name) == n_entries, name
    for name in ("train_stats", "train_cause_stats", "train_stats_daily"):
        assert total(name) == n_versions, name
    with_message = versions.filter(F.col("message").isNotNull()).count()
    assert total("cause_stats") == with_message
    assert total("cause_stats_daily") == with_message


def test_one_read_form_equals_ten_queries(spark, sf_small):
    versions = keep_newer_versions(disruption_log(spark, sf_small))
    fixed = F.lit("t")
    one = S.all_stats(versions, fixed)
    ten = S.long_form({n: S.statistic(versions, n, fixed) for n in S.STATS})
    assert one.exceptAll(ten).count() == 0 and ten.exceptAll(one).count() == 0


def test_changelog_blocked_equals_single_and_ends_at_stat(spark, sf_small):
    versions = keep_newer_versions(disruption_log(spark, sf_small))
    whole = S.stop_stats_changelog(versions)
    for rows in (50, 333):
        assert whole.exceptAll(S.stop_stats_changelog(versions, rows_per_block=rows)).count() == 0
    last = (whole.groupBy("id").agg(F.max_by(F.struct("number_disruption", "name", "latitude", "longitude"),
                                             F.struct("seq", "stop_pos")).alias("l"))
            .select("id", "l.name", "l.latitude", "l.longitude", "l.number_disruption"))
    stat = S.statistic(versions, "stop_stats").drop("updated")
    assert last.select(*stat.columns).exceptAll(stat).count() == 0


def test_changelog_bounds_from_the_log_change_nothing(spark, sf_small):
    log = disruption_log(spark, sf_small)
    versions = keep_newer_versions(log)
    whole = S.stop_stats_changelog(versions)
    split = S.stop_stats_changelog(versions, rows_per_block=200, bounds_from=log)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
