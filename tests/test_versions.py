"""The version filter: passes the first version, then strictly newer valid ones."""

from __future__ import annotations

from railpulse.operators import versions as V
from tests.builders import log_frame, version

# (seq, id, updated_at, passed, reason)
RULES = [
    (1, "A", "20190701T100000", True, "first"),
    (2, "A", "20190701T100000", False, "equal"),
    (3, "A", "20190701T110000", True, "newer"),
    (4, "A", "20190701T103000", False, "older"),
    (5, "A", "20190701T104500", False, "older"),
    (6, "A", "bad", False, "malformed"),
    (7, "A", "20190701T120000", True, "newer"),
    (8, "B", "bad", True, "first"),
    (9, "B", "20190701T100000", False, "blocked"),
    (10, "B", "20190701T110000", False, "blocked"),
    (11, None, "20190701T110000", False, "null_id"),
    (12, "C", None, True, "first"),
    (13, "C", "20190701T110000", False, "blocked"),
    (14, "D", "20190701T100000", True, "first"),
    (15, "D", "20190732T100000", False, "malformed"),
    (16, "D", "20190701T250000", False, "malformed"),
    (17, "D", "2019-07-01T11:00:00", False, "malformed"),
    (18, "D", "", False, "malformed"),
    (19, "D", "20190701t110000", False, "malformed"),
    (20, "D", None, False, "malformed"),
    (21, "D", "20190701T100001", True, "newer"),
]


def _log(spark):
    return log_frame(spark, [version(s, i, u) for s, i, u, _, _ in RULES])


def test_verdicts_follow_the_rules(spark):
    got = {r.seq: (r.passed, r.reason) for r in V.version_verdicts(_log(spark)).collect()}
    assert got == {s: (p, r) for s, _, _, p, r in RULES}


def test_blocked_path_matches_single_window(spark):
    log = _log(spark)
    whole = {r.seq: r.reason for r in V.mark_versions(log).collect()}
    for block_rows in (1, 2, 3, 5):
        split = {r.seq: r.reason for r in V.mark_versions(log, rows_per_block=block_rows).collect()}
        assert split == whole


def test_keep_newer_versions_is_idempotent(spark, sf_small):
    from railpulse.sources.tables import disruption_log
    once = V.keep_newer_versions(disruption_log(spark, sf_small))
    twice = V.keep_newer_versions(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_current_disruptions_holds_last_accepted(spark):
    cur = {r.id: r.seq for r in V.current_disruptions(V.keep_newer_versions(_log(spark))).collect()}
    assert cur == {"A": 7, "B": 8, "C": 12, "D": 21}


def test_blocked_ids_report(spark):
    rows = {r.id: (r.first_seq, r.first_updated_at, r.blocked_rows)
            for r in V.blocked_disruption_ids(_log(spark)).collect()}
    assert rows == {"B": (8, "bad", 2), "C": (12, None, 1)}


def test_blocks_of_a_large_log_stay_small(spark, monkeypatch):
    from railpulse.operators import scan
    log = _log(spark)
    monkeypatch.setattr(scan, "input_bytes", lambda df: 2 ** 30)
    assert scan.block_count(log, None) >= 64


def test_whole_rows_in_given_partitions_are_shuffled_once_and_keep_repeats(spark):
    log = spark.createDataFrame([(1, "A", "x"), (1, "A", "x"), (2, "A", "y"), (2, "B", "z")], "seq long, id string, message string")
    passed = log.filter("message <> 'y'").select("seq", "id")
    found = V.whole_rows(log, passed, 3)
    assert found.rdd.getNumPartitions() == 3
    assert sorted(r.message for r in found.collect()) == ["x", "x", "z"]
    assert sorted(found.collect()) == sorted(V.whole_rows(log, passed).collect())


def test_stop_entries_keep_both_train_fields_through_the_filter(spark, tmp_path):
    from railpulse.plans.statistics import explode_stop_trains
    log_frame(spark, [version(1, "A", "20240304T000000")]).write.parquet(f"{tmp_path}/disruption_log.parquet")
    assert {(r.train_id is not None, r.train_name is not None) for r in explode_stop_trains(spark, str(tmp_path)).collect()} == {(True, True)}
