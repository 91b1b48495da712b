"""Delay arithmetic in both modes, and the report's parallel arrays."""

from __future__ import annotations

import pytest

from railpulse.operators import delays as D
from tests.builders import log_frame, stop, times, version

# (base arrival, new arrival, base departure, new departure, clock, elapsed)
TABLE = [
    ("100000", "101000", "100200", "101700", 15, 15),
    ("100000", "102000", "100200", "101200", 20, 20),
    ("100000", "111500", "100200", "111700", 15, 75),
    ("100000", "110000", "100200", "110200", 0, 60),
    ("100000", "105500", "100200", "110700", 55, 65),
    ("115500", "120500", "115700", "120700", -50, 10),
    ("125500", "130500", "125700", "130700", 10, 10),
    ("235500", "000500", "235700", "000700", -50, 10),
    ("100000", "095830", "100200", "100030", -1, -1),
    ("100000", "100059", "100200", "100259", 0, 0),
    ("100000", None, "100200", "095700", 0, -5),
    (None, None, None, None, 0, None),
]


@pytest.fixture(scope="module")
def table_log(spark):
    rows = [version(i + 1, f"D{i}", stops=[stop("S1", "North", times(bd=bd, ba=ba, nd=nd, na=na))])
            for i, (ba, na, bd, nd, _, _) in enumerate(TABLE)]
    return log_frame(spark, rows)


def test_clock_mode(spark, table_log):
    got = {r.seq: r.delay for r in D.stop_delays(table_log, "clock").collect()}
    assert got == {i + 1: row[4] for i, row in enumerate(TABLE)}


def test_elapsed_mode(spark, table_log):
    got = {r.seq: r.delay for r in D.stop_delays(table_log, "elapsed").collect()}
    assert got == {i + 1: row[5] for i, row in enumerate(TABLE)}


def test_unparseable_pair_shortens_the_clock_report(spark):
    stops = [stop("S1", "A", times("100200", "100000", "101700", "101000", cause="c1")),
             stop("S2", "B", times("100200", "bad", "101700", "101000", cause="c2")),
             stop("S3", "C", times("100200", "100000", "101200", "102000", cause=None)),
             stop("S4", "D", times("2405", None, None, None, cause="c4"))]
    log = log_frame(spark, [version(1, "X", stops=stops)])
    clock = D.delay_report(log, "clock").first()
    assert [s.id for s in clock.stops] == ["S1", "S2", "S3", "S4"]
    assert clock.delays == ["15", "20", "0"]
    assert clock.causes == ["c1", "c2", None, "c4"]
    assert clock.status is None
    elapsed = D.delay_report(log, "elapsed").first()
    assert elapsed.delays == ["15", None, "20", None]


def test_report_needs_no_shuffle(spark, table_log):
    plan = D.delay_report(table_log)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
