"""Service and delay changes on hand-worked versions."""

from __future__ import annotations

import os

from railpulse.operators import service as S
from tests.builders import log_frame, stop, times, version


def call(sid, delay=None, arrival="delayed", departure="delayed", detour=False):
    late = None if delay is None else f"10{delay:02d}00"
    t = times("100000", "100000", late, late) | {"arrival_status": arrival, "departure_status": departure,
                                                 "is_detour": detour}
    return stop(sid, sid, t)


def versions(spark):
    return log_frame(spark, [
        version(0, "D1", stops=[call("A", 50), call("B", 1)]),  # replaced by the next version
        version(1, "D1", stops=[call("A", 5), call("B", 9, "deleted", "added"), call("A", 7, detour=True), call("C")]),
        version(2, "D2", stops=[call("A", 10), call("B", 4, "deleted", "deleted"), call(None, 3), call("B", 3)]),
        version(3, "D3", stops=[call("A")])])


def test_calls_per_stop(spark):
    rows = {r.stop_id: tuple(r)[1:] for r in S.stop_service_changes(versions(spark)).collect()}
    assert rows == {"A": (4, 0, 0, 0, 0, 1), "B": (3, 2, 1, 0, 1, 0), "C": (1, 0, 0, 0, 0, 0), None: (1, 0, 0, 0, 0, 0)}


def test_delay_changes_per_segment(spark):
    rows = {(r.from_stop, r.to_stop): tuple(r)[2:] for r in S.segment_delay_changes(versions(spark)).collect()}
    assert rows == {("A", "B"): (2, -1.0, 4, -6, 1), ("B", "A"): (1, -2.0, -2, -2, 0)}
