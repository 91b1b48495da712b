"""The stop register on hand-worked entries."""

from __future__ import annotations

from railpulse.operators.quality import stop_register
from tests.builders import log_frame, stop, version


def register(spark, *stop_lists):
    rows = [version(i, f"D{i}", stops=stops) for i, stops in enumerate(stop_lists)]
    return {r.stop_id: r for r in stop_register(log_frame(spark, rows)).collect()}


def test_usual_name_and_place_are_chosen_apart(spark):
    got = register(spark, [stop("A", "old", lat="48.10", lon="2.3"), stop("A", "new", lat="49", lon="2.3")],
                   [stop("A", "new", lat="48.1", lon="+2.30"), stop(None, "nowhere")], [stop("A", None, lat="47", lon="181")])
    assert list(got) == ["A"]
    assert tuple(got["A"])[1:4] == ("new", 48.1, 2.3)
    assert (got["A"].last_seen - got["A"].first_seen).total_seconds() == 120


def test_ties_and_stops_without_any_value(spark):
    got = register(spark, [stop("A", "b", lat="2", lon="9"), stop("A", "a", lat="2", lon="-9"), stop("A", "B", lat="10", lon="0")],
                   [stop("B", None, lat="x", lon="1"), stop("B", None, lat=None, lon="1"), stop("C", "", lat="-0", lon="0")])
    assert tuple(got["A"])[1:4] == ("B", 2.0, -9.0)
    assert tuple(got["B"])[1:4] == (None, None, None)
    assert tuple(got["C"])[1:4] == ("", 0.0, 0.0)
    assert register(spark) == {} == register(spark, [])
