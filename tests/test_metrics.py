"""Stage metrics keep every micro-batch; backfill periods on made-up slices."""

from __future__ import annotations

import json

from railpulse.operators.feed_health import backfill_plan


def test_backfill_covers_holes_only(spark):
    at = lambda minute: f"20240304T00{minute:02d}00"
    good, full = json.dumps({"disruptions": []}), json.dumps({"disruptions": [{}] * 3})
    slices = [(0, 2, 500, None), (0, 2, 200, good), (2, 4, 503, None), (2, 4, 200, "<html>"), (3, 4, 200, good),
              (6, 8, 200, full), (8, 10, 200, good), (9, 9, 200, good), (10, 12, None, None), (11, 14, None, None)]
    rows = [(i, at(a), at(b), None, status, body) for i, (a, b, status, body) in enumerate(slices)]
    responses = spark.createDataFrame(rows, "response_id long, since string, until string, requested_at timestamp, "
                                            "http_status int, body string")
    for rows_per_block in (None, 2):
        got = sorted(tuple(r) for r in backfill_plan(responses, cap=3, rows_per_block=rows_per_block).collect())
        assert got == [(at(2), at(3), 2), (at(4), at(8), 1), (at(10), at(14), 2)]
    assert backfill_plan(responses.filter("false")).count() == 0
