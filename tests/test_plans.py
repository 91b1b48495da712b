"""Plan checks: batch queries stay in the JVM, scans are pruned, the skew-safe scan shuffles once."""

from __future__ import annotations

import pytest

from railpulse.operators.versions import mark_versions
from railpulse.plans import delays, log, statistics
from railpulse.sources.tables import disruption_log


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stop_stats_scan_reads_no_times(spark, sf_small):
    text = plan_text(statistics.stop_stats(spark, sf_small))
    assert "times:" not in text and "base_arrival_time" not in text


def test_blocked_version_filter_shuffles_rows_once(spark, sf_small):
    log = disruption_log(spark, sf_small).select("seq", "id", "updated_at", "stops")
    marked = mark_versions(log, rows_per_block=100)
    marked.write.format("noop").mode("overwrite").save()
    lines = plan_text(marked).splitlines()
    wide_scans = [ln for ln in lines if "FileScan" in ln and "stops" in ln]
    assert len(wide_scans) == 1
    # Exchanges: partial summary, summary by id, and the wide rows by (id, block);
    # a shuffle join of the summary would add one more of the small side.
    assert sum("Exchange hashpartitioning" in ln for ln in lines) <= 4


def test_delay_scans_read_only_ids_and_clock_times(spark, sf_small):
    from railpulse.plans import delays, service
    for query in (delays.arrival_departure_delays, delays.stop_delays_elapsed, delays.stop_delay_summary,
                  delays.cause_delay_summary, delays.train_day_max_delay, service.segment_delay_changes):
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        plan = plan_text(query(spark, sf_small))
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        stops = plan[plan.index("ReadSchema"):]
        stops = stops[stops.index("stops:"):].split("\n")[0]
        assert not any(field in stops for field in ("latitude", "status", "is_detour", "name:"))
