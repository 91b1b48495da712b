"""Feed pages to normalised records: mapping, chained times, rejects (pages made up for the tests)."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from railpulse.operators.delays import delay_report
from railpulse.operators.feed_health import select_slice_responses
from railpulse.sources import feed_pages as P

BASE = {
    "id": "D1", "status": "active", "updated_at": "20190701T100000", "cause": "",
    "severity": {"name": "trip delayed", "priority": 42},
    "messages": [{"text": "Signal failure"}],
    "impacted_objects": [{
        "pt_object": {"trip": {"id": "T1", "name": "6601"}},
        "impacted_stops": [{
            "stop_point": {"id": "S1", "name": "North", "coord": {"lat": "48.88", "lon": 2.35}},
            "base_departure_time": "100200", "base_arrival_time": "100000",
            "amended_departure_time": "101700", "amended_arrival_time": "101000",
            "departure_status": "delayed", "arrival_status": "delayed",
            "cause": "Signal", "is_detour": False}]}]}


def variant(change):
    d = copy.deepcopy(BASE)
    change(d)
    return d


def stop0(d):
    return d["impacted_objects"][0]["impacted_stops"][0]


CASES = {
    "base": variant(lambda d: None),
    "extra": variant(lambda d: (d["messages"].append({"text": "Other"}),
                                d["impacted_objects"].append(copy.deepcopy(d["impacted_objects"][0]))) and None),
    "no_messages": variant(lambda d: d.pop("messages")),
    "empty_messages": variant(lambda d: d.update(messages=[])),
    "no_stops": variant(lambda d: d["impacted_objects"][0].pop("impacted_stops")),
    "empty_text": variant(lambda d: d.update(messages=[{"text": ""}])),
    "no_base_dep": variant(lambda d: stop0(d).pop("base_departure_time")),
    "no_base_arr": variant(lambda d: stop0(d).pop("base_arrival_time")),
    "no_new_dep": variant(lambda d: stop0(d).pop("amended_departure_time")),
    "no_new_arr": variant(lambda d: stop0(d).pop("amended_arrival_time")),
    "text_forms": variant(lambda d: (d["severity"].update(priority="7"), stop0(d).update(is_detour="true")) and None),
    "no_severity": variant(lambda d: d.pop("severity")),
    "no_objects": variant(lambda d: d.update(impacted_objects=[])),
    "no_trip": variant(lambda d: d["impacted_objects"][0]["pt_object"].pop("trip")),
    "no_coord": variant(lambda d: stop0(d)["stop_point"].pop("coord")),
}


@pytest.fixture(scope="module")
def responses(spark):
    t0 = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (name, d) in enumerate(CASES.items()):
        fetched = t0 + dt.timedelta(microseconds=i)
        rows.append((i, f"s{i:02d}", f"u{i:02d}", fetched, 200, json.dumps({"pagination": {}, "disruptions": [d]})))
    n = len(rows)
    rows.append((n, "sx", "ux", t0, 200, '{"disruptions": [{"id": "cut'))
    rows.append((n + 1, "sy", "uy", t0, 200, "<html>maintenance</html>"))
    rows.append((n + 2, "sz", "uz", t0, 200, json.dumps({"disruptions": []})))
    rows.append((n + 3, "sz", "uz", t0, 503, None))
    rows.append((n + 4, "sw", "uw", t0, None, None))
    return spark.createDataFrame(
        rows, "response_id bigint, since string, until string, requested_at timestamp, http_status int, body string")


def ids():
    return {name: i for i, name in enumerate(CASES)}


def test_rejects(spark, responses):
    got = {(r.response_id, r.pos): r.reason for r in P.feed_rejects(responses).collect()}
    n = len(CASES)
    i = ids()
    assert got == {(i["no_severity"], 0): "missing_severity", (i["no_objects"], 0): "no_impacted_object",
                   (i["no_trip"], 0): "missing_trip", (i["no_coord"], 0): "missing_coord",
                   (n, None): "body_not_json", (n + 1, None): "body_not_json"}


def test_normalised_records(spark, responses):
    norm = {r.response_id: r for r in P.normalize_disruptions(responses).collect()}
    i = ids()
    base = norm[i["base"]]
    assert (base.name, base.priority, base.message) == ("trip delayed", "42", "Signal failure")
    assert tuple(base.train) == ("T1", "6601", None, "6601")
    assert (base.stops[0].latitude, base.stops[0].longitude) == ("48.88", "2.35")
    assert norm[i["extra"]].message == "Signal failure" and len(norm[i["extra"]].stops) == 1
    for case in ("no_messages", "empty_messages"):
        assert norm[i[case]].message is None and norm[i[case]].stops == []
    assert norm[i["no_stops"]].message == "Signal failure" and norm[i["no_stops"]].stops == []
    assert norm[i["empty_text"]].message == ""
    assert norm[i["text_forms"]].priority == "7" and norm[i["text_forms"]].stops[0].times.is_detour is True


def test_chained_and_independent_times(spark, responses):
    i = ids()

    def times(independent):
        rows = P.extract_stop_times(P.normalize_disruptions(responses, independent)).collect()
        return {r.response_id: (r.base_departure_time, r.base_arrival_time, r.new_departure_time,
                                r.new_arrival_time) for r in rows}
    chained, alone = times(False), times(True)
    assert chained[i["no_base_dep"]] == (None, None, None, None)
    assert chained[i["no_base_arr"]] == ("100200", None, None, None)
    assert chained[i["no_new_dep"]] == ("100200", "100000", None, None)
    assert chained[i["no_new_arr"]] == ("100200", "100000", "101700", None)
    assert alone[i["no_base_dep"]] == (None, "100000", "101700", "101000")
    assert alone[i["no_new_dep"]] == ("100200", "100000", None, "101000")


def test_admitted_records_and_their_delays(spark, responses):
    raw = P.to_raw_log(P.normalize_disruptions(responses))
    by_seq = {r.seq: r for r in delay_report(raw).collect()}
    t0 = int(dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    places = {r.at - t0: r.seq for r in raw.select("seq", F.unix_micros("ingest_ts").alias("at")).collect()}
    assert [places[at] for at in sorted(places)] == list(range(len(places)))
    seq_of = {name: places[i] for name, i in ids().items() if i in places}
    admitted = set(seq_of)
    assert admitted == {"base", "extra", "empty_text", "no_base_dep", "no_base_arr", "no_new_dep", "no_new_arr",
                        "text_forms"}
    delays = {name: by_seq[seq_of[name]].delays for name in admitted}
    assert delays["base"] == ["15"] and delays["no_new_arr"] == ["15"]
    for name in ("no_base_dep", "no_base_arr", "no_new_dep"):
        assert delays[name] == ["0"]


def test_slice_selection(spark, responses):
    rows = {(r.since, r.until): (r.response_id, r.attempts, r.failures)
            for r in select_slice_responses(responses).collect()}
    n = len(CASES)
    assert rows[("sz", "uz")] == (n + 2, 2, 1)
    assert ("sw", "uw") not in rows


PAGE_COLUMNS = "response_id long, since string, until string, requested_at timestamp, http_status int, body string"


def page(response_id, body):
    t0 = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    return (response_id, "s", "u", t0, 200, body)


def test_pages_are_parsed_once(spark, responses):
    plan = P.normalize_disruptions(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the page and its elements


def test_long_pages_of_one_moment_keep_apart(spark):
    long = json.dumps({"disruptions": [BASE] * 1200})
    raw = P.to_raw_log(P.normalize_disruptions(spark.createDataFrame([page(1, long), page(2, long)], PAGE_COLUMNS)))
    assert sorted(r.seq for r in raw.select("seq").collect()) == list(range(2400))


def test_one_bad_element_costs_only_itself(spark):
    far = variant(lambda d: stop0(d)["stop_point"].update(coord={"lat": 48.5, "lon": -0.000305}))
    no_text = variant(lambda d: (d.pop("messages"), stop0(d)["stop_point"].pop("coord")) and None)
    good = json.dumps({"disruptions": [BASE, "text", far, 7, no_text]})
    rows = spark.createDataFrame(
        [page(0, good), page(1, json.dumps({"disruptions": [BASE]}) + " trailing"), page(2, good + "," + good)],
        "response_id bigint, since string, until string, requested_at timestamp, http_status int, body string")
    normal = {(r.response_id, r.pos): r for r in P.normalize_disruptions(rows).collect()}
    assert set(normal) == {(0, 0), (0, 2), (0, 4)}
    assert normal[0, 2].stops[0].longitude == "-0.000305"
    assert {(r.response_id, r.pos, r.reason) for r in P.feed_rejects(rows).collect()} == {
        (0, 1, "missing_severity"), (0, 3, "missing_severity"), (1, None, "body_not_json"), (2, None, "body_not_json")}
    assert P.unnest_pages(rows).count() == 5


def test_values_that_are_no_records_are_set_aside(spark):
    from railpulse.sources.log_records import raw_log_from_records, undecodable_records
    t0 = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    values = ['{"id": "D1", "message": "m"}', '{"id": "D2", "mess', "no json", '{"id": "D3", "priority": 4}']
    rows = spark.createDataFrame([(b'{"id": "D"}', v.encode(), 2000 + i, 5, t0) for i, v in enumerate(values)],
                                 "key binary, value binary, partition int, offset long, timestamp timestamp")
    found = raw_log_from_records(rows).collect()
    assert {r.id for r in found} == {"D1", "D3"} and len({r.seq for r in found}) == 2
    assert {r.partition for r in undecodable_records(rows).collect()} == {2001, 2002}
