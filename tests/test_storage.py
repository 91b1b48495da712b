"""Round trips through Avro and key/value records, and the feed source on made-up pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from railpulse.operators.versions import keep_newer_versions
from railpulse.schemas import LOG_RECORD
from railpulse.session import scratch_path
from railpulse.sinks.avro import read_avro, write_avro
from railpulse.sinks.log import raw_log_records, write_log
from railpulse.sources.feed_api import fetch_slice, register_feed_source
from railpulse.sources.log_records import raw_log_from_records
from railpulse.sources.tables import disruption_log, log_records


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_avro_round_trip(spark, sf_small):
    v = keep_newer_versions(disruption_log(spark, sf_small))
    path = scratch_path(spark, "test_avro")
    write_avro(v, path)
    assert same(read_avro(spark, path), v)


def test_log_records_round_trip(spark, sf_small):
    log = disruption_log(spark, sf_small).withColumn("id", F.when(F.col("seq") % 9 != 0, F.col("id")))
    assert same(raw_log_from_records(raw_log_records(log)), log)


def test_log_keeps_an_id_in_one_partition_without_gaps(spark, sf_small):
    log, path = disruption_log(spark, sf_small), scratch_path(spark, "test_log")
    middle = log.approxQuantile("seq", [0.4], 0.01)[0]
    for part in (log.filter(F.col("seq") < middle), log.filter(F.col("seq") >= middle)):
        write_log(raw_log_records(part, partitions=5, rows_per_block=100), path)
    rows = spark.read.parquet(path).select("key", "partition", "offset", F.decode(F.col("headers")[0]["value"], "UTF-8")
                                           .cast("long").alias("seq")).collect()
    assert len(rows) == log.count() and len({r.partition for r in rows}) == 5
    assert len({(bytes(r.key), r.partition) for r in rows}) == len({bytes(r.key) for r in rows})
    for p in range(5):
        mine = sorted((r.offset, r.seq) for r in rows if r.partition == p)
        assert [o for o, _ in mine] == list(range(len(mine))) and mine == sorted(mine, key=lambda m: m[1])


def test_scanned_log_follows_time_and_offsets(spark):
    at = lambda minute: dt.datetime(2019, 7, 1, 10, minute)
    # Made-up records: partition, offset, timestamp; one of partition 0 is late.
    places = [(0, 0, at(1)), (0, 1, at(5)), (0, 2, at(2)), (1, 0, at(1)), (1, 1, at(3)), (1, 2, at(9))]
    records = spark.createDataFrame([(bytearray(b'{"id":null}'), bytearray(f'{{"id":"{p}-{o}"}}'.encode()), "t", p, o, t, 0)
                                     for p, o, t in places], LOG_RECORD)
    for rows_per_block in (None, 1, 2):
        rows = raw_log_from_records(records, rows_per_block).collect()
        assert [r.id for r in sorted(rows, key=lambda r: r.seq)] == ["0-0", "1-0", "1-1", "0-1", "0-2", "1-2"]
        assert sorted(r.seq for r in rows) == list(range(6))


def test_stored_log_records_decode(spark, sf_small):
    records = log_records(spark, sf_small)
    decoded = raw_log_from_records(records)
    kept = records.filter("key IS NOT NULL AND value IS NOT NULL").count()
    assert 0 < decoded.count() <= kept


def test_fetch_retries_and_lands_every_attempt():
    folder = tempfile.mkdtemp(prefix="railpulse-feed-")
    with open(os.path.join(folder, "a_b.json"), "w") as fh:
        fh.write(json.dumps({"disruptions": []}))
    opts = {"url_template": "file://" + folder + "/{since}_{until}.json", "max_attempts": "3"}
    ok = list(fetch_slice(opts, "20240304T000000", "20240304T000200", sleep=lambda s: None))
    assert len(ok) == 3 and all(r[4] is None for r in ok)
    opts["url_template"] = "file://" + folder + "/a_b.json"
    one = list(fetch_slice(opts, "20240304T000000", "20240304T000200", sleep=lambda s: None))
    assert len(one) == 1 and one[0][4] == 200 and json.loads(one[0][5]) == {"disruptions": []}


def test_feed_source_stream_covers_adjoining_slices(spark):
    folder = tempfile.mkdtemp(prefix="railpulse-api-")
    # Made-up pages for three adjoining two-minute slices; the middle one is missing.
    for since, until in (("20240304T000000", "20240304T000200"), ("20240304T000400", "20240304T000600")):
        with open(os.path.join(folder, f"{since}_{until}.json"), "w") as fh:
            fh.write(json.dumps({"disruptions": [{"id": since}]}))
    register_feed_source(spark)
    cp = scratch_path(spark, "test_feed_source")
    stream = (spark.readStream.format("disruption_feed")
              .option("url_template", "file://" + folder + "/{since}_{until}.json")
              .option("start", "20240304T000000").option("end", "20240304T000600")
              .option("max_attempts", "2").option("retry_pause_ms", "1").load())
    q = (stream.writeStream.format("parquet").option("path", f"{cp}/out").option("checkpointLocation", f"{cp}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.read.parquet(f"{cp}/out").collect()
    by_slice = {}
    for r in rows:
        by_slice.setdefault((r.since, r.until), []).append(r.http_status)
    assert by_slice == {("20240304T000000", "20240304T000200"): [200],
                        ("20240304T000200", "20240304T000400"): [None, None],
                        ("20240304T000400", "20240304T000600"): [200]}


def test_keyed_records_carry_the_composite_key(spark, sf_small):
    import json as _json
    from railpulse.plans import storage, statistics
    recs = storage.rekey(spark, sf_small).collect()
    stats = statistics.stop_cause_stats(spark, sf_small).count()
    assert len(recs) == stats
    keys = [_json.loads(bytes(r.key).decode()) for r in recs]
    assert all(set(k) == {"name", "text"} for k in keys)
    assert len({(k["name"], k["text"]) for k in keys}) == stats


def test_failed_and_full_slices_lose_nothing(monkeypatch):
    """A feed made up for the test: one record a second, two per page, and six failures at first."""
    import io
    import json
    import urllib.error
    from urllib.parse import parse_qs, urlparse

    from railpulse.sources import feed_api

    asked = []

    def respond(request, timeout):
        asked.append(request.full_url)
        if len(asked) <= 6:
            raise urllib.error.URLError("down")
        query = {k: v[0] for k, v in parse_qs(urlparse(request.full_url).query).items()}
        seconds = range(int(query["since"][-2:]), int(query["until"][-2:]))
        return io.BytesIO(json.dumps({"disruptions": [{"id": s} for s in seconds][:2]}).encode())

    monkeypatch.setattr(feed_api.urllib.request, "urlopen", respond)
    options = {"url_template": "http://feed.invalid/?since={since}&until={until}", "count": "2"}
    rows = list(feed_api.fetch_slice(options, "20240304T000000", "20240304T000007", sleep=lambda s: None))
    found = {d["id"] for r in rows if r[4] == 200 for d in json.loads(r[5])["disruptions"]}
    assert found == set(range(7)) and len({r[0] for r in rows}) == len(rows)


def test_last_slice_reaches_the_end():
    from railpulse.sources.feed_api import FeedStreamReader
    reader = FeedStreamReader({"url_template": "x", "start": "20240304T000000", "end": "20240304T000500"})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [p.until for p in parts] == ["20240304T000200", "20240304T000400", "20240304T000500"]
