"""The live disruption feed as a partitioned streaming source.

The feed API answers ``[since, until)`` slices of update time with at most ``count``
records and no paging.  This source cuts time into adjoining slices of
``slice_seconds``; each micro-batch covers the slices between the last offset and
now, one input partition per slice, fetched on the executors in parallel.  A failed
request is retried on the same slice until it succeeds (pausing ``retry_pause_ms``; with
``max_attempts`` set the slice is left after so many failures).  An answer that a retry won't
change, such as 401 or 404, leaves the slice at once, so that it doesn't hold up the others.
A slice whose page is full is fetched again in halves, down to one second.  Every attempt is
landed as a row in the layout of the stored ``feed_responses`` table, so the feed queries apply
unchanged; ``feed_health.backfill_plan`` lists slices that were left or are full at one second.
The offset is the ``until`` of the last slice, so a restart resumes where it stopped.

Options: ``url_template`` (with ``{since}``, ``{until}`` and ``{count}``), ``start``
(``yyyyMMdd'T'HHmmss``, default one slice before now), ``end`` (stop there; for
backfills), ``slice_seconds`` (120), ``count`` (500), ``max_attempts`` (none),
``retry_pause_ms`` (550), ``user`` and ``password`` (basic auth), ``timeout_seconds``.
"""

from __future__ import annotations

import base64
import datetime as dt
import itertools
import json
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Reads run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "%Y%m%dT%H%M%S"
SCHEMA = ("response_id bigint, since string, until string, requested_at timestamp, "
          "http_status int, body string")
SOURCE_NAME = "disruption_feed"
# Client errors that may pass: request timeout, too early, too many requests.
PASSING_ERRORS = (408, 425, 429)


def _parse(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, FORMAT).replace(tzinfo=dt.timezone.utc)


def _text(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime(FORMAT)


class SliceRange(InputPartition):
    def __init__(self, since: str, until: str):
        super().__init__((since, until))
        self.since = since
        self.until = until


def _is_full(body: str, count: int) -> bool:
    """Whether a page holds as many records as were asked for."""
    try:
        return len(json.loads(body)["disruptions"]) >= count
    except (ValueError, KeyError, TypeError):
        return False


def fetch_slice(options: dict, since: str, until: str, clock=None, sleep=time.sleep):
    """Fetch one slice with retries; yields one landed row per attempt."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    count = int(options.get("count", 500))
    url = options["url_template"].format(since=since, until=until, count=count)
    headers = {}
    if options.get("user"):
        token = base64.b64encode(f"{options['user']}:{options.get('password', '')}".encode()).decode()
        headers["Authorization"] = f"Basic {token}"
    attempts = range(int(options["max_attempts"])) if options.get("max_attempts") else itertools.count()
    pause = int(options.get("retry_pause_ms", 550)) / 1000.0
    timeout = float(options.get("timeout_seconds", 30))
    first, last = _parse(since), _parse(until)
    # Attempts on slices with one start are told apart by their length.
    base_id = (int(first.timestamp()) * 100_000 + int((last - first).total_seconds()) % 100_000) * 1000
    for attempt in attempts:
        requested = clock()
        status, body = None, None
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                status = getattr(resp, "status", None) or 200
        except urllib.error.HTTPError as err:
            status = err.code
            body = err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError):
            status, body = None, None
        yield (base_id + min(attempt, 999), since, until, requested.replace(tzinfo=None), status, body)
        if status == 200:
            half = first + dt.timedelta(seconds=int((last - first).total_seconds()) // 2)
            if half > first and _is_full(body, count):
                yield from fetch_slice(options, since, _text(half), clock, sleep)
                yield from fetch_slice(options, _text(half), until, clock, sleep)
            return
        if status is not None and 400 <= status < 500 and status not in PASSING_ERRORS:
            return
        sleep(pause)


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.step = dt.timedelta(seconds=int(self.options.get("slice_seconds", 120)))
        now = dt.datetime.now(dt.timezone.utc)
        self.start = _parse(self.options["start"]) if self.options.get("start") else now - self.step
        self.end = _parse(self.options["end"]) if self.options.get("end") else None

    def initialOffset(self) -> dict:
        return {"until": _text(self.start)}

    def latestOffset(self) -> dict:
        now = dt.datetime.now(dt.timezone.utc)
        if self.end and now >= self.end:
            return {"until": _text(self.end)}  # the last slice may be shorter
        limit = now
        whole = int((limit - self.start) / self.step)
        return {"until": _text(self.start + whole * self.step)}

    def partitions(self, start: dict, end: dict):
        lo, hi = _parse(start["until"]), _parse(end["until"])
        parts = []
        while lo < hi:
            parts.append(SliceRange(_text(lo), _text(min(lo + self.step, hi))))
            lo += self.step
        return parts

    def read(self, partition: SliceRange):
        yield from fetch_slice(self.options, partition.since, partition.until)

    def commit(self, end: dict) -> None:
        pass


class FeedSource(DataSource):
    """``spark.readStream.format("disruption_feed")`` after ``register_feed_source``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def register_feed_source(spark) -> None:
    spark.dataSource.register(FeedSource)
