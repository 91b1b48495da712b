"""Row counts of every stage and micro-batch of a stream, kept as a table.

A query's own progress reports reach back only a hundred batches.  A listener gets each of them
as it appears and appends its observed metrics to a folder, some hundred batches at a time.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import StreamingQueryListener

METRICS = "query_id string, batch_id long, stage string, rows long"
FLUSH_ROWS = 200
WAIT_SECONDS = 60


class _StageListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.rows: list[tuple] = []
        self.running: set[str] = set()
        self.idle = threading.Event()
        self.idle.set()

    def flush(self) -> None:
        if self.rows:
            self.spark.createDataFrame(self.rows, METRICS).coalesce(1).write.mode("append").parquet(self.folder)
            self.rows = []

    def onQueryStarted(self, event) -> None:
        self.running.add(str(event.runId))
        self.idle.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.rows += [(str(progress.id), progress.batchId, stage, int(found["rows"]))
                      for stage, found in (progress.observedMetrics or {}).items()]
        if len(self.rows) >= FLUSH_ROWS:
            self.flush()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.running.discard(str(event.runId))
        if not self.running:
            self.idle.set()


@contextmanager
def stage_metrics(spark: SparkSession, folder: str) -> Iterator[None]:
    """Append the metrics of all queries that run meanwhile to ``folder``, in the columns of ``METRICS``."""
    listener = _StageListener(spark, folder)
    spark.streams.addListener(listener)
    try:
        yield
        if not listener.idle.wait(WAIT_SECONDS):
            raise TimeoutError("the stream's last progress reports did not arrive")
    finally:
        spark.streams.removeListener(listener)
        listener.flush()
