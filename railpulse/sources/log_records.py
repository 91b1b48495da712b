"""The raw log read from a key/value log (a Kafka topic or its dump).

A record's key is the JSON ``{"id": ...}`` and its value the JSON disruption record.
Null keys and tombstones (null values) are dropped before anything is decoded.
Values that are not valid UTF-8 are read as Latin-1; values that do not parse are
set aside.  ``ingest_ts`` is the record timestamp.

``seq`` is a total order of the records.  Where they carry it in a header, it is read
from there.  Otherwise they are numbered from 0 by log time, partition and offset; the log
time of a record is the latest timestamp in its partition up to its offset.  So ``seq``
follows time across partitions, and it grows with the offset inside a partition: a key stays
in one partition, and the versions of a disruption keep their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.operators.scan import prefix_aggregate
from railpulse.schemas import DISRUPTION

SEQ_HEADER = "seq"
# Where the parser puts a value that is not a JSON record.
CORRUPT = "_not_json"
VALUE = T.StructType([*DISRUPTION.fields, T.StructField(CORRUPT, T.StringType())])


def drop_null_records(records: DataFrame) -> DataFrame:
    """Records with both key and value present (a key holding a null id passes)."""
    return records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def utf8_text(c: str) -> F.Column:
    """Bytes as text: UTF-8 when valid, otherwise Latin-1."""
    return F.when(F.is_valid_utf8(F.col(c).cast("string")), F.col(c).cast("string")) \
        .otherwise(F.decode(F.col(c), "ISO-8859-1"))


def with_seq(records: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """``records`` with their place ``seq`` in the log's total order."""
    if "headers" in records.columns:
        own = F.get(F.filter("headers", lambda h: h["key"] == SEQ_HEADER), F.lit(0))["value"]
        return records.withColumn("seq", own.cast("string").cast("long"))
    timed = prefix_aggregate(records.withColumn("_time", F.unix_micros("timestamp")), ["partition"], ["offset"], "_time",
                             "max", "_log_time", inclusive=True, rows_per_block=rows_per_block)
    return prefix_aggregate(timed, [], ["_log_time", "partition", "offset"], F.lit(1).cast("long"), "sum", "seq",
                            inclusive=False, rows_per_block=rows_per_block).drop("_time", "_log_time")


def _decoded(records: DataFrame) -> DataFrame:
    value = F.from_json(utf8_text("value"), VALUE, {"columnNameOfCorruptRecord": CORRUPT})
    return drop_null_records(records).withColumn("v", value)


def raw_log_from_records(records: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Raw-log rows (the ``disruption_log`` layout) from key/value records.

    Records whose value does not parse are left out; see ``undecodable_records``.
    """
    kept = _decoded(with_seq(records, rows_per_block)).filter(F.col("v").isNotNull() & F.col(f"v.{CORRUPT}").isNull())
    return kept.select("seq", F.col("timestamp").alias("ingest_ts"), "v.*").drop(CORRUPT)


def undecodable_records(records: DataFrame) -> DataFrame:
    """Non-null records whose value is not a JSON disruption record."""
    return (_decoded(records).filter(F.col("v").isNull() | F.col(f"v.{CORRUPT}").isNotNull())
            .select("partition", "offset", F.lit("value_not_json").alias("reason")))
