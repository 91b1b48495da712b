"""Explicit schemas of the disruption record, the feed page and the outputs.

Nothing is inferred: every JSON read and every stream source takes one of these.
Numbers that the feed sends either as JSON numbers or as text (priority,
coordinates, is_detour) are read as strings and cast afterwards, so both forms load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

TIMES = T.StructType([
    T.StructField("base_departure_time", S),
    T.StructField("base_arrival_time", S),
    T.StructField("new_departure_time", S),
    T.StructField("new_arrival_time", S),
    T.StructField("departure_status", S),
    T.StructField("arrival_status", S),
    T.StructField("cause", S),
    T.StructField("is_detour", T.BooleanType()),
])

STOP = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("latitude", S),
    T.StructField("longitude", S),
    T.StructField("times", TIMES),
])

TRAIN = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("type", S),
    T.StructField("display_name", S),
])

# One disruption version as the feed normaliser produces it.
DISRUPTION = T.StructType([
    T.StructField("id", S),
    T.StructField("status", S),
    T.StructField("updated_at", S),
    T.StructField("name", S),
    T.StructField("message", S),
    T.StructField("cause", S),
    T.StructField("priority", S),
    T.StructField("train", TRAIN),
    T.StructField("stops", T.ArrayType(STOP)),
])

# The raw log: a disruption version plus its arrival order and send time.
DISRUPTION_LOG = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("ingest_ts", T.TimestampType())]
    + list(DISRUPTION.fields))

# What the statistics need of a version: its stops' identity, not their times.
STATISTICS_INPUT = T.StructType(
    [DISRUPTION_LOG[name] for name in ("seq", "ingest_ts", "id", "updated_at", "message")]
    + [T.StructField("train", T.StructType([TRAIN[name] for name in ("id", "name")])),
       T.StructField("stops", T.ArrayType(T.StructType([STOP[name] for name in ("id", "name", "latitude", "longitude")])))])

# A key/value log as Kafka's source and its dumps lay it out.
LOG_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("timestampType", T.IntegerType())])

# The fields of a feed page that the normaliser reads.
FEED_STOP = T.StructType([
    T.StructField("stop_point", T.StructType([
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("coord", T.StructType([T.StructField("lat", S), T.StructField("lon", S)])),
    ])),
    T.StructField("base_departure_time", S),
    T.StructField("base_arrival_time", S),
    T.StructField("amended_departure_time", S),
    T.StructField("amended_arrival_time", S),
    T.StructField("departure_status", S),
    T.StructField("arrival_status", S),
    T.StructField("cause", S),
    T.StructField("is_detour", S),
])

FEED_DISRUPTION = T.StructType([
    T.StructField("id", S),
    T.StructField("status", S),
    T.StructField("updated_at", S),
    T.StructField("cause", S),
    T.StructField("severity", T.StructType([T.StructField("name", S), T.StructField("priority", S)])),
    T.StructField("messages", T.ArrayType(T.StructType([T.StructField("text", S)]))),
    T.StructField("impacted_objects", T.ArrayType(T.StructType([
        T.StructField("pt_object", T.StructType([
            T.StructField("trip", T.StructType([T.StructField("id", S), T.StructField("name", S)])),
        ])),
        T.StructField("impacted_stops", T.ArrayType(FEED_STOP)),
    ]))),
])

# A page with its elements kept as raw JSON text, so that no field is lost.
FEED_PAGE_RAW = T.StructType([
    T.StructField("pagination", T.StructType([T.StructField("total_result", S)])),
    T.StructField("disruptions", T.ArrayType(S)),
])

STOP_REF = T.StructType([
    T.StructField("id", S), T.StructField("name", S),
    T.StructField("latitude", S), T.StructField("longitude", S),
])
