"""Landed feed responses to normalised disruption records.

A status-200 response body is a JSON page ``{"pagination": ..., "disruptions": [...]}``.
Its elements are parsed one by one with an explicit schema (``schemas.FEED_DISRUPTION``) and
mapped field by field to the disruption record:

* name and priority come from ``severity``; priority is kept as text whether the
  feed sends a number or a string;
* message is the text of the first message; only the first impacted object is read;
* message and stop list are read together: when the first message (or its text) is
  missing, the record has no stops either;
* the four stop times are read in the order base departure, base arrival, amended
  departure, amended arrival, and the first missing one empties the later ones
  (``independent_times=True`` reads each on its own).

Elements that cannot be normalised go to a rejects table with a reason instead of
failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.operators.scan import prefix_aggregate
from railpulse.schemas import FEED_DISRUPTION, FEED_PAGE_RAW, FEED_STOP


def successful(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == 200)


def parsed_page(body: str = "body") -> Column:
    """The page of a response, elements as JSON text; null unless the body is one JSON object.

    The body is read as the only entry of a list, so text after its closing brace is an error.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(FEED_PAGE_RAW))
    # A filter names the parsed list once, so the body is parsed once.
    single = F.filter(F.array(listed), lambda pages: F.size(pages) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def _once(df: DataFrame, value: Column, out: str) -> DataFrame:
    """``df`` with ``value`` as ``out``, computed once per row however often it is read.

    Filters move below a plain column and would repeat its parsing; they don't cross an explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(out))


def _elements(responses: DataFrame) -> DataFrame:
    pages = _once(successful(responses).select("response_id", "since", "until", "requested_at", "body"),
                  parsed_page()["disruptions"], "d")
    return pages.select("response_id", "since", "until", "requested_at", F.posexplode("d").alias("pos", "element"))


def unnest_pages(responses: DataFrame) -> DataFrame:
    """One row per disruption element of each status-200 page, as raw JSON text."""
    return _elements(responses).select("response_id", "pos", "element")


def page_elements(responses: DataFrame) -> DataFrame:
    """Typed elements of every status-200 page with a disruptions array.

    Columns: response_id, since, until, requested_at, pos, e (the typed element).  Each element
    is read on its own, so one that is no object costs only itself.
    """
    return _once(_elements(responses), F.from_json("element", FEED_DISRUPTION), "e").drop("element")


def reject_reason(e: Column) -> Column:
    """First failing check of an element, or null when it can be normalised.

    Stops are read, and checked, only when the first message has a text.
    """
    first_object = F.get(e["impacted_objects"], 0)
    stops = first_object["impacted_stops"]
    return (F.when(e["severity"].isNull(), F.lit("missing_severity"))
            .when(F.coalesce(F.size(e["impacted_objects"]), F.lit(-1)) <= 0, F.lit("no_impacted_object"))
            .when(first_object["pt_object"]["trip"].isNull(), F.lit("missing_trip"))
            .when(F.get(e["messages"], 0)["text"].isNotNull() & F.coalesce(F.exists(stops, lambda s: s["stop_point"]["coord"].isNull()), F.lit(False)),
                  F.lit("missing_coord")))


def feed_rejects(responses: DataFrame) -> DataFrame:
    """Status-200 bodies and elements that cannot be normalised, with a reason."""
    bad_bodies = (successful(responses)
                  .filter(parsed_page()["disruptions"].isNull())
                  .select("response_id", F.lit(None).cast("int").alias("pos"),
                          F.lit("body_not_json").alias("reason")))
    bad_elements = (page_elements(responses)
                    .select("response_id", "pos", reject_reason(F.col("e")).alias("reason"))
                    .filter(F.col("reason").isNotNull()))
    return bad_bodies.unionByName(bad_elements)


def stop_times(s: Column, independent_times: bool = False) -> Column:
    """The times record of one impacted stop."""
    bd = s["base_departure_time"]
    ba = s["base_arrival_time"]
    nd = s["amended_departure_time"]
    na = s["amended_arrival_time"]
    if not independent_times:
        ba = F.when(bd.isNotNull(), ba)
        nd = F.when(ba.isNotNull(), nd)
        na = F.when(nd.isNotNull(), na)
    detour = s["is_detour"]
    return F.struct(
        bd.alias("base_departure_time"), ba.alias("base_arrival_time"),
        nd.alias("new_departure_time"), na.alias("new_arrival_time"),
        s["departure_status"].alias("departure_status"), s["arrival_status"].alias("arrival_status"),
        s["cause"].alias("cause"),
        F.when(detour == "true", F.lit(True)).when(detour == "false", F.lit(False)).alias("is_detour"))


def plain_number(c: Column) -> Column:
    """Numbers written with an exponent, such as ``-3.05E-4``, in plain decimal form."""
    plain = F.regexp_replace(c.try_cast("decimal(38,20)").cast("string"), r"\.?0+\z", "")
    return F.when((c.contains("e") | c.contains("E")) & c.rlike(r"^-?[0-9.]+[eE][+-]?[0-9]+\z"), F.coalesce(plain, c)).otherwise(c)


def normalize_disruptions(responses: DataFrame, independent_times: bool = False) -> DataFrame:
    """Normalised disruption records of all status-200 pages (rejects left out).

    Columns: response_id, since, until, requested_at, pos and the disruption fields.
    """
    el = page_elements(responses).filter(reject_reason(F.col("e")).isNull())
    e = F.col("e")
    first_object = F.get(e["impacted_objects"], 0)
    trip = first_object["pt_object"]["trip"]
    message = F.get(e["messages"], 0)["text"]
    priority = e["severity"]["priority"]
    no_stops = F.array().cast(T.ArrayType(FEED_STOP))
    listed = F.coalesce(first_object["impacted_stops"], no_stops)
    # Message and stop list are read together: a missing message also leaves the
    # record without stops.
    stops = F.when(message.isNull(), no_stops).otherwise(listed)

    def stop(s: Column) -> Column:
        point = s["stop_point"]
        return F.struct(point["id"].alias("id"), point["name"].alias("name"),
                        plain_number(point["coord"]["lat"]).alias("latitude"),
                        plain_number(point["coord"]["lon"]).alias("longitude"),
                        stop_times(s, independent_times).alias("times"))

    return el.select(
        "response_id", "since", "until", "requested_at", "pos",
        e["id"].alias("id"), e["status"].alias("status"), e["updated_at"].alias("updated_at"),
        e["severity"]["name"].alias("name"), message.alias("message"), e["cause"].alias("cause"),
        F.coalesce(priority.try_cast("int").cast("string"), priority).alias("priority"),
        F.struct(trip["id"].alias("id"), trip["name"].alias("name"), F.lit(None).cast("string").alias("type"),
                 trip["name"].alias("display_name")).alias("train"),
        F.transform(stops, stop).alias("stops"))


def extract_train(normalized: DataFrame) -> DataFrame:
    return normalized.select("response_id", "pos", F.col("train.id").alias("train_id"),
                             F.col("train.name").alias("train_name"),
                             F.col("train.type").alias("train_type"),
                             F.col("train.display_name").alias("display_name"))


def normalize_stops(normalized: DataFrame) -> DataFrame:
    return (normalized.select("response_id", "pos", F.posexplode("stops").alias("stop_pos", "s"))
            .select("response_id", "pos", "stop_pos", F.col("s.id").alias("stop_id"),
                    F.col("s.name").alias("stop_name"), F.col("s.latitude").alias("latitude"),
                    F.col("s.longitude").alias("longitude")))


def extract_stop_times(normalized: DataFrame) -> DataFrame:
    return (normalized.select("response_id", "pos", F.posexplode("stops").alias("stop_pos", "s"))
            .select("response_id", "pos", "stop_pos", "s.times.*"))


def to_raw_log(normalized: DataFrame) -> DataFrame:
    """Admitted records as raw-log rows (``seq``, ``ingest_ts`` and the record).

    ``ingest_ts`` is the fetch time of the page; ``seq`` numbers the records from 0 by fetch time,
    response and position in the page, so pages of any length and equal fetch times keep apart.
    """
    admitted = normalized.filter(F.col("message").isNotNull() & (F.size("stops") > 0))
    admitted = prefix_aggregate(admitted.withColumn("_at", F.unix_micros("requested_at")), [],
                                ["_at", "response_id", "pos"], F.lit(1).cast("long"), "sum", "seq", inclusive=False)
    return admitted.select("seq", F.col("requested_at").alias("ingest_ts"),
                           "id", "status", "updated_at", "name", "message", "cause", "priority",
                           "train", "stops")
