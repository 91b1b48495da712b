"""Health of the feed poller: chosen responses, slice coverage, retries, caps, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.times import parse_updated_at, utc_day
from railpulse.operators.scan import prefix_aggregate
from railpulse.sources.feed_pages import parsed_page



def _ok() -> F.Column:
    return F.col("http_status") == 200


def select_slice_responses(responses: DataFrame) -> DataFrame:
    """Per slice with a 200 attempt: the first successful attempt, attempts and failures."""
    ok_id = F.when(_ok(), F.col("response_id"))
    return (responses.groupBy("since", "until")
            .agg(F.min(ok_id).alias("response_id"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.coalesce(_ok(), F.lit(False))).alias("failures"),
                 F.min_by("requested_at", ok_id).alias("requested_at"))
            .filter(F.col("response_id").isNotNull()))


def chosen_responses(responses: DataFrame) -> DataFrame:
    """The responses the poller would use: one per slice, its first 200 attempt."""
    chosen = select_slice_responses(responses).select("response_id")
    return responses.join(chosen, "response_id", "left_semi")


def feed_slice_coverage(responses: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Gaps, overlaps and never-successful slices of the polled period.

    ``reach`` (the furthest ``until`` of earlier slices) is a prefix maximum over
    slices in (since, until) order, computed in bounded blocks of ``since``.
    """
    slices = responses.groupBy("since", "until").agg(F.max(F.when(_ok(), 1).otherwise(0)).alias("_ok"))
    scanned = prefix_aggregate(slices.withColumn("_since_key", _time_key("since")), [], ["_since_key", "since", "until"],
                               "until", "max", "reach", inclusive=False, rows_per_block=rows_per_block)
    gap = (scanned.filter(F.col("since") > F.col("reach"))
           .select("since", "until", F.lit("gap").alias("kind"), F.col("reach").alias("gap_from"),
                   F.col("since").alias("gap_to")))
    overlap = (scanned.filter(F.col("since") < F.col("reach"))
               .select("since", "until", F.lit("overlap").alias("kind"), F.col("since").alias("gap_from"),
                       F.least("until", "reach").alias("gap_to")))
    failed = (slices.filter(F.col("_ok") == 0)
              .select("since", "until", F.lit("failed").alias("kind"), F.col("since").alias("gap_from"),
                      F.col("until").alias("gap_to")))
    return gap.unionByName(overlap).unionByName(failed)


def fetch_attempt_summary(responses: DataFrame) -> DataFrame:
    """Attempts and distinct slices per UTC day of request and HTTP status."""
    return (responses.groupBy(utc_day("requested_at").alias("day"), "http_status")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct(F.struct("since", "until")).alias("slices")))


def page_cap_hits(responses: DataFrame, cap: int = 500) -> DataFrame:
    """Pages that reached the request limit or report more results than they hold."""
    page = parsed_page()
    p = (responses.filter(_ok())
         .select("response_id", "since", "until", page.alias("p"))
         .filter(F.col("p.disruptions").isNotNull())
         .select("response_id", "since", "until", F.size("p.disruptions").alias("items"),
                 F.col("p.pagination.total_result").try_cast("bigint").alias("total_result")))
    return p.filter((F.col("items") >= cap) | (F.col("total_result") > F.col("items")))


def _time_key(c: str) -> F.Column:
    return F.coalesce(F.unix_micros(parse_updated_at(c)).cast("double"), F.lit(float("-inf")))


def backfill_plan(responses: DataFrame, cap: int = 500, rows_per_block: int | None = None) -> DataFrame:
    """Unbroken periods that no complete response covers, with the number of attempts that touch each.

    A response is complete when its page parsed and was not cut at the request limit.  Periods are what
    the furthest ``until`` so far leaves open, a blocked prefix maximum.  The attempts that touch a
    period are those that start before its end less those that end by its start; both are running
    counts over all slice ends, so no period is compared with every slice.
    """
    def running(df: DataFrame, order: list[str], value, how: str, out: str) -> DataFrame:
        return prefix_aggregate(df, [], order, value, how, out, inclusive=False, rows_per_block=rows_per_block)

    pages = (responses.filter(_ok()).select("response_id", "since", "until", parsed_page()["disruptions"].alias("d"))
             .filter(F.col("d").isNotNull()))
    complete = (pages.join(page_cap_hits(responses, cap).select("response_id"), "response_id", "left_anti")
                .filter(F.col("until") > F.col("since")).select("since", "until"))
    ends = responses.agg(F.min("since").alias("lo"), F.max("until").alias("hi")).filter(F.col("hi") > F.col("lo"))
    edges = ends.select(F.inline(F.array(*[F.struct(F.col(c).alias("since"), F.col(c).alias("until")) for c in ("lo", "hi")])))
    covered = complete.unionByName(edges).distinct().withColumn("_key", _time_key("since"))
    open_ = (running(covered, ["_key", "since", "until"], "until", "max", "reach").filter(F.col("since") > F.col("reach"))
             .select(F.col("reach").alias("since"), F.col("since").alias("until")))

    def event(df: DataFrame, at: str, place: int, begun: int, ended: int, period) -> DataFrame:
        return df.select(F.col(at).alias("at"), F.lit(place).alias("place"), F.lit(begun).cast("long").alias("begun"),
                         F.lit(ended).cast("long").alias("ended"), period.alias("period"))

    asked, none = responses.filter(F.col("until") > F.col("since")), F.lit(None).cast("string")
    events = (event(asked, "since", 1, 1, 0, none).unionByName(event(asked, "until", 1, 0, 1, none))
              .unionByName(event(open_, "until", 0, 0, 0, F.col("since")))
              .unionByName(event(open_, "since", 2, 0, 0, F.col("since"))).withColumn("_key", _time_key("at")))
    counted = running(running(events, ["_key", "at", "place"], "begun", "sum", "n_begun"), ["_key", "at", "place"], "ended", "sum", "n_ended")
    touching = (counted.filter(F.col("period").isNotNull()).groupBy(F.col("period").alias("since"))
                .agg(F.max("at").alias("until"), (F.max(F.when(F.col("place") == 0, F.col("n_begun")))
                                                  - F.max(F.when(F.col("place") == 2, F.col("n_ended")))).alias("attempts")))
    return touching.select("since", "until", "attempts")


def exact_repeats(df: DataFrame, group_cols: list[str], payload: str, id_col: str) -> DataFrame:
    """Groups of rows equal in ``group_cols`` and in the (large) ``payload`` column.

    Payloads are first matched by length and SHA-256, which shuffles only small
    values; only candidate rows are then grouped on the exact payload, so the
    result is exact.  Returns group_cols, copies, first_id, last_id.
    """
    digest = F.sha2(F.col(payload).cast("binary"), 256)
    keyed = df.select(id_col, *group_cols, digest.alias("_digest"), F.length(payload).alias("_len"))
    candidates = (keyed.groupBy(*group_cols, "_digest", "_len").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") >= 2).drop("_n"))
    candidate_ids = keyed.join(candidates, [*group_cols, "_digest", "_len"], "left_semi").select(id_col)
    exact = df.join(candidate_ids, id_col, "left_semi")
    return (exact.groupBy(*group_cols, payload)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_id"),
                 F.max(id_col).alias("last_id"))
            .filter(F.col("copies") >= 2)
            .drop(payload))


def duplicate_response_landings(responses: DataFrame) -> DataFrame:
    """Responses landed more than once for one slice with identical bodies."""
    ok = responses.filter(_ok() & F.col("body").isNotNull()).select("response_id", "since", "until", "body")
    return (exact_repeats(ok, ["since", "until"], "body", "response_id")
            .select("since", "until", "copies", F.col("first_id").alias("first_response_id"),
                    F.col("last_id").alias("last_response_id")))
