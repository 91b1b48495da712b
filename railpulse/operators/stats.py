"""The ten disruption statistics, in total and per UTC ingest day.

Each statistic counts rows of one grain per key and keeps descriptive columns from
the latest row (greatest ``seq``, then ``stop_pos``), nulls included:

* stop grain (one row per stop entry): stop_stats, stop_cause_stats,
  stop_train_stats, stop_train_cause_stats, stop_stats_daily;
* version grain (one row per accepted version): train_stats, cause_stats,
  train_cause_stats, train_stats_daily, cause_stats_daily.

Counts only go up: they count accepted versions (or their stop entries), not
distinct disruptions.  "Cause" is the customer message.  Stop and train statistics
key on ids; combined ones key on names.  Daily ones use the UTC day of ``ingest_ts``.

``count`` and ``max_by`` aggregate partially on the map side, so a hot key costs one
record per task in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.times import processing_time_text
from railpulse.operators.explode import stop_entries, version_rows
from railpulse.operators.scan import BLOCK, with_order_blocks

DAY_WINDOW = "1 day"


@dataclass(frozen=True)
class StatSpec:
    """One statistic: grain, key columns and latest-value columns as (output, source)."""
    name: str
    grain: str  # "stop" or "version"
    keys: tuple[tuple[str, str], ...]
    latest: tuple[tuple[str, str], ...]
    columns: tuple[str, ...]
    daily: bool = False
    require_message: bool = False

    @property
    def order(self) -> tuple[str, ...]:
        return ("seq", "stop_pos") if self.grain == "stop" else ("seq",)


STATS: dict[str, StatSpec] = {s.name: s for s in [
    StatSpec("stop_stats", "stop", (("id", "stop_id"),),
             (("name", "stop_name"), ("latitude", "latitude"), ("longitude", "longitude")),
             ("id", "name", "latitude", "longitude", "number_disruption", "updated")),
    StatSpec("train_stats", "version", (("id", "train_id"),), (("name", "train_name"),),
             ("id", "name", "number_disruption", "updated")),
    StatSpec("cause_stats", "version", (("text", "message"),), (),
             ("text", "number_disruption", "updated"), require_message=True),
    StatSpec("stop_cause_stats", "stop", (("name", "stop_name"), ("text", "message")),
             (("id", "stop_id"), ("latitude", "latitude"), ("longitude", "longitude")),
             ("id", "name", "latitude", "longitude", "text", "number_disruption", "updated")),
    StatSpec("stop_train_stats", "stop", (("name", "stop_name"), ("train_name", "train_name")),
             (("id", "stop_id"), ("latitude", "latitude"), ("longitude", "longitude"), ("train_id", "train_id")),
             ("id", "name", "latitude", "longitude", "train_id", "train_name", "number_disruption", "updated")),
    StatSpec("train_cause_stats", "version", (("train_name", "train_name"), ("text", "message")),
             (("train_id", "train_id"),),
             ("train_id", "train_name", "text", "number_disruption", "updated")),
    StatSpec("stop_train_cause_stats", "stop",
             (("name", "stop_name"), ("train_name", "train_name"), ("text", "message")),
             (("id", "stop_id"), ("latitude", "latitude"), ("longitude", "longitude"), ("train_id", "train_id")),
             ("id", "name", "latitude", "longitude", "text", "train_id", "train_name", "number_disruption",
              "updated")),
    StatSpec("stop_stats_daily", "stop", (("id", "stop_id"),),
             (("name", "stop_name"), ("latitude", "latitude"), ("longitude", "longitude")),
             ("window_start", "window_end", "id", "name", "latitude", "longitude", "number_disruption",
              "updated"), daily=True),
    StatSpec("train_stats_daily", "version", (("id", "train_id"),), (("name", "train_name"),),
             ("window_start", "window_end", "id", "name", "number_disruption", "updated"), daily=True),
    StatSpec("cause_stats_daily", "version", (("text", "message"),), (),
             ("window_start", "window_end", "text", "number_disruption", "updated"),
             daily=True, require_message=True),
]}


def grain_rows(versions: DataFrame, grain: str) -> DataFrame:
    """Flat input rows of a grain from accepted versions."""
    return stop_entries(versions) if grain == "stop" else version_rows(versions)


def count_with_latest(rows: DataFrame, spec: StatSpec, updated: Column | None = None) -> DataFrame:
    """Aggregate one statistic over rows of its grain (batch or stream).

    ``updated`` defaults to the processing time as text; tests may pass a literal.
    """
    if spec.require_message:
        rows = rows.filter(F.col("message").isNotNull())
    group = [F.col(src).alias(out) for out, src in spec.keys]
    if spec.daily:
        group.insert(0, F.window("ingest_ts", DAY_WINDOW).alias("_window"))
    aggs = [F.count(F.lit(1)).alias("number_disruption")]
    if spec.latest:
        latest = F.struct(*[F.col(src).alias(out) for out, src in spec.latest])
        aggs.append(F.max_by(latest, F.struct(*spec.order)).alias("_latest"))
    out = rows.groupBy(*group).agg(*aggs)
    return finish(out, spec, updated)


def finish(agg: DataFrame, spec: StatSpec, updated: Column | None = None) -> DataFrame:
    """Project an aggregate (with ``_window`` and ``_latest``) to the statistic's columns."""
    latest_names = {out for out, _ in spec.latest}
    cols = []
    for c in spec.columns:
        if c == "window_start":
            cols.append(F.col("_window.start").alias(c))
        elif c == "window_end":
            cols.append(F.col("_window.end").alias(c))
        elif c == "updated":
            cols.append((updated if updated is not None else processing_time_text()).alias(c))
        elif c in latest_names:
            cols.append(F.col(f"_latest.{c}").alias(c))
        else:
            cols.append(F.col(c))
    return agg.select(*cols)


def statistic(versions: DataFrame, name: str, updated: Column | None = None) -> DataFrame:
    """One of the ten statistics from accepted versions."""
    spec = STATS[name]
    return count_with_latest(grain_rows(versions, spec.grain), spec, updated)


LONG_COLUMNS = ("statistic", "window_start", "window_end", "id", "name", "latitude", "longitude", "text",
                "train_id", "train_name", "number_disruption", "updated")
_LONG_TYPES = {"window_start": "timestamp", "window_end": "timestamp", "number_disruption": "bigint"}


def long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of published statistic tables, one ``statistic`` column naming each."""
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("statistic")]
        for c in LONG_COLUMNS[1:]:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast(_LONG_TYPES.get(c, "string")).alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Grouping sets of each grain, in the order of the statistics they produce.
_GRAIN_SETS = {
    "stop": {"stop_stats": ("stop_id",), "stop_cause_stats": ("stop_name", "message"),
             "stop_train_stats": ("stop_name", "train_name"),
             "stop_train_cause_stats": ("stop_name", "train_name", "message"),
             "stop_stats_daily": ("window_start", "stop_id")},
    "version": {"train_stats": ("train_id",), "cause_stats": ("message",),
                "train_cause_stats": ("train_name", "message"),
                "train_stats_daily": ("window_start", "train_id"),
                "cause_stats_daily": ("window_start", "message")},
}
_GRAIN_LATEST = {
    "stop": ("stop_id", "stop_name", "latitude", "longitude", "train_id", "train_name"),
    "version": ("train_id", "train_name"),
}


def all_stats(versions: DataFrame, updated: Column | None = None) -> DataFrame:
    """All ten statistics in long form; see ``stat_tables``."""
    return long_form(stat_tables(versions, updated))


def stat_tables(versions: DataFrame, updated: Column | None = None) -> dict[str, DataFrame]:
    """All ten statistics from one read of the unique log, one aggregate per grain.

    Each grain is one ``GROUPING SETS`` aggregate (one shuffle, partial aggregation on
    the map side); ``grouping_id`` tells the sets apart, so a real null key is never
    confused with a column left out of a set.  Pass a materialised unique log (a
    written table or a checkpoint), since each grain reads it.  Returns the ten
    published tables by name.
    """
    from railpulse.functions.times import utc_day_start

    updated = updated if updated is not None else processing_time_text()
    tables = {}
    for grain, sets in _GRAIN_SETS.items():
        rows = grain_rows(versions, grain).withColumn("window_start", utc_day_start("ingest_ts"))
        columns = sorted({c for s in sets.values() for c in s})
        order = F.struct("seq", "stop_pos") if grain == "stop" else F.col("seq")
        latest = F.struct(*_GRAIN_LATEST[grain])
        # The aggregate is small (one row per key and set); checkpoint it so the ten
        # outputs split one computation instead of each recomputing it.
        agg = (rows.groupingSets([list(s) for s in sets.values()], *columns)
               .agg(F.count(F.lit(1)).alias("number_disruption"),
                    F.max_by(latest, order).alias("_latest"),
                    F.grouping_id(*columns).alias("_gid"))
               .checkpoint())
        for name, keys in sets.items():
            gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
            spec = STATS[name]
            part = agg.filter(F.col("_gid") == gid)
            if spec.require_message:
                part = part.filter(F.col("message").isNotNull())
            cols = []
            for c in spec.columns:
                if c == "window_start":
                    cols.append(F.col("window_start"))
                elif c == "window_end":
                    cols.append((F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"))
                elif c == "updated":
                    cols.append(updated.alias("updated"))
                elif c == "number_disruption":
                    cols.append(F.col(c))
                elif c in {out for out, _ in spec.keys}:
                    src = next(s for o, s in spec.keys if o == c)
                    cols.append(F.col(src).alias(c))
                else:
                    src = dict(spec.latest)[c]
                    cols.append(F.col(f"_latest.{src}").alias(c))
            tables[name] = part.select(*cols)
    return {name: tables[name] for name in STATS}


def stop_stats_changelog(versions: DataFrame, rows_per_block: int | None = None,
                         bounds_from: DataFrame | None = None) -> DataFrame:
    """The stop statistic's update stream: each stop entry with its stop's running count.

    ``number_disruption`` counts the entries of the same stop id up to and including
    this one in (seq, stop_pos) order.  The running count is a blocked prefix sum, so
    a stop named in a large share of the entries is spread over many tasks.
    """
    from railpulse.operators.explode import explode_stops
    from railpulse.operators.scan import prefix_aggregate

    entries = explode_stops(versions)
    counted = prefix_aggregate(entries, ["stop_id"], ["seq", "stop_pos"], F.lit(1), "sum", "number_disruption",
                               inclusive=True, rows_per_block=rows_per_block, bounds_from=bounds_from)
    return counted.select("seq", "stop_pos", F.col("stop_id").alias("id"), F.col("stop_name").alias("name"),
                          "latitude", "longitude", F.col("number_disruption").cast("long"))


# Stored input per block of the changes: a version gives some thirty of them.
CHANGES_BYTES_PER_BLOCK = 1024 * 1024


def all_stats_changes(versions: DataFrame, rows_per_block: int | None = None,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """The update streams of all ten statistics: a key's values after every row that changes it.

    Columns: ``seq``, ``stop_pos`` (null for statistics that count versions), the long form's columns
    without ``updated``, and ``key``, a digest of the statistic's key columns.  Descriptive columns are
    the changing row's own.

    Versions are dealt by blocks of arrival order and become changes only there, so no change is
    shuffled.  What a block's keys counted before it comes from the blocks' sums and is the first row
    of each key's running count.
    """
    flat = versions.select("seq", "ingest_ts", "message", F.col("train.id").alias("train_id"),
                           F.col("train.name").alias("train_name"), "stops")
    blocked, blocks = with_order_blocks(flat, "seq", rows_per_block, bounds_from, CHANGES_BYTES_PER_BLOCK)
    carried = "struct<statistic:string,key:binary,number_disruption:bigint>"
    rows = blocked.withColumn("_carry", F.lit(None).cast(carried))
    keys = ["statistic", "key"]
    if blocks > 1:
        sums = (_changes(rows.repartitionById(blocks, F.col(BLOCK))).groupBy(BLOCK, *keys)
                .agg(F.sum("number_disruption").alias("_sum")))
        before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        carry = (sums.withColumn("number_disruption", F.sum("_sum").over(before))
                 .filter(F.col("number_disruption").isNotNull())
                 .select(BLOCK, F.struct(*keys, "number_disruption").alias("_carry")))
        rows = rows.unionByName(carry, allowMissingColumns=True).repartitionById(blocks, F.col(BLOCK))
    so_far = (Window.partitionBy(BLOCK, *keys).orderBy(F.col("_carried").desc(), "seq", "stop_pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_changes(rows).withColumn("number_disruption", F.sum("number_disruption").over(so_far))
            .filter(~F.col("_carried"))
            .withColumn("key", F.lower(F.hex("key")))
            .select("seq", "stop_pos", "statistic", *LONG_COLUMNS[1:-2], "key", "number_disruption"))


def _changes(rows: DataFrame) -> DataFrame:
    """One row per statistic that a version or one of its stops changes, each counting 1, and the carried counts."""
    from railpulse.functions.times import utc_day_start

    day = utc_day_start("ingest_ts")
    windows = {"window_start": day, "window_end": day + F.expr("INTERVAL 1 DAY")}

    def record(statistic: Column, values: dict[str, Column], key: Column, number: Column) -> Column:
        cols = [values.get(c, F.lit(None)).cast(_LONG_TYPES.get(c, "string")).alias(c) for c in LONG_COLUMNS[1:-2]]
        return F.struct(statistic.alias("statistic"), *cols, key.alias("key"), number.alias("number_disruption"))

    def entry(spec: StatSpec) -> Column:
        key = F.to_json(F.struct(*([day] if spec.daily else []), *[src for _, src in spec.keys]),
                        {"ignoreNullFields": "false"})
        values = {out: F.col(src) for out, src in spec.keys + spec.latest} | (windows if spec.daily else {})
        return record(F.lit(spec.name), values, F.unhex(F.md5(key)), F.lit(1).cast("long"))

    # The version itself comes first, then its stops.
    itself = F.array(F.lit(None).cast(rows.schema["stops"].dataType.elementType))
    stops = F.coalesce("stops", F.array().cast(rows.schema["stops"].dataType))
    items = (rows.select("seq", BLOCK, "ingest_ts", "message", "train_id", "train_name", "_carry",
                         F.posexplode(F.concat(itself, stops)).alias("_item", "_stop"))
             .select("*", F.col("_stop.id").alias("stop_id"), F.col("_stop.name").alias("stop_name"),
                     F.col("_stop.latitude").alias("latitude"), F.col("_stop.longitude").alias("longitude")))
    of_grain = {g: F.array(*[entry(s) for s in STATS.values() if s.grain == g]) for g in ("stop", "version")}
    carried = F.col("_carry").isNotNull()
    entries = (F.when(carried, F.array(record(F.col("_carry.statistic"), {}, F.col("_carry.key"), F.col("_carry.number_disruption"))))
               .when(F.col("_item") == 0, of_grain["version"]).otherwise(of_grain["stop"]))
    worded = [s.name for s in STATS.values() if s.require_message]
    placed = items.select("seq", F.when(F.col("_item") > 0, F.col("_item") - 1).alias("stop_pos"), BLOCK,
                          carried.alias("_carried"), entries.alias("_entries"))
    return (placed.select("seq", "stop_pos", BLOCK, "_carried", F.inline("_entries"))
            .filter(F.col("_carried") | F.col("text").isNotNull() | ~F.col("statistic").isin(worded)))
