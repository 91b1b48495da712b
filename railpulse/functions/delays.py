"""Delay arithmetic on stop times.

Two modes:

* ``clock`` is the arithmetic of the published delay report: hour 12 reads as 0, whole minutes are cut
  toward zero and then reduced by the signed remainder of 60, so 75 minutes gives 15
  and a delay across midnight comes out negative.  A pair with a missing time counts
  as 0; a complete pair with a time that is not six digits is null (unparseable).
* ``elapsed`` is the corrected delay for analysis: a 24-hour clock, the shortest way
  round midnight (a delay under 12 hours is assumed), no remainder; a pair with a
  missing time is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.functions.times import is_stop_time, stop_time_seconds

HALF_DAY = 43_200
DAY = 86_400


def _minutes_toward_zero(seconds: Column) -> Column:
    return (seconds / F.lit(60)).cast("int")


def pair_unparseable(base: Column, new: Column) -> Column:
    """Both times present but at least one is not a six-digit time."""
    return base.isNotNull() & new.isNotNull() & ~(is_stop_time(base) & is_stop_time(new))


def clock_pair_delay(base: Column, new: Column) -> Column:
    """Delay of one pair in ``clock`` mode (0 when a time is missing, null when unparseable)."""
    diff = stop_time_seconds(new, True) - stop_time_seconds(base, True)
    return (F.when(base.isNull() | new.isNull(), F.lit(0))
            .when(pair_unparseable(base, new), F.lit(None).cast("int"))
            .otherwise(_minutes_toward_zero(diff) % 60))


def elapsed_pair_delay(base: Column, new: Column) -> Column:
    """Delay of one pair in ``elapsed`` mode (null when a time is missing or unparseable)."""
    diff = stop_time_seconds(new, False) - stop_time_seconds(base, False)
    wrapped = F.pmod(diff + F.lit(HALF_DAY), F.lit(DAY)) - F.lit(HALF_DAY)
    return (F.when(base.isNull() | new.isNull() | pair_unparseable(base, new), F.lit(None).cast("int"))
            .otherwise(_minutes_toward_zero(wrapped)))


def arrival_delay(times: Column, mode: str = "clock") -> Column:
    pair = clock_pair_delay if mode == "clock" else elapsed_pair_delay
    return pair(times["base_arrival_time"], times["new_arrival_time"])


def departure_delay(times: Column, mode: str = "clock") -> Column:
    pair = clock_pair_delay if mode == "clock" else elapsed_pair_delay
    return pair(times["base_departure_time"], times["new_departure_time"])


def stop_delay(times: Column, mode: str = "clock") -> Column:
    """One delay per stop entry: the larger of arrival and departure.

    ``clock``: taken after the remainder; null if either pair is unparseable.
    ``elapsed``: the larger of the pairs that are present; null if none is, or if a
    complete pair is unparseable.
    """
    arr = arrival_delay(times, mode)
    dep = departure_delay(times, mode)
    if mode == "clock":
        return F.when(arr.isNull() | dep.isNull(), F.lit(None).cast("int")).otherwise(F.greatest(arr, dep))
    if mode != "elapsed":
        raise ValueError(f"unknown delay mode {mode!r}")
    bad = (pair_unparseable(times["base_arrival_time"], times["new_arrival_time"])
           | pair_unparseable(times["base_departure_time"], times["new_departure_time"]))
    return F.when(bad, F.lit(None).cast("int")).otherwise(F.greatest(arr, dep))
