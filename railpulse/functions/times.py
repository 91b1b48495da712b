"""Time parsing and calendar helpers.

``updated_at`` is text ``yyyyMMdd'T'HHmmss`` without a zone; it is read strictly in
UTC (day 32, hour 25, ISO form, lower-case ``t`` and blanks are malformed).  Stop
times are six digits ``HHmmss`` without a date and are computed on seconds of the
day, never through Spark's datetime parser (which rejects hours such as ``13``
under ``hh``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPDATED_AT_PATTERN = "yyyyMMdd'T'HHmmss"
UPDATED_AT_SHAPE = r"^[0-9]{8}T[0-9]{6}\z"
STOP_TIME_SHAPE = r"^[0-9]{6}\z"
DAY_MICROS = 86_400_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_updated_at(c: Column | str) -> Column:
    """Version time as TIMESTAMP read in UTC whatever the session zone; null when null or malformed.

    The fields are cut from the fixed-width text and assembled with
    ``try_make_timestamp``, which rejects impossible dates and times (day 32,
    hour 25, 30 February).
    """
    c = col_(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")
    ts = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2),
                              F.lit("UTC"))
    return F.when(c.rlike(UPDATED_AT_SHAPE), ts)


def is_stop_time(c: Column | str) -> Column:
    """True when the text is exactly six ASCII digits."""
    return col_(c).rlike(STOP_TIME_SHAPE)


def stop_time_seconds(c: Column | str, twelve_hour_clock: bool) -> Column:
    """Seconds of the day of a six-digit time (caller checks the shape first).

    With ``twelve_hour_clock`` hour 12 counts as 0 and other hours as written,
    which is how the published delay report reads its times.
    """
    c = col_(c)
    hour = F.substring(c, 1, 2).cast("int")
    if twelve_hour_clock:
        hour = F.when(hour == 12, F.lit(0)).otherwise(hour)
    return hour * 3600 + F.substring(c, 3, 2).cast("int") * 60 + F.substring(c, 5, 2).cast("int")


def utc_day_start(ts: Column | str) -> Column:
    """Midnight UTC of the timestamp's day, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(DAY_MICROS)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day (DATE) of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int"))


def processing_time_text() -> Column:
    """Wall clock as text in the form ``Tue Mar 05 10:00:00 UTC 2024``."""
    return F.date_format(F.current_timestamp(), "EEE MMM dd HH:mm:ss zzz yyyy")
