"""Time expressions that do not depend on the session time zone.

Event times are UTC instants. Dates, hours and wire texts are derived with
epoch arithmetic or explicit zone patterns, so the results are the same in a
session set to any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_SECONDS_PER_DAY = 86400


WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_wire_time(text: Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' read as UTC; null when it does not match
    exactly or names no real time."""
    return F.when(text.rlike(WIRE_TIME_PATTERN),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(WIRE_TIME_FORMAT + "X")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0-23."""
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(_SECONDS_PER_DAY * 1_000_000))
    return F.floor(micros_of_day / 3_600_000_000).cast("int")


def utc_text(ts: Column, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """A timestamp rendered as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def epoch_to_event_time(text: Column) -> Column:
    """Epoch seconds (text or number) to a timestamp; null when not an integer."""
    return F.timestamp_seconds(text.try_cast("long"))


def lake_time_columns(ts: Column, prefix: str = "change_timestamp") -> list[Column]:
    """Whole-second timestamp and its UTC date, the lake's partition column."""
    whole = F.timestamp_seconds(F.floor(F.unix_micros(ts) / 1_000_000))
    return [whole.alias(prefix), utc_date(ts).alias(f"{prefix}_date")]


def parse_time_column(col: Column, fmt: str) -> Column:
    """Read a serving-table time column declared as a pattern or an epoch unit.

    ``fmt`` is 'epoch_millis', 'epoch_seconds', 'epoch_days' or a datetime
    pattern read as UTC.
    """
    if fmt == "epoch_millis":
        return F.timestamp_millis(col.cast("long"))
    if fmt == "epoch_seconds":
        return F.timestamp_seconds(col.cast("long"))
    if fmt == "epoch_days":
        return F.timestamp_seconds(col.cast("long") * _SECONDS_PER_DAY)
    return F.try_to_timestamp(F.concat(col.cast("string"), F.lit("Z")), F.lit(fmt + "X"))


def epoch_days_to_seconds(days: Column) -> Column:
    """Epoch days as epoch seconds."""
    return days.cast("long") * _SECONDS_PER_DAY


def epoch_days_to_date(days: Column) -> Column:
    """Epoch days as a date."""
    return F.date_from_unix_date(days.cast("int"))
