"""Event-time expressions.

All arithmetic goes through microseconds since the epoch, so results do not
depend on the session time zone or on clock changes: a day is a UTC day and
a minute is sixty elapsed seconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

# Event-time text that staging accepts: ISO-8601 date and time with a 'T',
# two-digit fields, an optional fraction of 1 to 9 digits and an upper-case Z.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# 1970-01-05, the first Monday after the epoch, is unix day 4.
_FIRST_MONDAY = 4


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(text: Column | str) -> Column:
    """Read ISO-8601 UTC text as a timestamp; NULL for any other text.

    The text is trimmed of spaces, must match ``ISO_UTC_PATTERN`` and must name
    a real date-time. Fraction digits past microseconds are truncated. Bad
    text never raises, whatever the ANSI setting.
    """
    t = F.trim(_c(text))
    return F.when(t.rlike(ISO_UTC_PATTERN), t.try_cast("timestamp"))


def cast_event_time(col: Column | str, data_type) -> Column:
    """Turn an event-time column of any supported type into a UTC timestamp.

    Text goes through ``parse_event_time``; a timestamp passes unchanged; a
    timestamp without zone is read as UTC wall time.
    """
    c = _c(col)
    if isinstance(data_type, StringType):
        return parse_event_time(c)
    if isinstance(data_type, TimestampType):
        return c
    if isinstance(data_type, TimestampNTZType):
        return parse_event_time(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    raise TypeError(f"unsupported event-time type {data_type}")


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time, read as UTC."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def whole_units(micros: Column, unit: int) -> Column:
    """How many whole units fit into a number of microseconds, rounded down; integers throughout."""
    size = F.lit(unit).cast("long")
    return F.call_function("div", micros - F.pmod(micros, size), size)


def elapsed_micros(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))


def gap_minutes(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes elapsed from ``earlier`` to ``later``, rounded down."""
    return whole_units(elapsed_micros(later, earlier), MICROS_PER_MINUTE)


def duration_seconds(end: Column | str, start: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, rounded down."""
    return whole_units(elapsed_micros(end, start), MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = whole_units(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    hours = whole_units(F.unix_micros(_c(ts)), MICROS_PER_HOUR)
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (a date) of the UTC week holding a timestamp."""
    days = whole_units(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days - F.pmod(days - F.lit(_FIRST_MONDAY), F.lit(7)))


def time_bucket(ts: Column | str, bucket_micros: int) -> Column:
    """Index of the fixed-width time slice a timestamp falls in."""
    return whole_units(F.unix_micros(_c(ts)), bucket_micros)
