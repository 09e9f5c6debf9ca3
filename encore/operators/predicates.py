"""Row filters and flags used by staging and the marts.

Each filter is a plain ``where`` so that Catalyst pushes it into the Parquet
scan when it tests a stored column.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.times import gap_minutes

PLAY = "play"


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL; empty text passes."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond)


def filter_event_type(df: DataFrame, event_type: str = PLAY) -> DataFrame:
    """Keep one event type, compared exactly (case and spaces matter)."""
    return df.where(F.col("event_type") == F.lit(event_type))


def filter_time_range(df: DataFrame, start: Column, end: Column, ts: str = "event_timestamp") -> DataFrame:
    """Keep the half-open range ``[start, end)``; NULL times fall out."""
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def filter_positive_plays(df: DataFrame, column: str = "play_count") -> DataFrame:
    """Drop zero, negative and NULL counts."""
    return df.where(F.col(column) > 0)


def session_start_flag(ts: Column | str, previous: Column | str, gap: int = 30) -> Column:
    """1 for a user's first event or one after more than ``gap`` whole minutes."""
    t = F.col(ts) if isinstance(ts, str) else ts
    p = F.col(previous) if isinstance(previous, str) else previous
    return F.when(p.isNull(), F.lit(1)).when(gap_minutes(t, p) > gap, F.lit(1)).otherwise(F.lit(0))


def time_text_prefilter(raw: DataFrame, start: str, end: str, column: str = "timestamp") -> DataFrame:
    """Drop raw rows whose time text cannot fall in ``[start, end)``.

    Readable time text is fixed-width ISO, so its string order is its time
    order; text of an instant in the range sorts between the two dates, and
    text with leading spaces (read after trimming) is kept as well. The test
    is on the stored column, so Parquet can skip row groups with it; the
    exact range test still follows after parsing.
    """
    text = F.col(column)
    end_day = datetime.fromisoformat(end)
    last_day = end_day.date() if end_day.time() == time(0) else end_day.date() + timedelta(days=1)
    upper = last_day.isoformat()
    lower = datetime.fromisoformat(start).date().isoformat()
    return raw.where(((text >= F.lit(lower)) & (text < F.lit(upper))) | text.startswith(" "))
