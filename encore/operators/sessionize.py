"""Inactivity sessions that stay balanced when one user holds much of the data.

A plain ``Window.partitionBy(user).orderBy(ts)`` sorts each user's whole
history in one task; one heavy account then stalls the job. Here events are
first split into (user, time slice) groups. Inside a slice the window gives
each event its predecessor and counts session starts. A small per-slice
summary (first and last time, number of starts, number of rows) is then
ordered per user, which gives the predecessor of each slice's first event
and the number of sessions and rows before the slice. Joining that summary
back yields, for every event, its previous event time, its session number
and its event number, exactly as a per-user window would.

The result does not depend on the slice width; the width only bounds how many
events one task sorts.

Session summaries alone need no sort over events at all: with slices no
wider than the gap, only a slice's first event can start a session, so
``sessions`` works from per-(user, slice, song) partial aggregates and
orders just the per-slice table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.keys import session_fingerprint
from encore.functions.times import MICROS_PER_MINUTE, duration_seconds, gap_minutes, time_bucket
from encore.operators.predicates import require_not_null, session_start_flag

DEFAULT_GAP_MINUTES = 30
DEFAULT_SLICE_MINUTES = 60

SLICE = "_slice"
_PREV_LOCAL = "_prev_local"
_STARTS_LOCAL = "_starts_local"
_RUN_LOCAL = "_run_local"
_ROW_LOCAL = "_row_local"
_FIRST = "_first"
_LAST = "_last"
_N_STARTS = "_n_starts"
_N_ROWS = "_n_rows"
_PREV_SLICE_LAST = "_prev_slice_last"
_FIRST_FLAG = "_first_flag"
_SESSION_OFFSET = "_session_offset"
_ROW_OFFSET = "_row_offset"


def number_sessions(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_timestamp",
    gap: int = DEFAULT_GAP_MINUTES,
    slice_minutes: int = DEFAULT_SLICE_MINUTES,
    keep_slice: bool = False,
) -> DataFrame:
    """Tag every event with its session.

    Rows with a NULL user or time are dropped. Adds
    ``previous_event_timestamp`` (NULL for a user's first event),
    ``gap_minutes`` (whole minutes since it), ``session_number`` (1, 2, ...
    per user; a session starts at the first event and after every gap of more
    than ``gap`` whole minutes; tied times always share a number) and
    ``event_number`` (1 to n per user in time order; tied times take
    consecutive numbers in an open order).
    """
    e = require_not_null(events, [user, ts]).withColumn(
        SLICE, time_bucket(ts, slice_minutes * MICROS_PER_MINUTE)
    )
    local = Window.partitionBy(user, SLICE).orderBy(ts)
    e = e.withColumn(_PREV_LOCAL, F.lag(ts).over(local)).withColumn(
        _ROW_LOCAL, F.row_number().over(local)
    )
    e = e.withColumn(
        _STARTS_LOCAL,
        F.when(F.col(_PREV_LOCAL).isNotNull() & (gap_minutes(ts, _PREV_LOCAL) > gap), 1).otherwise(0),
    )
    e = e.withColumn(
        _RUN_LOCAL,
        F.sum(_STARTS_LOCAL).over(local.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    per_user = Window.partitionBy(user).orderBy(SLICE)
    before = per_user.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        e.groupBy(user, SLICE)
        .agg(
            F.min(ts).alias(_FIRST),
            F.max(ts).alias(_LAST),
            F.sum(_STARTS_LOCAL).alias(_N_STARTS),
            F.count(F.lit(1)).alias(_N_ROWS),
        )
        .withColumn(_PREV_SLICE_LAST, F.lag(_LAST).over(per_user))
        .withColumn(_FIRST_FLAG, session_start_flag(_FIRST, _PREV_SLICE_LAST, gap))
        .withColumn(
            _SESSION_OFFSET,
            F.coalesce(F.sum(F.col(_FIRST_FLAG) + F.col(_N_STARTS)).over(before), F.lit(0)),
        )
        .withColumn(_ROW_OFFSET, F.coalesce(F.sum(_N_ROWS).over(before), F.lit(0)))
        .select(user, SLICE, _PREV_SLICE_LAST, _FIRST_FLAG, _SESSION_OFFSET, _ROW_OFFSET)
    )

    out = e.join(summary, [user, SLICE])
    previous = F.coalesce(F.col(_PREV_LOCAL), F.col(_PREV_SLICE_LAST))
    out = (
        out.withColumn("previous_event_timestamp", previous)
        .withColumn("gap_minutes", gap_minutes(ts, "previous_event_timestamp"))
        .withColumn(
            "session_number",
            (F.col(_SESSION_OFFSET) + F.col(_FIRST_FLAG) + F.col(_RUN_LOCAL)).cast("long"),
        )
        .withColumn("event_number", (F.col(_ROW_OFFSET) + F.col(_ROW_LOCAL)).cast("long"))
    )
    internal = [_PREV_LOCAL, _STARTS_LOCAL, _RUN_LOCAL, _ROW_LOCAL, _PREV_SLICE_LAST, _FIRST_FLAG,
                _SESSION_OFFSET, _ROW_OFFSET]
    if not keep_slice:
        internal.append(SLICE)
    return out.drop(*internal)


def _slice_starts(
    events: DataFrame, user: str, ts: str, gap: int, slice_minutes: int | None, keep_end: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Events with a slice no wider than the gap, and the numbered slice table.

    Only a slice's first event can start a session, so the slice table (first
    and last time per user and slice, reduced map-side) ordered per user
    decides every session start and gives each slice its session number.
    """
    width = gap if slice_minutes is None else slice_minutes
    if not 0 < width <= gap:
        raise ValueError("slices must be at least one minute and no wider than the gap")
    # Times are never NULL here; the coalesce only tells the optimizer so, so
    # that it adds no NULL test to one use of the events alone, which would
    # stop Spark from sharing a single shuffle of them.
    e = require_not_null(events, [user, ts]).withColumn(
        SLICE, F.coalesce(time_bucket(ts, width * MICROS_PER_MINUTE), F.lit(0).cast("long"))
    )
    per_user = Window.partitionBy(user).orderBy(SLICE)
    slices = (
        e.groupBy(user, SLICE)
        .agg(F.min(ts).alias(_FIRST), F.max(ts).alias(_LAST))
        .withColumn(_PREV_SLICE_LAST, F.lag(_LAST).over(per_user))
        .withColumn(_FIRST_FLAG, session_start_flag(_FIRST, _PREV_SLICE_LAST, gap))
        .withColumn(
            "session_number",
            F.sum(_FIRST_FLAG).over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    end = [F.max(_LAST).over(Window.partitionBy(user, "session_number")).alias("session_end_time")] if keep_end else []
    return e, slices.select(user, SLICE, F.col("session_number").cast("long").alias("session_number"), *end)


def session_numbers(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_timestamp",
    gap: int = DEFAULT_GAP_MINUTES,
    slice_minutes: int | None = None,
    keep_slice: bool = False,
    keep_end: bool = False,
) -> DataFrame:
    """Tag every event with its session number without sorting the events.

    Rows with a NULL user or time are dropped. Numbers run 1, 2, ... per user
    and equal those of ``number_sessions``; the events are only joined to the
    small per-slice table. ``keep_end`` adds ``session_end_time``, the time of
    the session's last event.
    """
    e, slices = _slice_starts(events, user, ts, gap, slice_minutes, keep_end)
    out = e.join(slices, [user, SLICE])
    return out if keep_slice else out.drop(SLICE)


SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_start_time",
    "session_end_time",
    "session_duration_seconds",
    "total_events_in_session",
    "distinct_songs_in_session",
)


def summarize_sessions(
    numbered: DataFrame, user: str = "user_id", ts: str = "event_timestamp", song: str = "song_id"
) -> DataFrame:
    """One row per (user, session number): bounds, duration, events, songs.

    The aggregation is partial on the map side, so even a session holding a
    large share of all events is reduced before the shuffle.
    """
    g = numbered.groupBy(user, "session_number").agg(
        F.min(ts).alias("session_start_time"),
        F.max(ts).alias("session_end_time"),
        F.count(F.lit(1)).alias("total_events_in_session"),
        F.count_distinct(song).alias("distinct_songs_in_session"),
    )
    return g.select(
        session_fingerprint(user, "session_number").alias("session_id"),
        F.col(user).alias("user_id"),
        "session_start_time",
        "session_end_time",
        duration_seconds("session_end_time", "session_start_time").alias("session_duration_seconds"),
        "total_events_in_session",
        "distinct_songs_in_session",
        "session_number",
    )


def sessions(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_timestamp",
    gap: int = DEFAULT_GAP_MINUTES,
    slice_minutes: int | None = None,
    song: str = "song_id",
) -> DataFrame:
    """Split events into inactivity sessions and summarize each (with its number).

    With slices no wider than the gap, two events of one slice are always
    less than ``gap`` minutes apart, so a session can only start at the
    first event of a slice. No sort over events is then needed: events are
    reduced (map-side) to one cell per (user, slice, song) with first time,
    last time and row count; the cells give a per-slice table (at most one
    row per user and slice) that is ordered per user to decide which slices
    start a session and to number them; the cells, joined to those numbers,
    give the sessions.
    """
    width = gap if slice_minutes is None else slice_minutes
    if not 0 < width <= gap:
        raise ValueError("slices must be at least one minute and no wider than the gap")
    # Times are never NULL here; the coalesce only tells the optimizer so, so
    # that it adds no NULL test to one use of the cells alone, which would
    # stop Spark from sharing a single shuffle of the events.
    e = require_not_null(events.select(user, ts, song), [user, ts]).withColumn(
        SLICE, F.coalesce(time_bucket(ts, width * MICROS_PER_MINUTE), F.lit(0).cast("long"))
    )
    cells = e.groupBy(user, SLICE, song).agg(
        F.min(ts).alias(_FIRST), F.max(ts).alias(_LAST), F.count(F.lit(1)).alias(_N_ROWS)
    )
    per_user = Window.partitionBy(user).orderBy(SLICE)
    # The slice table reads all three cell aggregates (the row count through
    # a filter that never drops a slice), so both uses of the cells share
    # one partial aggregate and Spark shuffles the events only once.
    slices = (
        cells.groupBy(user, SLICE)
        .agg(F.min(_FIRST).alias(_FIRST), F.max(_LAST).alias(_LAST), F.sum(_N_ROWS).alias(_N_ROWS))
        .where(F.col(_N_ROWS) > 0)
        .withColumn(_PREV_SLICE_LAST, F.lag(_LAST).over(per_user))
        .withColumn(_FIRST_FLAG, session_start_flag(_FIRST, _PREV_SLICE_LAST, gap))
        .withColumn(
            "session_number",
            F.sum(_FIRST_FLAG).over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .select(user, SLICE, F.col("session_number").cast("long").alias("session_number"))
    )
    numbered = cells.join(slices, [user, SLICE])
    g = numbered.groupBy(user, "session_number").agg(
        F.min(_FIRST).alias("session_start_time"),
        F.max(_LAST).alias("session_end_time"),
        F.sum(_N_ROWS).cast("long").alias("total_events_in_session"),
        F.count_distinct(song).alias("distinct_songs_in_session"),
    )
    return g.select(
        session_fingerprint(user, "session_number").alias("session_id"),
        F.col(user).alias("user_id"),
        "session_start_time",
        "session_end_time",
        duration_seconds("session_end_time", "session_start_time").alias("session_duration_seconds"),
        "total_events_in_session",
        "distinct_songs_in_session",
        "session_number",
    )
