"""Staging models: cleaned raw events and the per-song totals, exposed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import cast_event_time
from encore.operators.predicates import filter_positive_plays, require_not_null
from encore.plans.inputs import raw_events, song_totals
from encore.sources.tables import expose_view

STAGED_EVENTS_VIEW = "stg_raw_user_events"
STAGED_SONG_COUNTS_VIEW = "stg_song_counts"

STAGED_COLUMNS = ("user_id", "event_type", "event_timestamp", "song_id", "song_title", "artist_name")
REQUIRED_COLUMNS = ("user_id", "event_type", "timestamp")


def stage_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows missing the user, type or time text; parse the time as UTC.

    Empty text passes. Unreadable time text stays as a NULL
    ``event_timestamp`` and the row is kept, so later models decide whether
    they need a time. Other columns are copied as given; ``keep`` adds raw
    columns (such as ``device`` or ``location``) from the same row.
    """
    rows = require_not_null(raw, list(REQUIRED_COLUMNS))
    event_time = cast_event_time("timestamp", raw.schema["timestamp"].dataType)
    return rows.select(
        "user_id",
        "event_type",
        event_time.alias("event_timestamp"),
        "song_id",
        "song_title",
        "artist_name",
        *keep,
    )


def stage_song_counts(song_count: DataFrame, positive_only: bool = False) -> DataFrame:
    """The four columns of the per-song totals, unchanged (optionally counts > 0)."""
    out = song_count.select("song_id", "song_title", "artist_name", F.col("play_count").cast("long"))
    return filter_positive_plays(out) if positive_only else out


def staged_events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return stage_events(raw_events(spark, tables_dir), keep)


def timed_events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged events that have a readable event time."""
    return staged_events(spark, tables_dir, keep).where(F.col("event_timestamp").isNotNull())


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events, also exposed to SQL as ``stg_raw_user_events``."""
    return expose_view(staged_events(spark, tables_dir), STAGED_EVENTS_VIEW)


def stage_song_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged song totals, also exposed to SQL as ``stg_song_counts``."""
    return expose_view(stage_song_counts(song_totals(spark, tables_dir)), STAGED_SONG_COUNTS_VIEW)


# DuckDB statement of the staging rule, used to check the Spark jobs: the
# event time of trimmed ISO text with a T, two-digit fields (hour 00 to 23),
# an optional fraction of 1 to 9 digits (cut to microseconds) and a Z.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(trim("timestamp", ' '),
    '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{1,9})?Z')
  THEN try_cast(regexp_replace(regexp_replace(trim("timestamp", ' '), '(\.\d{6})\d+Z$', '\1Z'), 'Z$', '')
    AS TIMESTAMP) END"""



def staged_sql(source: str = "listen_events") -> str:
    """Staged rows of a relation with the raw event columns (DuckDB)."""
    return f"""SELECT user_id, event_type, {EVENT_TIME_SQL} AS event_timestamp, song_id,
  song_title, artist_name, device, location
FROM {source}
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL"""


def timed_sql(source: str = "listen_events") -> str:
    return f"SELECT * FROM ({staged_sql(source)}) WHERE event_timestamp IS NOT NULL"


STAGED_WITH_CONTEXT_SQL = staged_sql()

TIMED_SQL = timed_sql()

STAGE_EVENTS_SQL = f"""SELECT user_id, event_type, event_timestamp, song_id, song_title, artist_name
FROM ({STAGED_WITH_CONTEXT_SQL})"""

STAGE_SONG_COUNTS_SQL = "SELECT song_id, song_title, artist_name, play_count FROM song_count"
