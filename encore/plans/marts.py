"""The core marts: top songs, active users and user sessions.

Each mart is a ``DataFrame -> DataFrame`` model plus a job that reads the
source tables, stores the mart in full and returns it in its report order.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import table_path
from encore.functions.times import utc_instant
from encore.operators.ordering import order_active_users, order_sessions, order_songs
from encore.operators.predicates import (
    filter_event_type,
    filter_positive_plays,
    filter_time_range,
    time_text_prefilter,
)
from encore.operators.sessionize import (
    DEFAULT_GAP_MINUTES,
    SESSION_COLUMNS,
    sessions,
)
from encore.plans.inputs import raw_events, song_totals
from encore.plans.staging import (
    STAGED_WITH_CONTEXT_SQL,
    TIMED_SQL,
    stage_events,
    stage_song_counts,
    timed_events,
)
from encore.sources.tables import store_table

# The reporting range of the active-users mart: 1 May 2024 to 21 May 2024,
# end excluded.
ACTIVE_RANGE_START = "2024-05-01"
ACTIVE_RANGE_END = "2024-05-21"
# Threshold of the "more than N plays" variant.
ACTIVE_MORE_THAN = 5
# Rolling window of the trailing variant and its default end instant.
TRAILING_DAYS = 7
TRAILING_AS_OF = "2024-05-21"
# Dashboard cut of the top songs list.
TOP_N_SONGS = 100

TOP_SONGS_TABLE = "fct_top_songs"
ACTIVE_USERS_TABLE = "fct_active_users"
USER_SESSIONS_TABLE = "fct_user_sessions"


def top_songs(staged_counts: DataFrame, limit: int | None = None, ordered: bool = True) -> DataFrame:
    """Rows with a positive count, most played first; nothing is aggregated."""
    rows = filter_positive_plays(staged_counts).select(
        "song_id", "song_title", "artist_name", F.col("play_count").alias("total_play_count")
    )
    if not ordered:
        return rows
    listed = order_songs(rows)
    return listed if limit is None else listed.limit(limit)


def active_users(
    staged: DataFrame,
    start: str = ACTIVE_RANGE_START,
    end: str = ACTIVE_RANGE_END,
    more_than: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Plays, distinct songs and last play per user inside ``[start, end)``.

    Users without a play in the range are absent; ``more_than`` keeps only
    users with strictly more plays. The column names keep the reporting
    model's wording even though the range is a parameter.
    """
    plays = filter_time_range(filter_event_type(staged), utc_instant(start), utc_instant(end))
    per_user = plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_plays_last_7_days"),
        F.count_distinct("song_id").alias("distinct_songs_played_last_7_days"),
        F.max("event_timestamp").alias("last_active_time"),
    )
    if more_than is not None:
        per_user = per_user.where(F.col("total_plays_last_7_days") > more_than)
    return order_active_users(per_user) if ordered else per_user


def active_users_trailing(staged: DataFrame, as_of: str = TRAILING_AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Active users over the ``days`` days before ``as_of`` (end excluded)."""
    end = datetime.fromisoformat(as_of)
    start = (end - timedelta(days=days)).isoformat()
    return active_users(staged, start=start, end=end.isoformat())


def user_sessions(
    staged: DataFrame, gap: int = DEFAULT_GAP_MINUTES, slice_minutes: int | None = None
) -> DataFrame:
    """Sessions of every user (all event types), split at gaps over ``gap`` minutes."""
    return order_sessions(sessions(staged, gap=gap, slice_minutes=slice_minutes).select(*SESSION_COLUMNS))


def top_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the top songs table and return it, most played first."""
    mart = top_songs(stage_song_counts(song_totals(spark, tables_dir)), ordered=False)
    stored = store_table(mart, table_path(spark, TOP_SONGS_TABLE))
    return order_songs(stored)


def top_n_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first hundred rows of the top songs list."""
    return top_songs(stage_song_counts(song_totals(spark, tables_dir)), limit=TOP_N_SONGS)


def _events_in_range(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    """Staged events, with a scan-level prefilter on the raw time text."""
    return stage_events(time_text_prefilter(raw_events(spark, tables_dir), start, end))


def active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the active users table of the fixed May range and return it ordered."""
    mart = active_users(_events_in_range(spark, tables_dir, ACTIVE_RANGE_START, ACTIVE_RANGE_END), ordered=False)
    return order_active_users(store_table(mart, table_path(spark, ACTIVE_USERS_TABLE)))


def active_users_over_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users of the fixed May range with more than five plays."""
    staged = _events_in_range(spark, tables_dir, ACTIVE_RANGE_START, ACTIVE_RANGE_END)
    return active_users(staged, more_than=ACTIVE_MORE_THAN)


def active_users_trailing_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users over the seven days before 21 May 2024."""
    end = datetime.fromisoformat(TRAILING_AS_OF)
    start = (end - timedelta(days=TRAILING_DAYS)).isoformat()
    return active_users_trailing(_events_in_range(spark, tables_dir, start, TRAILING_AS_OF))


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the user sessions table and return it by user and start time."""
    mart = sessions(timed_events(spark, tables_dir)).select(*SESSION_COLUMNS)
    return order_sessions(store_table(mart, table_path(spark, USER_SESSIONS_TABLE)))


# DuckDB statements of the marts, used to check the Spark jobs.

TOP_SONGS_SQL = """SELECT song_id, song_title, artist_name, play_count AS total_play_count
FROM song_count WHERE play_count > 0 ORDER BY total_play_count DESC, song_id"""

TOP_N_SONGS_SQL = TOP_SONGS_SQL + " LIMIT 100"


def _active_users_sql(start: str, end: str, more_than: int | None = None) -> str:
    having = f"HAVING count(*) > {more_than}" if more_than is not None else ""
    return f"""SELECT user_id, count(*) AS total_plays_last_7_days,
  count(DISTINCT song_id) AS distinct_songs_played_last_7_days, max(event_timestamp) AS last_active_time
FROM ({STAGED_WITH_CONTEXT_SQL})
WHERE event_type = 'play' AND event_timestamp >= TIMESTAMP '{start}' AND event_timestamp < TIMESTAMP '{end}'
GROUP BY user_id {having}
ORDER BY total_plays_last_7_days DESC, last_active_time DESC, user_id"""


ACTIVE_USERS_SQL = _active_users_sql("2024-05-01", "2024-05-21")
ACTIVE_USERS_OVER_THRESHOLD_SQL = _active_users_sql("2024-05-01", "2024-05-21", 5)
ACTIVE_USERS_TRAILING_7D_SQL = _active_users_sql("2024-05-14", "2024-05-21")

# Sessions in SQL: a start flag per event, a running count, one row per session.
def session_events_sql(timed: str = TIMED_SQL) -> str:
    """Every timed event with its gap and session number (DuckDB)."""
    return f"""WITH timed AS ({timed}),
gaps AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS previous_event_timestamp
  FROM timed),
flags AS (
  SELECT *, (epoch_us(event_timestamp) - epoch_us(previous_event_timestamp)) // 60000000 AS gap_minutes,
    CASE WHEN previous_event_timestamp IS NULL
      OR (epoch_us(event_timestamp) - epoch_us(previous_event_timestamp)) // 60000000 > 30 THEN 1 ELSE 0 END AS flag
  FROM gaps)
SELECT *, sum(flag) OVER (PARTITION BY user_id ORDER BY event_timestamp
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
FROM flags"""


def sessions_sql(timed: str = TIMED_SQL) -> str:
    """One row per session of the timed events (DuckDB)."""
    return f"""WITH numbered AS ({session_events_sql(timed)}),
grouped AS (
  SELECT user_id, session_number, min(event_timestamp) AS session_start_time,
    max(event_timestamp) AS session_end_time, count(*) AS total_events_in_session,
    count(DISTINCT song_id) AS distinct_songs_in_session
  FROM numbered GROUP BY user_id, session_number)
SELECT CAST(CASE WHEN h >= 9223372036854775808 THEN h - 18446744073709551616 ELSE h END AS BIGINT) AS session_id,
  user_id, session_start_time, session_end_time,
  (epoch_us(session_end_time) - epoch_us(session_start_time)) // 1000000 AS session_duration_seconds,
  total_events_in_session, distinct_songs_in_session
FROM (SELECT *, CAST(CAST(('0x' || substr(md5(user_id || ':' || CAST(session_number AS VARCHAR)), 1, 16)) AS UBIGINT)
  AS HUGEINT) AS h FROM grouped)"""


SESSION_EVENTS_SQL = session_events_sql()
SESSIONS_SQL = sessions_sql()

USER_SESSIONS_SQL = SESSIONS_SQL + " ORDER BY user_id, session_start_time"
