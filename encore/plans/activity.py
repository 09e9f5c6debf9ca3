"""Audience and activity reports over staged events.

Distinct-listener counts are computed by first reducing to one row per
(group, listener) and then counting, which Spark does with partial
aggregation on both steps; a heavy listener or a busy day never funnels its
raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.times import utc_date, utc_hour, utc_week_start
from encore.operators.aggregates import play_activity
from encore.operators.ordering import top_k_per_group
from encore.operators.predicates import PLAY
from encore.operators.sessionize import sessions
from encore.plans.marts import SESSIONS_SQL
from encore.plans.staging import (
    STAGED_WITH_CONTEXT_SQL,
    TIMED_SQL,
    staged_events,
    timed_events,
)

TOP_USERS = 100
TOP_SONGS_PER_LOCATION = 10
WEEK_DAYS = 7


def _plays(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("event_type") == PLAY)


def daily_active_users(timed: DataFrame) -> DataFrame:
    """Distinct listeners with a play and plays per UTC day."""
    plays = _plays(timed).withColumn("activity_date", utc_date("event_timestamp"))
    return play_activity(plays, ["activity_date"])


def weekly_active_users_daily(timed: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """For each date D, listeners and plays in the ``days`` days ending on D.

    Plays are first reduced to (listener, date) counts; each of those rows is
    then credited to the ``days`` window-end dates it belongs to, so the
    fan-out is bounded by the window length, not by the data.
    """
    per_day = (
        _plays(timed)
        .groupBy("user_id", utc_date("event_timestamp").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    credited = per_day.select(
        "user_id",
        "n",
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("window_end_date"),
    )
    return credited.groupBy("window_end_date").agg(
        F.count_distinct("user_id").alias("active_users"), F.sum("n").cast("long").alias("plays")
    )


def location_daily_active_users(timed: DataFrame) -> DataFrame:
    """Distinct listeners and plays per (UTC date, listener location)."""
    plays = _plays(timed).withColumn("activity_date", utc_date("event_timestamp"))
    return play_activity(plays, ["activity_date", "location"])


def device_mix_daily(timed: DataFrame) -> DataFrame:
    """Events and distinct listeners per (UTC date, device), all event types."""
    rows = timed.withColumn("activity_date", utc_date("event_timestamp"))
    return rows.groupBy("activity_date", "device").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def hourly_event_counts(timed: DataFrame) -> DataFrame:
    """Events and distinct users per (UTC hour, event type)."""
    rows = timed.withColumn("event_hour", utc_hour("event_timestamp"))
    return rows.groupBy("event_hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def new_listeners_daily(timed: DataFrame) -> DataFrame:
    """Per UTC day: active users, first-time users and returning users."""
    user_days = timed.select("user_id", utc_date("event_timestamp").alias("activity_date")).distinct()
    first_days = user_days.groupBy("user_id").agg(F.min("activity_date").alias("activity_date"))
    active = user_days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_users"))
    new = first_days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("new_users"))
    joined = active.join(new, "activity_date", "left")
    new_users = F.coalesce(F.col("new_users"), F.lit(0)).cast("long")
    return joined.select(
        "activity_date",
        "active_users",
        new_users.alias("new_users"),
        (F.col("active_users") - new_users).alias("returning_users"),
    )


def weekly_retention_cohorts(timed: DataFrame) -> DataFrame:
    """Listeners per first-play week still playing 0, 1, 2, ... weeks later."""
    user_weeks = _plays(timed).select("user_id", utc_week_start("event_timestamp").alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = user_weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    retained = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("retained_users"))
    return retained.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "retained_users"
    )


def top_users_by_plays(staged: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """The listeners with the most plays, ranked 1..limit (ties by user id)."""
    per_user = _plays(staged).groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.desc("plays"), F.asc("user_id")]
    top = per_user.orderBy(*order).limit(limit)
    ranked = top.withColumn("user_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("user_rank", "user_id", "plays").orderBy("user_rank")


def top_songs_per_location(staged: DataFrame, k: int = TOP_SONGS_PER_LOCATION) -> DataFrame:
    """The ``k`` most played songs in each listener location."""
    plays = _plays(staged).where(F.col("song_id").isNotNull() & F.col("location").isNotNull())
    per_song = plays.groupBy("location", "song_id").agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_k_per_group(
        per_song, ["location"], [F.desc("play_count"), F.asc("song_id")], k, "song_rank"
    )
    return ranked.select("location", "song_rank", "song_id", "play_count")


def user_listening_summary(timed: DataFrame) -> DataFrame:
    """One profile row per listener: activity totals and session statistics."""
    is_play = F.col("event_type") == PLAY
    totals = timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, 1)).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song_id"))).alias("distinct_songs"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    per_user_sessions = sessions(timed).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration_seconds").cast("long").alias("total_session_seconds"),
    )
    return totals.join(per_user_sessions, "user_id", "left").select(
        "user_id",
        "events",
        "plays",
        "distinct_songs",
        "first_event_time",
        "last_event_time",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("total_session_seconds", F.lit(0)).cast("long").alias("total_session_seconds"),
    )


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(timed_events(spark, tables_dir))


def weekly_active_users_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_active_users_daily(timed_events(spark, tables_dir))


def location_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_daily_active_users(timed_events(spark, tables_dir, keep=("location",)))


def device_mix_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_mix_daily(timed_events(spark, tables_dir, keep=("device",)))


def hourly_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_event_counts(timed_events(spark, tables_dir))


def new_listeners_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_listeners_daily(timed_events(spark, tables_dir))


def weekly_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_retention_cohorts(timed_events(spark, tables_dir))


def top_users_by_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_plays(staged_events(spark, tables_dir))


def top_songs_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_songs_per_location(staged_events(spark, tables_dir, keep=("location",)))


def user_listening_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_listening_summary(timed_events(spark, tables_dir))


# DuckDB statements of these reports, used to check the Spark jobs.
DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST(event_timestamp AS DATE) AS activity_date,
  count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM ({TIMED_SQL}) WHERE event_type = 'play' GROUP BY 1"""

WEEKLY_ACTIVE_USERS_DAILY_SQL = f"""WITH plays AS (
  SELECT user_id, CAST(event_timestamp AS DATE) AS d FROM ({TIMED_SQL}) WHERE event_type = 'play'),
ends AS (SELECT DISTINCT d + CAST(k AS INTEGER) AS window_end_date FROM plays, range(7) AS r(k))
SELECT window_end_date, count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM ends JOIN plays ON plays.d > ends.window_end_date - 7 AND plays.d <= ends.window_end_date
GROUP BY window_end_date"""

LOCATION_DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST(event_timestamp AS DATE) AS activity_date, location,
  count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM ({TIMED_SQL}) WHERE event_type = 'play' GROUP BY 1, 2"""

DEVICE_MIX_DAILY_SQL = f"""SELECT CAST(event_timestamp AS DATE) AS activity_date, device,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM ({TIMED_SQL}) GROUP BY 1, 2"""

HOURLY_EVENT_COUNTS_SQL = f"""SELECT date_trunc('hour', event_timestamp) AS event_hour, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM ({TIMED_SQL}) GROUP BY 1, 2"""

NEW_LISTENERS_DAILY_SQL = f"""WITH ud AS (
  SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS d FROM ({TIMED_SQL})),
firsts AS (SELECT user_id, min(d) AS first_d FROM ud GROUP BY user_id)
SELECT ud.d AS activity_date, count(*) AS active_users,
  count(*) FILTER (WHERE firsts.first_d = ud.d) AS new_users,
  count(*) FILTER (WHERE firsts.first_d < ud.d) AS returning_users
FROM ud JOIN firsts USING (user_id) GROUP BY ud.d"""

WEEKLY_RETENTION_COHORTS_SQL = f"""WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS w
  FROM ({TIMED_SQL}) WHERE event_type = 'play'),
c AS (SELECT user_id, min(w) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.w - c.cohort_week) // 7 AS INTEGER) AS week_offset, sizes.cohort_size,
  count(*) AS retained_users
FROM uw JOIN c USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3"""

TOP_USERS_BY_PLAYS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS user_rank,
  user_id, plays
FROM (SELECT user_id, count(*) AS plays FROM ({STAGED_WITH_CONTEXT_SQL}) WHERE event_type = 'play' GROUP BY user_id)
QUALIFY user_rank <= 100 ORDER BY user_rank"""

TOP_SONGS_PER_LOCATION_SQL = f"""SELECT location, CAST(song_rank AS INTEGER) AS song_rank, song_id, play_count FROM (
  SELECT location, song_id, count(*) AS play_count,
    row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, song_id) AS song_rank
  FROM ({STAGED_WITH_CONTEXT_SQL})
  WHERE event_type = 'play' AND song_id IS NOT NULL AND location IS NOT NULL
  GROUP BY location, song_id) WHERE song_rank <= 10"""

USER_LISTENING_SUMMARY_SQL = f"""WITH t AS ({TIMED_SQL}),
totals AS (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'play') AS plays,
    count(DISTINCT song_id) FILTER (WHERE event_type = 'play') AS distinct_songs,
    min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time
  FROM t GROUP BY user_id),
s AS (SELECT user_id, count(*) AS sessions, CAST(sum(session_duration_seconds) AS BIGINT) AS total_session_seconds
  FROM ({SESSIONS_SQL}) GROUP BY user_id)
SELECT totals.*, coalesce(s.sessions, 0) AS sessions, coalesce(s.total_session_seconds, 0) AS total_session_seconds
FROM totals LEFT JOIN s USING (user_id)"""


def listener_churn_weekly(timed: DataFrame) -> DataFrame:
    """Per Monday week: listeners with a play, how many play again the next week, how many do not.

    Weeks are reported up to the last week before the latest week with plays,
    so that every reported week has a following week to look at.
    """
    user_weeks = _plays(timed).select("user_id", utc_week_start("event_timestamp").alias("week")).distinct()
    following = user_weeks.select("user_id", F.date_sub("week", 7).alias("week"), F.lit(1).alias("_back"))
    joined = user_weeks.join(following, ["user_id", "week"], "left")
    per_week = joined.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"), F.count("_back").alias("retained_next_week")
    )
    last = per_week.agg(F.max("week").alias("_last"))
    return (
        per_week.join(F.broadcast(last), F.col("week") < F.col("_last"))
        .select(
            F.col("week").alias("week_start"),
            "active_users",
            "retained_next_week",
            (F.col("active_users") - F.col("retained_next_week")).alias("churned_next_week"),
        )
    )


def listener_churn_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_churn_weekly(timed_events(spark, tables_dir))


LISTENER_CHURN_WEEKLY_SQL = f"""WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS w
  FROM ({TIMED_SQL}) WHERE event_type = 'play')
SELECT a.w AS week_start, count(*) AS active_users, count(b.user_id) AS retained_next_week,
  count(*) - count(b.user_id) AS churned_next_week
FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.w = a.w + 7
WHERE a.w < (SELECT max(w) FROM uw)
GROUP BY a.w"""
