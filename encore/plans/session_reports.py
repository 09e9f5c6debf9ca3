"""Reports that look inside sessions: listeners at the same time, what follows a search, and time spent with songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date, whole_units
from encore.operators.asof import latest_value
from encore.operators.predicates import PLAY
from encore.operators.sessionize import SLICE, session_numbers, sessions
from encore.plans.marts import SESSION_EVENTS_SQL, SESSIONS_SQL
from encore.plans.staging import timed_events

SEARCH = "search"
KEEPING = ("like", "add_to_playlist")
#: Events after which the song before them is no longer heard.
ENDING = (PLAY, "skip", "pause", "logout")


def peak_concurrent_listeners(session_rows: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each UTC hour, and all sessions open in it.

    A session is cut at the hours it touches, so every hour is counted on its
    own. Within an hour the sessions that begin and end are summed up per
    instant and put in order minute by minute; what is open when a minute begins
    is the sum of the minutes before it. So a busy hour is spread over 60 tasks.
    """
    start, end = F.unix_micros("session_start_time"), F.unix_micros("session_end_time")
    hours = F.explode(F.sequence(whole_units(start, MICROS_PER_HOUR), whole_units(end, MICROS_PER_HOUR))).alias("_hour")
    pieces = session_rows.select(start.alias("_start"), end.alias("_end"), hours)
    opens = F.greatest("_start", F.col("_hour") * MICROS_PER_HOUR)
    # Both ends belong to a session, so it is closed one microsecond after the last.
    change = F.explode(F.array(
        F.struct(opens.alias("at"), F.lit(1).alias("by")), F.struct((F.col("_end") + 1).alias("at"), F.lit(-1).alias("by"))
    )).alias("_change")
    changes = pieces.select("_hour", change).where(F.col("_change.at") < (F.col("_hour") + 1) * MICROS_PER_HOUR)
    instants = changes.groupBy("_hour", F.col("_change.at").alias("_at")).agg(
        F.sum("_change.by").alias("_by"), F.count(F.when(F.col("_change.by") > 0, 1)).alias("_opened")
    ).withColumn("_minute", whole_units(F.col("_at"), MICROS_PER_MINUTE))
    inside = Window.partitionBy("_hour", "_minute").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = instants.withColumn("_open", F.sum("_by").over(inside)).groupBy("_hour", "_minute").agg(
        F.max("_open").alias("_peak"), F.sum("_by").alias("_by"), F.sum("_opened").alias("_opened")
    )
    earlier = Window.partitionBy("_hour").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = minutes.withColumn("_peak", F.col("_peak") + F.coalesce(F.sum("_by").over(earlier), F.lit(0)))
    return peaks.groupBy(F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR).alias("hour_start")).agg(
        F.max("_peak").alias("peak_listeners"), F.sum("_opened").alias("open_sessions")
    )


def search_funnel_daily(timed: DataFrame) -> DataFrame:
    """Sessions per UTC start date, and how many go from a search to a later play and on to keeping a song.

    The earliest search leaves the most room for a play after it, and the
    earliest such play for what follows. So each step is a minimum per session
    over the events after the step before; no session is put in order.
    """
    events = session_numbers(timed.select("user_id", "event_timestamp", "event_type"))
    session = ["user_id", "session_number"]
    at = F.col("event_timestamp")
    first = lambda rule, name: F.min(F.when(rule, at)).alias(name)
    funnel = events.groupBy(*session).agg(F.min(at).alias("_start"), first(F.col("event_type") == SEARCH, "_searched"))
    later = events.where(F.col("event_type").isin(PLAY, *KEEPING))
    for types, since, name in (((PLAY,), "_searched", "_played"), (KEEPING, "_played", "_kept")):
        step = later.where(F.col("event_type").isin(*types)).join(funnel.select(*session, since).where(F.col(since).isNotNull()), session)
        funnel = funnel.join(step.groupBy(*session).agg(first(at > F.col(since), name)), session, "left")
    return funnel.groupBy(utc_date("_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_searched").alias("searched"), F.count("_played").alias("played"), F.count("_kept").alias("kept")
    )


def song_listening_time(timed: DataFrame) -> DataFrame:
    """Per song, how often listening to it began and for how long it went on.

    A listen begins with a play and ends with the session's next later event
    that ends one, or else with the session. Of several songs played at one
    instant the smallest id counts. Sessions of a user follow one another, so
    the next ending of the user, cut at the end of the session, is the right
    one, and it is found without putting a session in order in one task.

    Other events only matter for where sessions end, which is known by time
    slice. So only events that end a listen are shuffled, by user and slice, and
    every later step leaves them where they are.
    """
    numbered = session_numbers(timed.select("user_id", "event_timestamp", "event_type", "song_id"), keep_slice=True, keep_end=True)
    close, instant = F.unix_micros("session_end_time").alias("_close"), F.unix_micros("event_timestamp").alias("_instant")
    instants = numbered.where(F.col("event_type").isin(*ENDING)).groupBy("user_id", SLICE, close, instant).agg(
        F.min(F.when(F.col("event_type") == PLAY, F.col("song_id"))).alias("song_id")
    )
    # Time runs backwards here, so the latest value is the next one.
    followed = latest_value(instants, "user_id", -F.col("_instant"), "_instant", "_next", including=False, slices=SLICE)
    length = F.least("_next", "_close") - F.col("_instant")
    return followed.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("listens"), whole_units(F.sum(length), MICROS_PER_SECOND).alias("listened_seconds")
    )


def peak_concurrent_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_listeners(sessions(timed_events(spark, tables_dir)))


def search_funnel_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_funnel_daily(timed_events(spark, tables_dir))


def song_listening_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_listening_time(timed_events(spark, tables_dir))


# DuckDB statements of the reports, used to check the Spark jobs.
PEAK_CONCURRENT_LISTENERS_SQL = f"""WITH s AS (SELECT session_start_time AS a, session_end_time AS b FROM ({SESSIONS_SQL})),
pieces AS (SELECT h AS hour_start, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS b
  FROM s, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS t(h)),
instants AS (SELECT x.hour_start, x.a, count(*) AS open FROM (SELECT DISTINCT hour_start, a FROM pieces) x
  JOIN pieces y ON x.hour_start = y.hour_start AND y.a <= x.a AND y.b >= x.a GROUP BY ALL)
SELECT hour_start, max(open) AS peak_listeners, any_value(n) AS open_sessions
FROM instants JOIN (SELECT hour_start, count(*) AS n FROM pieces GROUP BY ALL) USING (hour_start) GROUP BY hour_start"""

SEARCH_FUNNEL_DAILY_SQL = f"""WITH e AS (SELECT user_id, session_number, event_type, event_timestamp AS t FROM ({SESSION_EVENTS_SQL})),
s AS (SELECT user_id, session_number, min(t) AS started, min(t) FILTER (event_type = 'search') AS searched FROM e GROUP BY ALL),
p AS (SELECT user_id, session_number, min(t) AS played FROM e JOIN s USING (user_id, session_number)
  WHERE event_type = 'play' AND t > searched GROUP BY ALL),
k AS (SELECT DISTINCT user_id, session_number, true AS kept FROM e JOIN p USING (user_id, session_number)
  WHERE event_type IN ('like', 'add_to_playlist') AND t > played)
SELECT CAST(started AS DATE) AS session_date, count(*) AS sessions, count(searched) AS searched, count(played) AS played,
  count(kept) AS kept
FROM s LEFT JOIN p USING (user_id, session_number) LEFT JOIN k USING (user_id, session_number) GROUP BY 1"""

SONG_LISTENING_TIME_SQL = f"""WITH i AS (SELECT user_id, session_number, event_timestamp AS t,
    min(song_id) FILTER (event_type = 'play') AS song_id, bool_or(event_type IN ('play', 'skip', 'pause', 'logout')) AS ends
  FROM ({SESSION_EVENTS_SQL}) GROUP BY ALL),
l AS (SELECT song_id, t, coalesce(
    min(CASE WHEN ends THEN t END) OVER (PARTITION BY user_id, session_number ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
    max(t) OVER (PARTITION BY user_id, session_number)) AS until FROM i)
SELECT song_id, count(*) AS listens, sum(epoch_us(until) - epoch_us(t)) // 1000000 AS listened_seconds
FROM l WHERE song_id IS NOT NULL GROUP BY song_id"""
