"""Run the streaming jobs once over a file-backed topic and read their tables.

These helpers drive a job with an ``availableNow`` trigger: it processes
every record present in the topic folder, commits its checkpoint and stops.
Run again with the same checkpoint, it picks up only records added since.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.config import fresh_path, use_utc
from encore.plans.inputs import TOPIC_RECORDS
from encore.plans.marts import sessions_sql
from encore.plans.messages import DECODED_RECORDS_SQL, TOPIC_EVENTS_SQL, TOPIC_TIMED_SQL
from encore.plans.staging import EVENT_TIME_SQL
from encore.plans.warehouse import LAKE_ROWS_SQL
from encore.sources.lake import LAKE_COLUMNS
from encore.sources.topic import TOPIC_RECORD_SCHEMA, file_topic_stream
from encore.streaming import jobs


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic table of a tables directory, read as a stream of records.

    The table may be one file or a folder of files. The braces make the path a
    pattern, which a file stream accepts for both.
    """
    return file_topic_stream(spark, f"{tables_dir.rstrip('/')}/{{{TOPIC_RECORDS}}}.parquet", glob="*")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Records far in the future. They move the watermark past every real window, so
# that all of them close; their own windows stay open and are never written.
# There is a play and a reaction, as a join of the two waits for both.
_CLOSING_PAYLOADS = tuple(
    f'{{"user_id": "end-of-stream", "event_type": "{kind}", "timestamp": "2999-01-01T00:00:00Z", "song_id": "end-of-stream"}}'
    for kind in ("play", "like")
)


def run_and_close(records: Callable[[], DataFrame], job: Callable[..., StreamingQuery], folder: str) -> DataFrame:
    """Run an event-time job over a finite stream to its complete result.

    Such a job withholds windows until the watermark has passed them, so the
    last days of a stream that ends would never appear. First the job reads
    everything that ``records`` (a function that opens the stream) has, in as
    many batches as it takes, and commits it. Only then closing records far
    in the future are added and the job resumed, which closes what is left.

    ``folder`` is new storage shared by the cluster. It receives the table and
    its checkpoint as a pair. The checkpoint is finished afterwards: the
    watermark has passed all real time, so later records would be late.
    """
    closing = f"{folder}/closing"
    spark = records().sparkSession
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(closing)

    def run() -> None:
        stream = records().unionByName(file_topic_stream(spark, closing))
        run_to_end(job(stream, f"{folder}/table", f"{folder}/checkpoint", once=True))

    run()
    end = datetime(2999, 1, 1, tzinfo=timezone.utc)
    rows = [(None, bytearray(text, "utf-8"), "end-of-stream", 0, k, end, 0) for k, text in enumerate(_CLOSING_PAYLOADS)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(closing)
    run()
    return spark.read.parquet(f"{folder}/table")


def _closed(spark: SparkSession, tables_dir: str, job: Callable[..., StreamingQuery]) -> DataFrame:
    use_utc(spark)
    return run_and_close(lambda: topic_stream(spark, tables_dir), job, fresh_path(spark, "streams"))


def stream_events_to_lake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic appended to a new lake."""
    use_utc(spark)
    run = fresh_path(spark, "streams")
    run_to_end(jobs.events_to_lake(topic_stream(spark, tables_dir), f"{run}/lake", f"{run}/checkpoint", once=True))
    return spark.read.parquet(f"{run}/lake").select(*LAKE_COLUMNS)


def _counts(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    run = fresh_path(spark, "streams")
    run_to_end(jobs.running_counts(topic_stream(spark, tables_dir), kind, f"{run}/table", f"{run}/checkpoint", once=True))
    return spark.read.parquet(f"{run}/table")


def stream_song_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, "songs")


def stream_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, "event_types")


def stream_location_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, "locations")


def stream_now_playing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every listener plays at the end of the topic."""
    use_utc(spark)
    run = fresh_path(spark, "streams")
    run_to_end(jobs.now_playing(topic_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint", once=True))
    return spark.read.parquet(f"{run}/table")


def stream_dedupe_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload of the topic once per delivery, without its retries."""
    return _closed(spark, tables_dir, jobs.dedupe_messages).select(*jobs.DEDUPED_COLUMNS)


def stream_play_reactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play of the topic with the first reaction to it."""
    return _closed(spark, tables_dir, jobs.play_reactions)


def stream_user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of the topic's listeners."""
    return _closed(spark, tables_dir, jobs.user_sessions)


def stream_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active listeners and plays of every UTC day."""
    return _closed(spark, tables_dir, jobs.daily_active_users)


def stream_weekly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active listeners and plays of every seven-day window."""
    return _closed(spark, tables_dir, jobs.weekly_active_users)


def stream_hourly_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and listeners of every hour and event type."""
    return _closed(spark, tables_dir, jobs.hourly_event_counts)


def stream_top_songs_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played songs of every hour."""
    top = _closed(spark, tables_dir, jobs.top_songs_hourly)
    return top.select("window_start", F.col("song_rank").cast("int").alias("song_rank"), "song_id", "play_count")


# DuckDB statements of the final tables, used to check the stream jobs: a
# finished stream equals the same counts done in one batch.
STREAM_EVENTS_TO_LAKE_SQL = LAKE_ROWS_SQL

STREAM_SONG_COUNTS_SQL = f"""SELECT song_id, song_title, artist_name, count(*) AS play_count
FROM ({DECODED_RECORDS_SQL}) WHERE event_type = 'play' AND song_id IS NOT NULL
GROUP BY song_id, song_title, artist_name"""

STREAM_EVENT_COUNTS_SQL = f"""SELECT event_type, song_id, count(*) AS event_count
FROM ({DECODED_RECORDS_SQL}) GROUP BY event_type, song_id"""

STREAM_LOCATION_COUNTS_SQL = f"""SELECT location, song_id, count(*) AS event_count
FROM ({DECODED_RECORDS_SQL}) GROUP BY location, song_id"""

STREAM_DEDUPE_MESSAGES_SQL = f"""SELECT topic, "partition", "offset", record_time, user_id, event_type, "timestamp",
  song_id, song_title, artist_name, device, location
FROM ({DECODED_RECORDS_SQL})
QUALIFY value IS NULL
  OR lag(record_time) OVER (PARTITION BY value ORDER BY record_time, "partition", "offset") IS NULL
  OR record_time - lag(record_time) OVER (PARTITION BY value ORDER BY record_time, "partition", "offset")
    > INTERVAL 10 MINUTE"""

# Timed events of the topic with their positions.
TOPIC_TIMED_POSITIONS_SQL = f"""SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_timestamp FROM {TOPIC_EVENTS_SQL}
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL) WHERE event_timestamp IS NOT NULL"""

STREAM_PLAY_REACTIONS_SQL = f"""WITH plays AS (SELECT * FROM ({TOPIC_TIMED_POSITIONS_SQL}) WHERE event_type = 'play' AND song_id IS NOT NULL),
answers AS (
  SELECT p.topic, p."partition", p."offset", r.event_type AS reaction, r.event_timestamp AS reacted_at
  FROM plays p JOIN ({TOPIC_TIMED_POSITIONS_SQL}) r ON r.user_id = p.user_id AND r.song_id = p.song_id
    AND r.event_timestamp >= p.event_timestamp AND r.event_timestamp <= p.event_timestamp + INTERVAL 30 MINUTE
  WHERE r.event_type IN ('like', 'skip', 'add_to_playlist')
  QUALIFY row_number() OVER (PARTITION BY p.topic, p."partition", p."offset" ORDER BY r.event_timestamp, r.event_type) = 1)
SELECT topic, "partition", "offset", user_id, song_id, event_timestamp AS played_at, reaction, reacted_at
FROM plays LEFT JOIN answers USING (topic, "partition", "offset")"""

# DuckDB statements of the closed-window results over the same records.
STREAM_USER_SESSIONS_SQL = f"""SELECT user_id, session_start_time, session_end_time, session_duration_seconds,
  total_events_in_session, distinct_songs_in_session FROM ({sessions_sql(TOPIC_TIMED_SQL)})"""

STREAM_DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST(event_timestamp AS DATE) AS activity_date,
  count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM ({TOPIC_TIMED_SQL}) WHERE event_type = 'play' GROUP BY 1"""

STREAM_WEEKLY_ACTIVE_USERS_SQL = f"""WITH p AS (
  SELECT user_id, CAST(CAST(event_timestamp AS DATE) AS TIMESTAMP) AS d FROM ({TOPIC_TIMED_SQL})
  WHERE event_type = 'play')
SELECT d - INTERVAL (k) DAY AS window_start, d - INTERVAL (k) DAY + INTERVAL 7 DAY AS window_end,
  count(DISTINCT user_id) AS active_users, count(*) AS plays
FROM p, range(7) AS r(k) GROUP BY 1, 2"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""SELECT date_trunc('hour', event_timestamp) AS window_start, event_type,
  count(*) AS events, count(DISTINCT user_id) AS users
FROM ({TOPIC_TIMED_SQL}) GROUP BY 1, 2"""

STREAM_TOP_SONGS_HOURLY_SQL = f"""SELECT window_start, CAST(song_rank AS INTEGER) AS song_rank, song_id, play_count
FROM (
  SELECT date_trunc('hour', event_timestamp) AS window_start, song_id, count(*) AS play_count,
    row_number() OVER (PARTITION BY date_trunc('hour', event_timestamp) ORDER BY count(*) DESC, song_id) AS song_rank
  FROM ({TOPIC_TIMED_SQL}) WHERE event_type = 'play' AND song_id IS NOT NULL GROUP BY 1, 2)
WHERE song_rank <= 10"""

STREAM_NOW_PLAYING_SQL = f"""WITH t AS (SELECT *, {EVENT_TIME_SQL} AS event_timestamp FROM {TOPIC_EVENTS_SQL}
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, record_time DESC, "partition" DESC, "offset" DESC) AS k
  FROM t WHERE event_type = 'play' AND song_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT user_id, song_id, song_title, artist_name, device, event_timestamp AS started_at,
  NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = p.user_id AND t.event_type IN ('pause', 'skip', 'logout')
    AND t.event_timestamp > p.event_timestamp) AS playing
FROM p WHERE k = 1"""
