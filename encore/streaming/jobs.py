"""Streaming jobs over the event topic.

Every job takes a streaming DataFrame of topic records (Kafka's envelope),
so the same code runs on ``kafka_stream`` or on a file-backed topic. Each
job is checkpointed; restarting it resumes from the checkpoint without
losing or repeating records.

Event-time jobs accept records up to ``LATENESS`` behind the latest event
time seen (the watermark) and emit a window or session once the watermark
has passed it, so each result row is written once, by an append sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.payloads import EVENT_FIELDS
from encore.functions.times import MICROS_PER_MINUTE, duration_seconds, time_bucket, utc_date, utc_hour
from encore.operators.aggregates import event_counts, location_counts, song_counts
from encore.operators.predicates import PLAY
from encore.sources.lake import lake_rows
from encore.sources.topic import decode_records
from encore.plans.staging import stage_events

# Cadence of the lake writer.
LAKE_TRIGGER = "2 minutes"
# How far behind the latest event time a record may arrive and still count.
LATENESS = "4 days"
# Session split: more than 30 whole minutes between events, i.e. a gap of
# 31 minutes or more. A session window merges events less than its gap
# apart, so the gap is one microsecond short of 31 minutes.
SESSION_GAP = f"{31 * MICROS_PER_MINUTE - 1} microseconds"
# How long a delivered payload is remembered to drop its retries.
RETRY_WINDOW = "10 minutes"
# How far a topic partition may fall behind the others before its retries can pass.
LONGEST_LAG = "1 day"
TOP_SONGS_PER_HOUR = 10


def _start(stream: DataFrame, checkpoint: str, mode: str, once: bool, **sink) -> StreamingQuery:
    every = sink.pop("every", LAKE_TRIGGER)
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink.pop("foreach_batch"))
    else:
        writer = writer.format("parquet").option("path", sink.pop("path"))
        if "partition_by" in sink:
            writer = writer.partitionBy(*sink.pop("partition_by"))
    trigger = {"availableNow": True} if once else {"processingTime": every}
    return writer.trigger(**trigger).start()


def staged_stream(records: DataFrame, timed: bool = True) -> DataFrame:
    """Decode, stage like raw events, and put the watermark on event time."""
    decoded = decode_records(records).where(F.col("is_event"))
    staged = stage_events(decoded)
    if timed:
        staged = staged.where(F.col("event_timestamp").isNotNull())
    return staged.withWatermark("event_timestamp", LATENESS)


def events_to_lake(
    records: DataFrame, lake_path: str, checkpoint: str, once: bool = False, every: str = LAKE_TRIGGER
) -> StreamingQuery:
    """Append decoded records to the lake, partitioned by ingest hour.

    The file sink commits each micro-batch through its log, so after a
    restart every record is in the lake exactly once. Undecodable payloads
    are kept in ``bad_payload`` instead of failing the stream. A micro-batch
    runs every ``every`` (two minutes by default) unless ``once`` is set.
    """
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range-partition each micro-batch on (hour, topic position): a batch that
    # spans many hours (a catch-up after an outage) spreads the hours over
    # the tasks, and a batch within one busy hour splits that hour evenly,
    # so no task writes everything and files stay few and even. The records
    # are dealt out before they are decoded, as sampling for the ranges reads
    # them once more.
    balanced = lake_rows(records.repartitionByRange(parts, utc_hour("timestamp"), "partition", "offset"))
    return _start(
        balanced, checkpoint, "append", once, path=lake_path, partition_by=["ingest_hour"], every=every
    )


def _rewrite(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return write


def running_counts(
    records: DataFrame, kind: str, table_path: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Keep one all-time count table current, rewritten after each micro-batch.

    ``kind`` is ``songs`` (plays per song, title and artist), ``event_types``
    (records per event type and song) or ``locations`` (records per location
    and song). Undecodable records count in the last two with NULL keys.
    """
    decoded = decode_records(records)
    table = {"songs": song_counts, "event_types": event_counts, "locations": location_counts}[kind](decoded)
    return _start(table, checkpoint, "complete", once, foreach_batch=_rewrite(table_path))


STOPPING = ("pause", "skip", "logout")


def now_playing(records: DataFrame, table_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep a table of each listener's latest play, rewritten after each micro-batch.

    State is one row per listener: the latest play by event time (then record
    time, partition and offset) and the latest event that stops music. Both are
    maxima, so the order in which records arrive doesn't matter.
    """
    position = ("record_time", "partition", "offset")
    staged = stage_events(decode_records(records).where(F.col("is_event")), keep=(*position, "device"))
    timed = staged.where(F.col("event_timestamp").isNotNull())
    play = F.struct("event_timestamp", *position, "song_id", "song_title", "artist_name", "device")
    latest = timed.groupBy("user_id").agg(
        F.max(F.when((F.col("event_type") == PLAY) & F.col("song_id").isNotNull(), play)).alias("_play"),
        F.max(F.when(F.col("event_type").isin(*STOPPING), F.col("event_timestamp"))).alias("_stopped"),
    )
    started = F.col("_play.event_timestamp")
    table = latest.where(F.col("_play").isNotNull()).select(
        "user_id", "_play.song_id", "_play.song_title", "_play.artist_name", "_play.device", started.alias("started_at"),
        F.coalesce(F.col("_stopped") <= started, F.lit(True)).alias("playing"),
    )
    return _start(table, checkpoint, "complete", once, foreach_batch=_rewrite(table_path))


def daily_active_users(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Distinct listeners and plays per UTC day, one row per closed day."""
    plays = staged_stream(records).where(F.col("event_type") == PLAY)
    per_user = plays.groupBy(F.window("event_timestamp", "1 day"), "user_id").count()
    per_day = per_user.groupBy("window").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("count").cast("long").alias("plays")
    )
    out = per_day.select(utc_date(F.col("window.start")).alias("activity_date"), "active_users", "plays")
    return _start(out, checkpoint, "append", once, path=path)


def weekly_active_users(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Distinct listeners and plays per seven-day window starting each UTC midnight."""
    plays = staged_stream(records).where(F.col("event_type") == PLAY)
    per_user = plays.groupBy(F.window("event_timestamp", "7 days", "1 day"), "user_id").count()
    per_window = per_user.groupBy("window").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("count").cast("long").alias("plays")
    )
    out = per_window.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "active_users", "plays"
    )
    return _start(out, checkpoint, "append", once, path=path)


def hourly_event_counts(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Records and distinct listeners per event-time hour and event type."""
    staged = staged_stream(records)
    per_user = staged.groupBy(F.window("event_timestamp", "1 hour"), "event_type", "user_id").count()
    per_hour = per_user.groupBy("window", "event_type").agg(
        F.sum("count").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )
    out = per_hour.select(F.col("window.start").alias("window_start"), "event_type", "events", "users")
    return _start(out, checkpoint, "append", once, path=path)


def _append_top_songs(table_path: str, k: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        order = Window.partitionBy("window_start").orderBy(F.desc("play_count"), F.asc("song_id"))
        ranked = batch.withColumn("song_rank", F.row_number().over(order)).where(F.col("song_rank") <= k)
        # One folder per micro-batch: a batch replayed after a restart
        # replaces its own output instead of adding to it.
        ranked.select("window_start", "song_rank", "song_id", "play_count").write.mode("overwrite").parquet(
            f"{table_path}/batch={batch_id}"
        )

    return write


def top_songs_hourly(
    records: DataFrame, path: str, checkpoint: str, once: bool = False, k: int = TOP_SONGS_PER_HOUR
) -> StreamingQuery:
    """The ``k`` most played songs of each event-time hour, once the hour closes.

    Per-hour song counts are kept in state; a closed hour leaves the state in
    one micro-batch with all of its songs, where it is ranked.
    """
    plays = staged_stream(records).where((F.col("event_type") == PLAY) & F.col("song_id").isNotNull())
    per_song = plays.groupBy(F.window("event_timestamp", "1 hour"), "song_id").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    out = per_song.select(F.col("window.start").alias("window_start"), "song_id", "play_count")
    return _start(out, checkpoint, "append", once, foreach_batch=_append_top_songs(path, k))


def user_sessions(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Sessions of each listener, appended once closed (split at 31 minutes or more)."""
    staged = staged_stream(records)
    per_session = staged.groupBy(F.session_window("event_timestamp", SESSION_GAP), "user_id").agg(
        F.min("event_timestamp").alias("session_start_time"),
        F.max("event_timestamp").alias("session_end_time"),
        F.count(F.lit(1)).alias("total_events_in_session"),
        F.size(F.collect_set("song_id")).cast("long").alias("distinct_songs_in_session"),
    )
    out = per_session.select(
        "user_id",
        "session_start_time",
        "session_end_time",
        duration_seconds("session_end_time", "session_start_time").alias("session_duration_seconds"),
        "total_events_in_session",
        "distinct_songs_in_session",
    )
    return _start(out, checkpoint, "append", once, path=path)


REACTIONS = ("like", "skip", "add_to_playlist")
REACTION_WINDOW = "30 minutes"


def play_reactions(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append every play with the listener's first reaction to that song within 30 minutes.

    Plays and reactions of a listener and song are joined while both can still
    matter: state holds the last ``LATENESS`` and 30 minutes. A play leaves when
    its time is up, with its earliest reaction (of tied ones the smallest type)
    or with none. One reaction may answer several plays.
    """
    position = ("topic", "partition", "offset")

    def side(name: str, types: tuple[str, ...]) -> DataFrame:
        staged = stage_events(decode_records(records).where(F.col("is_event")), keep=position)
        rows = staged.where(F.col("event_type").isin(*types) & F.col("song_id").isNotNull() & F.col("event_timestamp").isNotNull())
        return rows.withColumnRenamed("event_timestamp", name).withWatermark(name, LATENESS)

    plays = side("played_at", (PLAY,)).select(*position, "user_id", "song_id", "played_at")
    reactions = side("reacted_at", REACTIONS).select(
        F.col("user_id").alias("_user"), F.col("song_id").alias("_song"), "reacted_at", F.col("event_type").alias("reaction")
    )
    answers = (
        (F.col("user_id") == F.col("_user")) & (F.col("song_id") == F.col("_song"))
        & (F.col("reacted_at") >= F.col("played_at")) & (F.col("reacted_at") <= F.col("played_at") + F.expr(f"INTERVAL {REACTION_WINDOW}"))
    )
    first = F.min(F.when(F.col("reaction").isNotNull(), F.struct("reacted_at", "reaction"))).alias("_first")
    settled = plays.join(reactions, answers, "left").groupBy(*position, "user_id", "song_id", "played_at").agg(first)
    out = settled.select(*position, "user_id", "song_id", "played_at", "_first.reaction", "_first.reacted_at")
    return _start(out, checkpoint, "append", once, path=path)


DEDUPED_COLUMNS = ("topic", "partition", "offset", "record_time", *EVENT_FIELDS)
_ENVELOPE = ("topic", "partition", "offset", "timestamp", "value")
_WAITING_SCHEMA = "payload binary, first struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>, last timestamp"
_REACHED_SCHEMA = "topic string, partition int, reached timestamp"


def _deliveries(waiting: DataFrame, records: DataFrame) -> DataFrame:
    """The first record and the last time of each run of copies, from those still open and new records.

    Copies at most ``RETRY_WINDOW`` of record time apart belong together. They
    are reduced to one row a minute before any payload's rows are put in order.
    """
    minute = time_bucket("timestamp", MICROS_PER_MINUTE)
    order = F.struct("timestamp", "partition", "offset")
    fresh = records.groupBy(F.unhex(F.sha2("value", 256)).alias("payload"), minute.alias("_minute")).agg(
        F.min_by(F.struct(*_ENVELOPE), order).alias("first"), F.max("timestamp").alias("last")
    )
    along = Window.partitionBy("payload").orderBy("first.timestamp", "last")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = waiting.unionByName(fresh.drop("_minute")).withColumn(
        "_new", F.coalesce(F.col("first.timestamp") > before + F.expr(f"INTERVAL {RETRY_WINDOW}"), F.lit(True)).cast("int")
    )
    first = F.min_by("first", F.struct("first.timestamp", "first.partition", "first.offset"))
    numbered = runs.withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("payload", "_run").agg(first.alias("first"), F.max("last").alias("last")).drop("_run")


def _pass_on(path: str, memory: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two places for the memory, in turn: a batch that is run again finds what the one before it left.
        old, new = (f"{memory}/{(batch_id + k) % 2}" for k in (1, 0))
        if batch_id:
            waiting = spark.read.schema(_WAITING_SCHEMA).parquet(f"{old}/waiting")
            reached = spark.read.schema(_REACHED_SCHEMA).parquet(f"{old}/reached")
        else:
            waiting, reached = spark.createDataFrame([], _WAITING_SCHEMA), spark.createDataFrame([], _REACHED_SCHEMA)
        records = batch.select(*_ENVELOPE)
        times = records.select("topic", "partition", F.col("timestamp").alias("reached"))
        reached.unionByName(times).groupBy("topic", "partition").agg(F.max("reached").alias("reached")).write.mode("overwrite").parquet(f"{new}/reached")
        slowest = F.greatest(F.min("reached"), F.max("reached") - F.expr(f"INTERVAL {LONGEST_LAG}"))
        settled = F.col("last") < F.lit(spark.read.parquet(f"{new}/reached").agg(slowest).first()[0]) - F.expr(f"INTERVAL {RETRY_WINDOW}")
        runs = _deliveries(waiting, records.where(F.col("value").isNotNull())).persist()
        runs.where(~settled).write.mode("overwrite").parquet(f"{new}/waiting")
        passed = runs.where(settled).select("first.*").unionByName(records.where(F.col("value").isNull()))
        decode_records(passed).select(*DEDUPED_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        runs.unpersist()

    return write


def dedupe_messages(records: DataFrame, path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Drop retried deliveries: copies of a payload within 10 minutes pass once.

    Of a run of copies, each at most 10 minutes of record time after the one
    before, the earliest record (then lowest partition and offset) passes, once
    the slowest partition of the topic is more than 10 minutes past the last.
    A partition may lag behind by up to ``LONGEST_LAG``; records that come later
    still pass, but their copies may, too. So no payload is ever lost, and only
    those of the time between the slowest and the fastest partition are
    remembered, in a folder beside the checkpoint. Records without a payload
    all pass at once. Each batch writes a folder of its own in the table.
    """
    return _start(records, checkpoint, "append", once, foreach_batch=_pass_on(path, f"{checkpoint.rstrip('/')}-memory"))
