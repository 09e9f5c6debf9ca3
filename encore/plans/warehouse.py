"""Warehouse maintenance: hourly loads, lake backfills, upserts and the mart build."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import fresh_path, table_path
from encore.functions.payloads import EVENT_FIELDS
from encore.operators.predicates import PLAY
from encore.functions.keys import session_fingerprint
from encore.functions.times import gap_minutes
from encore.operators.sessionize import DEFAULT_GAP_MINUTES, SESSION_COLUMNS, sessions
from encore.plans import marts
from encore.plans.inputs import csv_lines, raw_events, song_totals, topic_records
from encore.plans.marts import sessions_sql
from encore.plans.messages import DECODED_RECORDS_SQL, TOPIC_EVENTS_SQL
from encore.plans.staging import (
    staged_sql,
    STAGED_EVENTS_VIEW,
    STAGED_SONG_COUNTS_VIEW,
    stage_events,
    stage_song_counts,
)
from encore.sources.lake import (
    LAKE_COLUMNS,
    backfill_lake_day,
    build_warehouse_events,
    day_bounds,
    lake_rows,
    load_hour_into_warehouse,
    load_lake_hours,
    read_lake,
    read_warehouse_events,
)
from encore.sources.tables import expose_view, store_table
from encore.sources.topic import decode_records, file_topic_stream

# The ingest hour reloaded by the hourly load job and the day rebuilt by the
# backfill job.
LOAD_HOUR = "2024-05-10T13:00:00+00:00"
BACKFILL_DAY = "2024-05-10"

LAKE_TABLE = "event_lake"
WAREHOUSE_EVENTS_TABLE = "raw_user_events"
SONG_COUNT_TABLE = "warehouse_song_count"
SESSION_EVENTS_TABLE = "session_events"
SESSIONS_TABLE = "user_sessions"

# Hash buckets of a new sessions table and its event store; an upsert rewrites
# only the buckets of users with new events. The stored events keep the number
# they were built with in their schema.
USER_BUCKETS = 64
_BUCKETS_KEY = "user_buckets"


def load_lake_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse events after loading one ingest hour from the lake.

    The warehouse starts as the raw events table, partitioned by ingest hour.
    The lake is the topic decoded record by record, read here straight from
    the topic (the load filters it to one hour, so only that hour's records
    are decoded). Loading the hour replaces exactly its partition, so loading
    it again gives the same rows.
    """
    warehouse = table_path(spark, WAREHOUSE_EVENTS_TABLE)
    build_warehouse_events(raw_events(spark, tables_dir), warehouse)
    load_hour_into_warehouse(lake_rows(topic_records(spark, tables_dir)), warehouse, LOAD_HOUR)
    return read_warehouse_events(spark, warehouse).select(*EVENT_FIELDS, "ingest_time")


def backfill_lake_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild one day of the lake from the topic and return that day's records."""
    lake = table_path(spark, LAKE_TABLE)
    backfill_lake_day(topic_records(spark, tables_dir), lake, BACKFILL_DAY)
    start, end = day_bounds(BACKFILL_DAY)
    day = read_lake(spark, lake).where(
        (F.unix_micros("ingest_hour") >= F.lit(start)) & (F.unix_micros("ingest_hour") < F.lit(end))
    )
    return day.select(*LAKE_COLUMNS)


def merge_song_count(current: DataFrame, records: DataFrame) -> DataFrame:
    """Per-song totals plus the plays of newly arrived topic records.

    One row per non-null song id; the title and artist come together from one
    of the song's rows (the stored one when there is one).
    """
    names = F.struct("song_title", "artist_name")
    stored = (
        current.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.coalesce(F.sum("play_count"), F.lit(0)).cast("long").alias("_stored"),
            F.max(names).alias("_stored_names"),
        )
    )
    decoded = decode_records(records)
    fresh = (
        decoded.where(F.col("is_event") & (F.col("event_type") == PLAY) & F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("_new"), F.max(names).alias("_new_names"))
    )
    merged = stored.join(fresh, "song_id", "full")
    chosen = F.coalesce("_stored_names", "_new_names")
    return merged.select(
        "song_id",
        chosen["song_title"].alias("song_title"),
        chosen["artist_name"].alias("artist_name"),
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("play_count"),
    )


def merge_song_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the stored song_count table with the plays of the topic records.

    The merged totals are checkpointed before they replace the table they
    were computed from.
    """
    path = table_path(spark, SONG_COUNT_TABLE)
    store_table(song_totals(spark, tables_dir), path)
    merged = merge_song_count(spark.read.parquet(path), topic_records(spark, tables_dir)).checkpoint()
    return store_table(merged, path)


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add each user's hash bucket, and note the number of buckets on ``user_id``."""
    return df.withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")).withMetadata(
        "user_id", {_BUCKETS_KEY: buckets}
    )


def _overwrite_buckets(df: DataFrame, path: str, sort_by: str | None = None, whole: bool = False) -> None:
    """Replace the buckets present in ``df``, or the whole table."""
    rows = df.hint("rebalance", "user_bucket")
    if sort_by:
        rows = rows.sortWithinPartitions("user_bucket", sort_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("user_bucket")
        .parquet(path)
    )


def build_sessions_store(
    staged: DataFrame, events_path: str, sessions_path: str, buckets: int = USER_BUCKETS
) -> None:
    """Write the event store and the sessions table, both in ``buckets`` hash buckets of users.

    Choose ``buckets`` so that one holds a few gigabytes: it is what an upsert
    rewrites at least.

    Events are sorted by time inside each bucket, so Parquet row-group
    statistics let a later upsert skip the history it does not need.
    """
    timed = staged.where(F.col("event_timestamp").isNotNull()).select(
        "user_id",
        "event_timestamp",
        "song_id",
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    _overwrite_buckets(_with_bucket(timed, buckets), events_path, sort_by="event_timestamp", whole=True)
    summary = sessions(timed).select(*SESSION_COLUMNS)
    _overwrite_buckets(_with_bucket(summary, buckets), sessions_path, whole=True)


def _renumbered(rows: DataFrame, offset: str) -> DataFrame:
    """Sessions of a user's tail, numbered after the sessions kept before it."""
    numbered = rows.withColumn("session_number", F.col("session_number") + F.col(offset))
    return numbered.select(
        session_fingerprint("user_id", "session_number").alias("session_id"),
        *[c for c in SESSION_COLUMNS if c != "session_id"],
    )


def upsert_sessions(
    spark: SparkSession, records: DataFrame, events_path: str, sessions_path: str, gap: int = DEFAULT_GAP_MINUTES
) -> None:
    """Bring the sessions table up to date with new topic records.

    Records are staged like raw events; records already in the event store
    (known by topic position) are not added again, so a repeated run changes
    nothing. For each user with new timed events, sessions that end more than
    ``gap`` whole minutes before the user's earliest new event cannot change
    and are kept with their numbers; the rest of the user's history (from the
    first session not kept) is sessionized again and numbered after the kept
    ones. Only the hash buckets holding those users are rewritten, and only
    the tail of their history is read, so a busy account does not cause its
    whole history to be recomputed on every batch.
    """
    event_store = spark.read.parquet(events_path)
    bucket_count = event_store.schema["user_id"].metadata[_BUCKETS_KEY]
    decoded = decode_records(records).where(F.col("is_event"))
    staged = stage_events(decoded, keep=("topic", "partition", "offset"))
    timed = staged.where(F.col("event_timestamp").isNotNull()).select(
        "user_id", "event_timestamp", "song_id", "topic", "partition", "offset"
    )
    fresh = _with_bucket(timed, bucket_count).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per bucket: which are touched, and the topic positions the batch spans.
    touched = fresh.groupBy("user_bucket").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    if not touched:
        fresh.unpersist()
        return
    buckets = [r["user_bucket"] for r in touched]
    cuts = (
        fresh.groupBy("user_id", "user_bucket")
        .agg(F.min("event_timestamp").alias("_cut"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    position = ["topic", "partition", "offset"]
    # The bounds reach the scan, which skips events of earlier batches and those loaded without a position.
    known = event_store.where(
        F.col("user_bucket").isin(buckets)
        & F.col("offset").between(min(r["first"] for r in touched), max(r["last"] for r in touched))
    ).select(*position)
    unseen = fresh.join(known, position, "left_anti").checkpoint()
    unseen.hint("rebalance", "user_bucket").write.mode("append").partitionBy("user_bucket").parquet(events_path)

    stored = spark.read.parquet(sessions_path).where(F.col("user_bucket").isin(buckets))
    of_affected = stored.join(cuts.select("user_id", "_cut"), "user_id")
    keep = gap_minutes("_cut", "session_end_time") > gap
    kept = of_affected.where(keep)
    bounds = (
        of_affected.groupBy("user_id")
        .agg(
            F.count(F.when(keep, 1)).alias("_kept"),
            F.min(F.when(~keep, F.col("session_start_time"))).alias("_tail"),
        )
        .join(cuts.select("user_id", F.col("_cut").alias("_new_cut")), "user_id", "right")
        .select(
            "user_id",
            F.coalesce("_kept", F.lit(0)).cast("long").alias("_kept"),
            F.least(F.col("_tail"), F.col("_new_cut")).alias("_from"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    earliest = bounds.agg(F.min("_from")).first()[0]
    events = spark.read.parquet(events_path).where(
        F.col("user_bucket").isin(buckets) & (F.col("event_timestamp") >= F.lit(earliest))
    )
    tail = events.join(bounds.select("user_id", "_from"), "user_id").where(
        F.col("event_timestamp") >= F.col("_from")
    )
    renewed = _renumbered(sessions(tail).join(bounds.select("user_id", "_kept"), "user_id"), "_kept")
    untouched = stored.join(cuts.select("user_id"), "user_id", "left_anti").select(*SESSION_COLUMNS)
    table = untouched.unionByName(kept.select(*SESSION_COLUMNS)).unionByName(renewed)
    _overwrite_buckets(_with_bucket(table, bucket_count).checkpoint(), sessions_path)
    for small in (fresh, cuts, bounds):
        small.unpersist()


def sessions_incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions table built from the loaded events, then upserted with the topic."""
    events_path = table_path(spark, SESSION_EVENTS_TABLE)
    sessions_path = table_path(spark, SESSIONS_TABLE)
    build_sessions_store(stage_events(raw_events(spark, tables_dir)), events_path, sessions_path)
    upsert_sessions(spark, topic_records(spark, tables_dir), events_path, sessions_path)
    return spark.read.parquet(sessions_path).select(*SESSION_COLUMNS)


def build_core_marts(spark: SparkSession, raw: DataFrame, song_count: DataFrame) -> DataFrame:
    """Stage the sources, rebuild the three core marts, report their sizes.

    Staging models are exposed as views; the marts are stored in full, in
    dependency order (each reads only staging).
    """
    staged = expose_view(stage_events(raw), STAGED_EVENTS_VIEW)
    staged_counts = expose_view(stage_song_counts(song_count), STAGED_SONG_COUNTS_VIEW)
    built = {
        marts.TOP_SONGS_TABLE: marts.top_songs(staged_counts),
        marts.ACTIVE_USERS_TABLE: marts.active_users(staged),
        marts.USER_SESSIONS_TABLE: marts.user_sessions(staged.where(F.col("event_timestamp").isNotNull())),
    }
    sizes = None
    for name, mart in built.items():
        stored = store_table(mart, table_path(spark, name))
        size = stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def build_core_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_core_marts(spark, raw_events(spark, tables_dir), song_totals(spark, tables_dir))


RUN_TOPIC = "end_to_end_topic"
RUN_LAKE = "end_to_end_lake"
RUN_WAREHOUSE = "end_to_end_raw_user_events"
RUN_SONG_COUNT = "end_to_end_song_count"


def end_to_end_run(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Event files through publishing, the stream, the lake, the warehouse and the marts.

    1. Every data line of the CSV files is published as one JSON message to
       the (file-backed) event topic.
    2. The stream job decodes the topic into the lake, partitioned by ingest
       hour; the count stream keeps the song_count table current.
    3. The lake's hours are loaded into the warehouse events table.
    4. The core marts are rebuilt from the warehouse tables.

    Returns one row per table written with its row count.
    """
    from encore.plans.messages import EVENT_TOPIC, publish_event_files
    from encore.streaming import jobs
    from encore.streaming.runs import run_to_end

    # Topic, lake and warehouse belong to this run, like the checkpoints that
    # say how much of them has been read.
    run = fresh_path(spark, "runs")
    topic, lake, warehouse, song_count = (f"{run}/{name}" for name in (RUN_TOPIC, RUN_LAKE, RUN_WAREHOUSE, RUN_SONG_COUNT))
    publish_event_files(lines, EVENT_TOPIC, file_topic_path=topic)
    run_to_end(jobs.events_to_lake(file_topic_stream(spark, topic), lake, fresh_path(spark, "checkpoints"), once=True))
    counts_checkpoint = fresh_path(spark, "checkpoints")
    run_to_end(jobs.running_counts(file_topic_stream(spark, topic), "songs", song_count, counts_checkpoint, once=True))
    load_lake_hours(read_lake(spark, lake), warehouse)
    marts_built = build_core_marts(
        spark, read_warehouse_events(spark, warehouse).drop("load_hour"), spark.read.parquet(song_count)
    )
    sources = None
    for name, path in ((RUN_LAKE, lake), (RUN_WAREHOUSE, warehouse), (RUN_SONG_COUNT, song_count)):
        size = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        sources = size if sources is None else sources.unionByName(size)
    return sources.unionByName(marts_built)


def end_to_end_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return end_to_end_run(spark, csv_lines(spark, tables_dir))


# DuckDB statements of these jobs' results, used to check the Spark jobs.
_FIELDS_SQL = ", ".join(EVENT_FIELDS)

LOAD_LAKE_HOUR_SQL = f"""SELECT {_FIELDS_SQL}, ingest_time FROM listen_events
WHERE date_trunc('hour', ingest_time) <> TIMESTAMPTZ '2024-05-10 13:00:00+00'
UNION ALL
SELECT {_FIELDS_SQL}, record_time AS ingest_time FROM {TOPIC_EVENTS_SQL}
WHERE date_trunc('hour', record_time) = TIMESTAMPTZ '2024-05-10 13:00:00+00'"""

LAKE_ROWS_SQL = f"""SELECT topic, "partition", "offset", record_time AS ingest_time,
  date_trunc('hour', record_time) AS ingest_hour, {_FIELDS_SQL}, bad_payload
FROM ({DECODED_RECORDS_SQL})"""

BACKFILL_LAKE_DAY_SQL = f"""SELECT * FROM ({LAKE_ROWS_SQL})
WHERE ingest_time >= TIMESTAMPTZ '2024-05-10 00:00:00+00' AND ingest_time < TIMESTAMPTZ '2024-05-11 00:00:00+00'"""

_BOTH_EVENTS_SQL = f"""(SELECT {_FIELDS_SQL} FROM listen_events
  UNION ALL SELECT {_FIELDS_SQL} FROM {TOPIC_EVENTS_SQL})"""

SESSIONS_INCREMENTAL_UPSERT_SQL = sessions_sql(
    f"SELECT * FROM ({staged_sql(_BOTH_EVENTS_SQL)}) WHERE event_timestamp IS NOT NULL"
)
