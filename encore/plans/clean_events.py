"""The clean events table for analysts, and the rows that can't be in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import table_path
from encore.functions.times import parse_event_time
from encore.plans.inputs import raw_events
from encore.plans.staging import EVENT_TIME_SQL
from encore.sources.tables import store_table

CLEAN_EVENTS_TABLE = "clean_events"
REJECTED_EVENTS_TABLE = "rejected_events"
EVENT_KEY = ("user_id", "event_type", "event_time", "song_id", "device", "location")


class LostEvents(RuntimeError):
    """Raised when deliveries and rejected rows don't add up to the input."""


def _cleaned(name: str) -> Column:
    """Text without outer spaces; empty text and ``NaN`` are missing values."""
    text = F.trim(F.col(name))
    return F.when((text != "") & (text != "NaN"), text)


def _reject_reason() -> Column:
    return (
        F.when(_cleaned("user_id").isNull(), F.lit("no_user_id"))
        .when(_cleaned("event_type").isNull(), F.lit("no_event_type"))
        .when(_cleaned("timestamp").isNull(), F.lit("no_timestamp"))
        .when(parse_event_time("timestamp").isNull(), F.lit("bad_timestamp"))
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Raw rows without a user, a type or a readable time, unchanged, with the reason."""
    return raw.withColumn("reason", _reject_reason()).where(F.col("reason").isNotNull())


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per event, with its first arrival and how often it was delivered.

    Types and devices are in lower case. Locations that differ only in case
    take the spelling found on most rows (then the smallest). Repeated
    deliveries are merged before the spellings are joined, so what is joined
    is one row per event and spelling.
    """
    usable = raw.where(_reject_reason().isNull()).select(
        _cleaned("user_id").alias("user_id"), F.lower(_cleaned("event_type")).alias("event_type"), parse_event_time("timestamp").alias("event_time"),
        _cleaned("song_id").alias("song_id"), F.lower(_cleaned("device")).alias("device"), _cleaned("location").alias("location"), "ingest_time",
    )
    merged = usable.groupBy(*EVENT_KEY).agg(F.min("ingest_time").alias("first_ingest_time"), F.count(F.lit(1)).alias("deliveries"))
    spellings = usable.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("_rows"))
    usual = spellings.groupBy(F.lower("location").alias("_place")).agg(F.min(F.struct((-F.col("_rows")).alias("fewer"), "location")).alias("_usual"))
    placed = merged.join(usual, F.lower("location") == F.col("_place"), "left").withColumn("location", F.col("_usual.location"))
    return placed.groupBy(*EVENT_KEY).agg(F.min("first_ingest_time").alias("first_ingest_time"), F.sum("deliveries").alias("deliveries"))


def publish_clean_events(raw: DataFrame, clean_path: str, rejected_path: str) -> DataFrame:
    """Write the clean events and the rejected rows, and check that no row is lost between them."""
    clean = store_table(clean_events(raw), clean_path)
    rejected = store_table(rejected_events(raw), rejected_path).count()
    delivered = clean.agg(F.coalesce(F.sum("deliveries"), F.lit(0))).first()[0]
    if delivered + rejected != raw.count():
        raise LostEvents(f"{delivered} deliveries and {rejected} rejected rows are not all rows of the input")
    return clean


def publish_clean_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_clean_events(raw_events(spark, tables_dir), table_path(spark, CLEAN_EVENTS_TABLE), table_path(spark, REJECTED_EVENTS_TABLE))


_TEXTS_SQL = ", ".join(
    f"""nullif(nullif(trim("{name}", ' '), ''), 'NaN') AS "{name}\"""" for name in ("user_id", "event_type", "timestamp", "song_id", "device", "location")
)
# DuckDB statement of the clean events, used to check the Spark job.
PUBLISH_CLEAN_EVENTS_SQL = f"""WITH c AS (SELECT {_TEXTS_SQL}, ingest_time FROM listen_events),
u AS (SELECT user_id, lower(event_type) AS event_type, {EVENT_TIME_SQL} AS event_time, song_id, lower(device) AS device, location, ingest_time FROM c),
k AS (SELECT * FROM u WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT lower(location) AS place, location AS spelling, row_number() OVER (PARTITION BY lower(location) ORDER BY count(*) DESC, location) AS n
  FROM k WHERE location IS NOT NULL GROUP BY location)
SELECT user_id, event_type, event_time, song_id, device, spelling AS location, min(ingest_time) AS first_ingest_time, count(*) AS deliveries
FROM k LEFT JOIN s ON place = lower(location) AND n = 1 GROUP BY ALL"""
