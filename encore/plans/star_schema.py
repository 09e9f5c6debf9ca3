"""A star schema of plays: songs, listeners with the location they had at the time, and the plays themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import table_path
from encore.operators.asof import latest_value
from encore.operators.predicates import filter_event_type
from encore.plans.staging import TIMED_SQL, timed_events
from encore.sources.tables import store_table

SONG_DIMENSION = "dim_songs"
LISTENER_DIMENSION = "dim_listeners"
PLAY_FACTS = "fct_plays"


class BrokenReference(ValueError):
    """Raised when plays don't find exactly one song, or find several listener periods."""


def _most_frequent(counts: DataFrame, name: str) -> DataFrame:
    """Per song, the non-null text on most events; of equally frequent ones the smallest."""
    votes = counts.groupBy("song_id", name).agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col("n")).alias("n"), F.col(name).alias("text"))))
    return votes.groupBy("song_id").agg(best.alias("_best")).select("song_id", F.col("_best.text").alias(name))


def song_dimension(timed: DataFrame) -> DataFrame:
    """One title and one artist per song id, chosen independently."""
    counts = timed.where(F.col("song_id").isNotNull()).groupBy("song_id", "song_title", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    return _most_frequent(counts, "song_title").join(_most_frequent(counts, "artist_name"), "song_id")


def listener_dimension(timed: DataFrame) -> DataFrame:
    """One row per listener and period of unchanged location: from ``valid_from`` until before ``valid_to``.

    Of several locations at the same time the largest text counts. The last
    period has no end. Listeners without any location have no period.
    """
    located = timed.where(F.col("location").isNotNull()).groupBy("user_id", "event_timestamp").agg(F.max("location").alias("location"))
    at = F.unix_micros("event_timestamp")
    changed = latest_value(located, "user_id", at, "location", "_previous", including=False).where(
        F.col("_previous").isNull() | (F.col("_previous") != F.col("location"))
    )
    starts = changed.select("user_id", "location", F.col("event_timestamp").alias("valid_from"))
    return latest_value(starts, "user_id", -F.unix_micros("valid_from"), "valid_from", "valid_to", including=False)


def play_facts(timed: DataFrame, listeners: DataFrame) -> DataFrame:
    """One row per play of a known song, with the start of the listener period it falls into."""
    plays = filter_event_type(timed).where(F.col("song_id").isNotNull()).select(
        "user_id", "song_id", F.col("event_timestamp").alias("played_at"), "device", F.lit(None).cast("timestamp").alias("valid_from")
    )
    starts = listeners.select("user_id", F.col("valid_from").alias("played_at"), "valid_from")
    both = plays.withColumn("_play", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    found = latest_value(both, "user_id", F.unix_micros("played_at"), "valid_from", "listener_since")
    return found.where("_play").select("user_id", "song_id", "played_at", "device", "listener_since")


def joined_plays(facts: DataFrame, songs: DataFrame, listeners: DataFrame) -> DataFrame:
    """Plays with the titles of their songs and the locations of their listeners."""
    periods = listeners.select("user_id", "location", F.col("valid_from").alias("listener_since"))
    named = facts.join(songs.withColumn("_known", F.lit(True)), "song_id", "left").join(periods, ["user_id", "listener_since"], "left")
    return named.select("user_id", "song_id", "played_at", "song_title", "artist_name", "device", "location", "_known")


def build_star_schema(spark: SparkSession, timed: DataFrame) -> DataFrame:
    """Store both dimensions and the plays, check their references and return the joined plays."""
    songs = store_table(song_dimension(timed), table_path(spark, SONG_DIMENSION))
    listeners = store_table(listener_dimension(timed), table_path(spark, LISTENER_DIMENSION))
    facts = store_table(play_facts(timed, listeners), table_path(spark, PLAY_FACTS))
    joined = joined_plays(facts, songs, listeners)
    plays, (rows, known) = facts.count(), joined.agg(F.count(F.lit(1)), F.count("_known")).first()
    if not plays == rows == known:
        raise BrokenReference(f"{plays} plays gave {rows} rows, {known} of them with a song")
    return joined.drop("_known")


def build_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of the raw events joined with the stored song and listener dimensions."""
    return build_star_schema(spark, timed_events(spark, tables_dir, keep=("device", "location")))


# DuckDB statement of the joined plays, used to check the Spark job.
BUILD_STAR_SCHEMA_SQL = f"""WITH timed AS ({TIMED_SQL}),
titles AS (SELECT song_id, song_title FROM timed WHERE song_id IS NOT NULL AND song_title IS NOT NULL
  GROUP BY song_id, song_title QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, song_title) = 1),
artists AS (SELECT song_id, artist_name FROM timed WHERE song_id IS NOT NULL AND artist_name IS NOT NULL
  GROUP BY song_id, artist_name QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, artist_name) = 1),
places AS (SELECT user_id, event_timestamp AS since, max(location) AS location FROM timed WHERE location IS NOT NULL GROUP BY ALL)
SELECT p.user_id, p.song_id, p.event_timestamp AS played_at, titles.song_title, artists.artist_name, p.device, places.location
FROM (SELECT * FROM timed WHERE event_type = 'play' AND song_id IS NOT NULL) p
LEFT JOIN titles USING (song_id) LEFT JOIN artists USING (song_id)
ASOF LEFT JOIN places ON p.user_id = places.user_id AND p.event_timestamp >= places.since"""
