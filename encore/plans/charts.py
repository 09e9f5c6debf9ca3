"""Charts and recaps for listeners: trending songs, similar artists and the year in music."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.config import storage_root
from encore.functions.times import utc_date
from encore.operators.ordering import top_k_per_group
from encore.operators.pairs import pair_support
from encore.operators.predicates import PLAY
from encore.plans.inputs import raw_events
from encore.plans.staging import TIMED_SQL, timed_events

TRENDING_SONGS = 10
SIMILAR_ARTISTS = 10
#: Listeners that two artists must share to count as similar.
LEAST_SHARED = 2


def trending_songs_daily(timed: DataFrame, k: int = TRENDING_SONGS) -> DataFrame:
    """The ``k`` songs a UTC day whose audience grew most against their own week before.

    Listeners count once a day, so neither repeats nor a busy account lift a
    song. The week before is a range over one row per song and day.
    """
    plays = timed.where((F.col("event_type") == PLAY) & F.col("song_id").isNotNull())
    heard = plays.select(utc_date("event_timestamp").alias("play_date"), "song_id", "user_id").distinct()
    days = heard.groupBy("play_date", "song_id").agg(F.count(F.lit(1)).alias("listeners"))
    week = Window.partitionBy("song_id").orderBy(F.unix_date("play_date")).rangeBetween(-7, -1)
    growing = days.withColumn("previous_listeners", F.coalesce(F.sum("listeners").over(week), F.lit(0))).withColumn(
        "growth", 7 * F.col("listeners") / (F.col("previous_listeners") + 7)
    )
    ranked = top_k_per_group(growing, ["play_date"], [F.desc("growth"), F.desc("listeners"), F.asc("song_id")], k, "trend_rank")
    return ranked.select("play_date", "trend_rank", "song_id", "listeners", "previous_listeners", "growth")


def similar_artists(raw: DataFrame, k: int = SIMILAR_ARTISTS) -> DataFrame:
    """The ``k`` artists whose audiences overlap most with an artist's: shared listeners over all listeners of the two."""
    storage_root(raw.sparkSession)
    plays = raw.where((F.col("event_type") == PLAY) & F.col("user_id").isNotNull() & F.col("artist_name").isNotNull())
    fans = plays.select("user_id", "artist_name").distinct()
    sizes = fans.groupBy("artist_name").agg(F.count(F.lit(1)).alias("_fans"))
    shared = pair_support(fans, ["user_id"], "artist_name", min_groups=LEAST_SHARED)
    both_ways = F.explode(F.array(F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))))
    pairs = shared.select("groups", both_ways.alias("_pair")).select(
        F.col("_pair.item_a").alias("artist_name"), F.col("_pair.item_b").alias("similar_artist"), F.col("groups").alias("shared_listeners")
    )
    other = sizes.select(F.col("artist_name").alias("similar_artist"), F.col("_fans").alias("_other_fans"))
    scored = pairs.join(sizes, "artist_name").join(other, "similar_artist").withColumn(
        "similarity", F.col("shared_listeners") / (F.col("_fans") + F.col("_other_fans") - F.col("shared_listeners"))
    )
    ranked = top_k_per_group(scored, ["artist_name"], [F.desc("similarity"), F.asc("similar_artist")], k, "similarity_rank")
    return ranked.select("artist_name", "similarity_rank", "similar_artist", "shared_listeners", "similarity")


def listener_recap(timed: DataFrame) -> DataFrame:
    """Per listener and UTC year: plays, favourite song and artist, rank among the artist's fans, longest run of days.

    The plays are read once, into tallies per listener, year and day, song or
    artist. An artist's fans are ranked over the numbers of plays that occur
    and how many fans have each, so a famous artist is no large task.
    """
    storage_root(timed.sparkSession)
    day = utc_date("event_timestamp")
    facts = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.alias("value"))
        for kind, value in (("day", day.cast("string")), ("song", F.col("song_id")), ("artist", F.col("artist_name")))
    ]))
    listener = ["user_id", "year"]
    tallies = timed.where(F.col("event_type") == PLAY).select("user_id", F.year(day).alias("year"), facts.alias("_fact")).groupBy(
        *listener, "_fact.kind", "_fact.value"
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def favourite(kind: str) -> F.Column:
        return F.min(F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "value")))

    summary = tallies.groupBy(*listener).agg(
        F.sum(F.when(F.col("kind") == "day", F.col("n"))).alias("plays"), favourite("song").alias("_song"), favourite("artist").alias("_artist")
    ).select(
        *listener, "plays", F.col("_song.value").alias("top_song_id"), F.col("_artist.value").alias("top_artist"),
        (-F.col("_artist.fewer")).alias("top_artist_plays"),
    )
    levels = tallies.where((F.col("kind") == "artist") & F.col("value").isNotNull()).groupBy(
        "year", F.col("value").alias("top_artist"), F.col("n").alias("top_artist_plays")
    ).agg(F.count(F.lit(1)).alias("_fans"))
    above = Window.partitionBy("year", "top_artist").orderBy(F.desc("top_artist_plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.withColumn("fan_rank", 1 + F.coalesce(F.sum("_fans").over(above), F.lit(0))).drop("_fans")

    days = tallies.where(F.col("kind") == "day").select(*listener, F.col("value").cast("date").alias("_day"))
    place = F.row_number().over(Window.partitionBy(*listener).orderBy("_day"))
    # Consecutive days are all equally far ahead of their place in the order.
    runs = days.withColumn("_run", F.date_sub("_day", place)).groupBy(*listener, "_run").agg(
        F.count(F.lit(1)).cast("int").alias("_days"), F.min("_day").alias("_start")
    )
    longest = runs.groupBy(*listener).agg(F.min(F.struct((-F.col("_days")).alias("fewer"), "_start")).alias("_longest"))
    return summary.join(longest, listener).join(ranks, ["year", "top_artist", "top_artist_plays"], "left").select(
        *listener, "plays", "top_song_id", "top_artist", "top_artist_plays", "fan_rank",
        (-F.col("_longest.fewer")).alias("streak_days"), F.col("_longest._start").alias("streak_start"),
    )


def trending_songs_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_songs_daily(timed_events(spark, tables_dir))


def similar_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_artists(raw_events(spark, tables_dir))


def listener_recap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_recap(timed_events(spark, tables_dir))


# DuckDB statements of the charts, used to check the Spark jobs.
TRENDING_SONGS_DAILY_SQL = f"""WITH d AS (SELECT CAST(event_timestamp AS DATE) AS play_date, song_id, count(DISTINCT user_id) AS listeners
  FROM ({TIMED_SQL}) WHERE event_type = 'play' AND song_id IS NOT NULL GROUP BY ALL),
p AS (SELECT d.*, (SELECT coalesce(sum(w.listeners), 0) FROM d w WHERE w.song_id = d.song_id
    AND w.play_date BETWEEN d.play_date - 7 AND d.play_date - 1) AS previous_listeners FROM d),
r AS (SELECT *, 7 * listeners / (previous_listeners + 7) AS growth FROM p)
SELECT play_date, trend_rank, song_id, listeners, previous_listeners, growth
FROM (SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY growth DESC, listeners DESC, song_id) AS trend_rank FROM r)
WHERE trend_rank <= 10"""

SIMILAR_ARTISTS_SQL = """WITH f AS (SELECT DISTINCT user_id, artist_name FROM listen_events
  WHERE event_type = 'play' AND user_id IS NOT NULL AND artist_name IS NOT NULL),
n AS (SELECT artist_name, count(*) AS fans FROM f GROUP BY ALL),
s AS (SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS shared_listeners
  FROM f a JOIN f b ON a.user_id = b.user_id AND a.artist_name <> b.artist_name GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT s.*, shared_listeners / (x.fans + y.fans - shared_listeners) AS similarity
  FROM s JOIN n x ON x.artist_name = s.artist_name JOIN n y ON y.artist_name = s.similar_artist)
SELECT artist_name, similarity_rank, similar_artist, shared_listeners, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist) AS similarity_rank FROM r)
WHERE similarity_rank <= 10"""

LISTENER_RECAP_SQL = f"""WITH p AS (SELECT *, CAST(event_timestamp AS DATE) AS d, CAST(year(event_timestamp) AS INTEGER) AS year
  FROM ({TIMED_SQL}) WHERE event_type = 'play'),
songs AS (SELECT user_id, year, song_id AS top_song_id, row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, song_id) AS k
  FROM p WHERE song_id IS NOT NULL GROUP BY user_id, year, song_id),
fans AS (SELECT user_id, year, artist_name AS top_artist, count(*) AS top_artist_plays,
    rank() OVER (PARTITION BY year, artist_name ORDER BY count(*) DESC) AS fan_rank,
    row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artist_name) AS k
  FROM p WHERE artist_name IS NOT NULL GROUP BY user_id, year, artist_name),
days AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY d) AS INTEGER) AS run
  FROM (SELECT DISTINCT user_id, year, d FROM p)),
runs AS (SELECT user_id, year, count(*) AS streak_days, min(d) AS streak_start,
  row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, min(d)) AS k FROM days GROUP BY user_id, year, run)
SELECT t.user_id, t.year, t.plays, top_song_id, top_artist, top_artist_plays, fan_rank, streak_days, streak_start
FROM (SELECT user_id, year, count(*) AS plays FROM p GROUP BY ALL) t
JOIN runs r ON r.user_id = t.user_id AND r.year = t.year AND r.k = 1
LEFT JOIN songs s ON s.user_id = t.user_id AND s.year = t.year AND s.k = 1
LEFT JOIN fans f ON f.user_id = t.user_id AND f.year = t.year AND f.k = 1"""
