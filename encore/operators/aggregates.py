"""Grouped counts of the warehouse tables and dashboards.

All of them are hash aggregations with a partial (map-side) step, so a hot
key is reduced to one row per map task before anything is shuffled. Groups
keep NULL keys as their own group, which makes every count table sum to the
rows it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.predicates import PLAY


def grouped_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def song_counts(raw: DataFrame, event_type: str = PLAY) -> DataFrame:
    """Plays per (song_id, song_title, artist_name) from raw events."""
    plays = raw.where((F.col("event_type") == F.lit(event_type)) & F.col("song_id").isNotNull())
    return grouped_count(plays, ["song_id", "song_title", "artist_name"], "play_count")


def event_counts(raw: DataFrame) -> DataFrame:
    """Events per (event_type, song_id), every row counted."""
    return grouped_count(raw, ["event_type", "song_id"], "event_count")


def location_counts(raw: DataFrame) -> DataFrame:
    """Events per (location, song_id), every row counted."""
    return grouped_count(raw, ["location", "song_id"], "event_count")


def audience(raw: DataFrame, by: tuple[str, ...] = ("location", "device")) -> DataFrame:
    """Distinct listeners and events per attribute combination."""
    return raw.groupBy(*by).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count(F.lit(1)).alias("event_count"),
    )


def play_activity(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct listeners and plays per group of plays."""
    return plays.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
    )
