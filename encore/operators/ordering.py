"""Sort orders and top-k selections of the marts.

Every order ends with an id so that ties are broken the same way each run.
Per-group top-k ranks inside each group only (a partitioned window), and the
groups are built after a partial aggregation, so the ranking input is one row
per (group, item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_songs(df: DataFrame, count: str = "total_play_count") -> DataFrame:
    """Most played first, then song id."""
    return df.orderBy(F.desc(count), F.asc("song_id"))


def order_active_users(df: DataFrame) -> DataFrame:
    """Most plays first, then most recently active, then user id."""
    return df.orderBy(
        F.desc("total_plays_last_7_days"), F.desc("last_active_time"), F.asc("user_id")
    )


def order_sessions(df: DataFrame) -> DataFrame:
    """By user id (as text), then session start."""
    return df.orderBy(F.asc("user_id"), F.asc("session_start_time"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list, k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (gapless ranks)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
