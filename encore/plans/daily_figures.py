"""Daily play figures that late events restate, with every earlier version kept.

The store holds two tables, partitioned by the day that is reported and by the
load that brought the plays: the versions of the figures, and the listeners
that a load brought for the first time. A load reads and writes only the days
that it has plays for.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import fresh_path
from encore.functions.times import utc_date
from encore.operators.predicates import PLAY
from encore.plans.staging import EVENT_TIME_SQL, timed_events
from encore.sources.tables import path_exists

FIGURES_SCHEMA = "new_plays long, plays long, listeners long, report_date date, load_date date"
LISTENERS_SCHEMA = "user_id string, report_date date, load_date date"
_PARTS = ("report_date", "load_date")


def _stored(spark: SparkSession, table: str, schema: str, days: list[date] | None = None) -> DataFrame:
    """A table of the store, or the part of it for some reported days."""
    paths = [table] if days is None else [f"{table}/report_date={day}" for day in days]
    found = [path for path in paths if path_exists(spark, path)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*found)


def _write(rows: DataFrame, table: str) -> None:
    """Replace what this load wrote before; everything else stays.

    Rebalancing by day keeps the files few: one for each day, unless it is large.
    """
    (
        rows.hint("rebalance", "report_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTS).parquet(table)
    )


def restate_for_load(plays: DataFrame, store: str, load: date) -> None:
    """Add a version of the figures for every day that a load brought plays for.

    ``plays`` are the load's plays (``user_id`` and ``event_timestamp``). Only
    loads before this one are looked at, so a load that is repeated writes the
    same again.
    """
    spark = plays.sparkSession
    cells = plays.groupBy(utc_date("event_timestamp").alias("report_date"), "user_id").agg(F.count(F.lit(1)).alias("_plays"))
    days = [row[0] for row in plays.select(utc_date("event_timestamp")).distinct().collect()]
    earlier = F.col("load_date") < F.lit(load)
    known = _stored(spark, f"{store}/listeners", LISTENERS_SCHEMA, days).where(earlier).select("report_date", "user_id", F.lit(True).alias("_known"))
    marked = cells.join(known, ["report_date", "user_id"], "left")
    this_load = F.lit(load).alias("load_date")
    before = _stored(spark, f"{store}/figures", FIGURES_SCHEMA, days).where(earlier).groupBy("report_date").agg(
        F.max("plays").alias("_plays_before"), F.max("listeners").alias("_listeners_before")
    )
    added = marked.groupBy("report_date").agg(F.sum("_plays").alias("new_plays"), F.count(F.when(F.col("_known").isNull(), 1)).alias("_new_listeners"))
    versions = added.join(before, "report_date", "left").select(
        "new_plays", (F.coalesce("_plays_before", F.lit(0)) + F.col("new_plays")).alias("plays"),
        (F.coalesce("_listeners_before", F.lit(0)) + F.col("_new_listeners")).alias("listeners"), "report_date", this_load,
    )
    fresh = marked.where(F.col("_known").isNull()).select("user_id", "report_date", this_load)
    # Neither reads what the other writes, so they can be written at the same time.
    with ThreadPoolExecutor(2) as writers:
        list(writers.map(_write, (versions, fresh), (f"{store}/figures", f"{store}/listeners")))


def daily_figures(spark: SparkSession, store: str) -> DataFrame:
    """All versions: the figures of a day as known after each load that changed them."""
    return _stored(spark, f"{store}/figures", FIGURES_SCHEMA).select(*_PARTS, "new_plays", "plays", "listeners")


def restate_daily_figures(timed: DataFrame, store: str) -> DataFrame:
    """Bring a store up to date load by load, oldest first; ``timed`` has each event's ``ingest_time``.

    The plays are first laid out by load, so that each load reads its own alone.
    """
    spark = timed.sparkSession
    plays = timed.where(F.col("event_type") == PLAY).select("user_id", "event_timestamp", utc_date("ingest_time").alias("load_date"))
    by_load = fresh_path(spark, "loads")
    plays.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(by_load)
    arrived = spark.read.schema("user_id string, event_timestamp timestamp, load_date date").parquet(by_load)
    for load in sorted(row[0] for row in arrived.select("load_date").distinct().collect()):
        restate_for_load(arrived.where(F.col("load_date") == F.lit(load)).drop("load_date"), store, load)
    return daily_figures(spark, store)


def restate_daily_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load of the raw events, into a new store."""
    return restate_daily_figures(timed_events(spark, tables_dir, keep=("ingest_time",)), fresh_path(spark, "daily_figures"))


# DuckDB statement of the versions, used to check the Spark job.
RESTATE_DAILY_FIGURES_SQL = f"""WITH p AS (SELECT user_id, CAST({EVENT_TIME_SQL} AS DATE) AS report_date, CAST(ingest_time AS DATE) AS load_date
  FROM listen_events WHERE user_id IS NOT NULL AND event_type = 'play'),
v AS (SELECT report_date, load_date, count(*) AS new_plays FROM p WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT v.report_date, v.load_date, v.new_plays, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM v JOIN p ON p.report_date = v.report_date AND p.load_date <= v.load_date GROUP BY ALL"""
