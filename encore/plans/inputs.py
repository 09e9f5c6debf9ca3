"""The source tables every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import use_utc
from encore.sources.tables import source_table

RAW_EVENTS = "listen_events"
TOPIC_RECORDS = "topic_messages"
SONG_TOTALS = "song_count"
CSV_LINES = "dataset_lines"


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_table(spark, tables_dir, RAW_EVENTS)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_table(spark, tables_dir, TOPIC_RECORDS)


def song_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_table(spark, tables_dir, SONG_TOTALS)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return source_table(spark, tables_dir, CSV_LINES)
