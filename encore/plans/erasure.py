"""Erase one listener from everything that is stored."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.lake import WAREHOUSE_HOUR, lake_table, warehouse_table
from encore.sources.tables import path_exists, store_table
from encore.sources.upkeep import erase_records


def is_listener(listener: str) -> Column:
    """Whether ``user_id``, without spaces around it, is the listener's."""
    return F.trim("user_id") == F.lit(listener)


def names_listener(listener: str) -> Column:
    """Whether an undecodable payload carries the listener's id, as a whole JSON string or number."""
    text = "\\Q" + json.dumps(listener, ensure_ascii=False)[1:-1].replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.col("bad_payload").rlike(rf'"user_id"\s*:\s*(?:" *{text} *"|{text}(?![0-9A-Za-z.+-]))')


def erase_listener(spark: SparkSession, listener: str, lake: str, warehouse: str, user_tables: tuple[str, ...] = ()) -> DataFrame:
    """Remove a listener from the lake, the warehouse events and tables with a ``user_id`` column.

    Returns ``store``, ``ingest_hour``, ``rows_removed`` and ``rows_left`` for
    each hour of the lake and the warehouse that held any record before. Only
    hours with records of the listener are rewritten, so running it again
    removes and changes nothing.
    """
    theirs = is_listener(listener)
    in_lake = erase_records(spark, lake_table(lake), F.coalesce(theirs, F.lit(False)) | F.coalesce(names_listener(listener), F.lit(False)))
    in_warehouse = erase_records(spark, warehouse_table(warehouse), theirs)
    for path in user_tables:
        table = spark.read.parquet(path) if path_exists(spark, path) else None
        if table is not None and not table.where(theirs).isEmpty():
            store_table(table.where(~F.coalesce(theirs, F.lit(False))).checkpoint(), path)
    hour = F.to_timestamp(F.col(WAREHOUSE_HOUR), "yyyy-MM-dd-HH").alias("ingest_hour")
    counts = ["rows_removed", "rows_left"]
    return in_lake.select(F.lit("lake").alias("store"), "ingest_hour", *counts).unionByName(
        in_warehouse.select(F.lit("warehouse").alias("store"), hour, *counts)
    )
