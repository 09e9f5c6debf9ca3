"""The event lake and the raw warehouse events table.

The lake holds decoded topic records, partitioned by ingest hour (the record
time truncated to the UTC hour), so an event with an old or unreadable event
time still lands in the hour it arrived. The warehouse events table keeps the
same hourly partitions; loading an hour replaces exactly that partition, so a
repeated load changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from encore.functions.payloads import EVENT_FIELDS
from encore.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_hour, utc_instant
from encore.sources.topic import decode_records
from encore.sources.upkeep import HourlyTable, read_hours

LAKE_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "ingest_time",
    "ingest_hour",
    *EVENT_FIELDS,
    "bad_payload",
)

# Partition column of the warehouse events table: the ingest hour as text.
WAREHOUSE_HOUR = "load_hour"

WAREHOUSE_EVENT_SCHEMA = StructType(
    [StructField(n, StringType()) for n in EVENT_FIELDS]
    + [StructField("ingest_time", TimestampType()), StructField(WAREHOUSE_HOUR, StringType())]
)


def lake_rows(records: DataFrame) -> DataFrame:
    """Decoded records in lake layout (plus ``is_event``), batch or stream."""
    decoded = decode_records(records, time_name="ingest_time")
    return decoded.withColumn("ingest_hour", utc_hour("ingest_time")).select(*LAKE_COLUMNS, "is_event")


def write_lake_partitions(rows: DataFrame, lake_path: str) -> None:
    """Replace the ingest-hour partitions present in ``rows``; keep the rest.

    The rebalance hint lets adaptive execution cut a large hour into several
    files and merge small hours, instead of one task per hour.
    """
    (
        rows.hint("rebalance", "ingest_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_hour")
        .parquet(lake_path)
    )


LAKE_SCHEMA = StructType(
    [StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
     StructField("ingest_time", TimestampType())]
    + [StructField(n, StringType()) for n in (*EVENT_FIELDS, "bad_payload")]
    + [StructField("is_event", BooleanType()), StructField("ingest_hour", TimestampType())]
)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Scan the lake; a lake whose hours are all empty gives no rows."""
    return read_hours(spark, lake_table(lake_path))


def lake_table(lake_path: str) -> HourlyTable:
    """The lake as a table that can be compacted and from which listeners can be erased."""
    return HourlyTable(lake_path, LAKE_SCHEMA, "ingest_hour")


def hour_key(ts: F.Column) -> F.Column:
    """``yyyy-MM-dd-HH`` of the UTC hour of a timestamp, whatever the session zone."""
    micros = F.unix_micros(ts)
    hour = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))


def _hour_text(hour: str) -> str:
    value = datetime.fromisoformat(hour)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc)
    return value.strftime("%Y-%m-%d-%H")


def build_warehouse_events(events: DataFrame, warehouse_path: str) -> None:
    """Write raw events as the warehouse table, one partition per ingest hour.

    Rows are rebalanced by hour: adaptive execution splits a busy hour over
    several tasks and packs quiet hours together, so file sizes stay even.
    """
    (
        events.select(*EVENT_FIELDS, "ingest_time")
        .withColumn(WAREHOUSE_HOUR, hour_key(utc_hour("ingest_time")))
        .hint("rebalance", WAREHOUSE_HOUR)
        .write.mode("overwrite")
        .partitionBy(WAREHOUSE_HOUR)
        .parquet(warehouse_path)
    )


def read_warehouse_events(spark: SparkSession, warehouse_path: str) -> DataFrame:
    return read_hours(spark, warehouse_table(warehouse_path))


def warehouse_table(warehouse_path: str) -> HourlyTable:
    """The warehouse events as a table that can be compacted and from which listeners can be erased."""
    return HourlyTable(warehouse_path, WAREHOUSE_EVENT_SCHEMA, WAREHOUSE_HOUR)


def load_hour_into_warehouse(lake: DataFrame, warehouse_path: str, hour: str) -> None:
    """Replace one ingest hour of the warehouse with the lake's events of it.

    Only lake records whose payload was a JSON object are loaded. The write
    goes to that hour's partition folder alone, so other hours are untouched
    and an hour with no lake events ends up empty rather than stale.
    """
    key = _hour_text(hour)
    start = datetime.strptime(key, "%Y-%m-%d-%H").replace(tzinfo=timezone.utc)
    # Plain comparisons with constant instants, so the range reaches the scan.
    since, until = (utc_instant((start + timedelta(hours=h)).isoformat()) for h in (0, 1))
    rows = lake.where((F.col("ingest_time") >= since) & (F.col("ingest_time") < until) & F.col("is_event"))
    (
        rows.select(*EVENT_FIELDS, "ingest_time")
        .write.mode("overwrite")
        .parquet(f"{warehouse_path.rstrip('/')}/{WAREHOUSE_HOUR}={key}")
    )


def load_lake_hours(lake: DataFrame, warehouse_path: str) -> None:
    """Load every ingest hour present in the lake, replacing those hours only.

    Equivalent to running the hourly load for each hour the lake holds, as
    one job with a dynamic partition overwrite.
    """
    rows = lake.where(F.col("is_event")).select(
        *EVENT_FIELDS, "ingest_time", hour_key(F.col("ingest_hour")).alias(WAREHOUSE_HOUR)
    )
    (
        rows.hint("rebalance", WAREHOUSE_HOUR)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WAREHOUSE_HOUR)
        .parquet(warehouse_path)
    )


def day_bounds(day: str) -> tuple[int, int]:
    """Microsecond range ``[start, end)`` of a UTC date given as text."""
    start = (date.fromisoformat(day) - date(1970, 1, 1)).days * MICROS_PER_DAY
    return start, start + MICROS_PER_DAY


def backfill_lake_day(records: DataFrame, lake_path: str, day: str) -> None:
    """Rebuild one UTC day of the lake from topic records in batch.

    Only records whose record time falls on ``day`` are decoded and written;
    the dynamic overwrite replaces that day's hour partitions and no other.
    Hours of the day without any record are overwritten with nothing, so no
    rows of an earlier load stay behind. The session time zone must be UTC,
    as for every lake writer.
    """
    start, end = day_bounds(day)
    # Plain comparisons with constant instants, so the range reaches the scan.
    ts = F.col("timestamp")
    day_records = records.where(
        (ts >= F.timestamp_micros(F.lit(start))) & (ts < F.timestamp_micros(F.lit(end)))
    )
    rows = lake_rows(day_records)
    write_lake_partitions(rows, lake_path)
    filled = {r[0] for r in rows.select(hour_key(F.col("ingest_hour"))).distinct().collect()}
    nothing = rows.drop("ingest_hour").limit(0)
    for hour in range(24):
        if f"{day}-{hour:02}" not in filled:
            nothing.write.mode("overwrite").parquet(f"{lake_path.rstrip('/')}/ingest_hour={day} {hour:02}%3A00%3A00")
