"""Upkeep of tables that are stored by hour: merging small files and erasing a listener.

Both replace whole hours by new content. The new content is first written to a
copy and checked there. Then a note beside the table names the copy, and the
hours are overwritten from it; the note is emptied when that is done. Readers
(``read_hours``) take the hours of an unfinished replacement from the copy, so
every record can be read exactly once at any time, also after a failure, and
the next upkeep first finishes what is left. No other job may write to the hours
under upkeep in the meantime.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.config import fresh_path
from encore.sources.tables import path_exists, store_table

#: Size that a merged file may reach.
FILE_BYTES = 128 << 20

#: Hours that are emptied at the same time.
_WRITERS = 16

_NOTE_SCHEMA = "copy string"


class ChangedRecords(ValueError):
    """Raised when a copy doesn't hold the records that it should."""


class HourlyTable(NamedTuple):
    """A Parquet folder with one partition per hour; ``hour`` names the partition column."""

    path: str
    schema: StructType
    hour: str

    @property
    def note(self) -> str:
        return f"{self.path.rstrip('/')}-replacement"


def _scan(spark: SparkSession, table: HourlyTable, path: str | None = None) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path or table.path)


def _copy_in_use(spark: SparkSession, table: HourlyTable) -> str | None:
    """The copy from which a replacement still has to be finished."""
    if not path_exists(spark, table.note):
        return None
    row = spark.read.schema(_NOTE_SCHEMA).parquet(table.note).first()
    return row and row["copy"]


def read_hours(spark: SparkSession, table: HourlyTable) -> DataFrame:
    """All records of a table, each of them once, also while hours are being replaced."""
    copy = _copy_in_use(spark, table)
    stored = _scan(spark, table)
    if copy is None:
        return stored
    replaced = spark.read.parquet(f"{copy}-hours").select(table.hour)
    return stored.join(replaced, table.hour, "left_anti").select(*stored.columns).unionByName(_scan(spark, table, copy))


def hour_files(spark: SparkSession, table: HourlyTable, path: str | None = None) -> DataFrame:
    """Records, data files and ``needed`` files of each hour, and the ``folder`` that holds them.

    An hour ``in_order`` has a single file that is small enough to be read by one task.
    """
    return _files_by_hour(_scan(spark, table, path), table.hour)


def _files_by_hour(rows: DataFrame, hour: str, condition: Column | None = None) -> DataFrame:
    """``hour_files`` of scanned rows, and how many of an hour's records are ``meant`` by a condition."""
    meant = F.lit(False) if condition is None else condition
    files = rows.groupBy(hour, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"), F.count_if(meant).alias("meant"))
    return files.groupBy(hour).agg(
        F.sum("n").alias("records"), F.sum("meant").alias("meant"), F.count(F.lit(1)).alias("files"),
        F.ceil(F.sum("file_size") / FILE_BYTES).cast("int").alias("needed"),
        F.min(F.regexp_replace("file_path", "/[^/]*$", "")).alias("folder"),
        ((F.count(F.lit(1)) == 1) & (F.sum("file_size") <= FILE_BYTES // 4)).alias("in_order"),
    )


def _with_records(hours: DataFrame, *columns: str) -> DataFrame:
    """Hours to join scanned rows with, so that only the partitions of these hours are read.

    There is one row an hour, so small enough for every task. All of them have
    records, but Spark prunes partitions by a join only if its small side is
    filtered by a comparison.
    """
    return F.broadcast(hours.where(F.col("records") > 0).select(*columns))


def _laid_out(rows: DataFrame, files: DataFrame, hour: str) -> DataFrame:
    """Rows dealt to as many tasks an hour as it needs files; rows of hours in order stay in the task that reads them."""
    columns = [c for c in rows.columns if c != hour]
    part = F.pmod(F.xxhash64(*columns), F.greatest("needed", F.lit(1)))
    kept = rows.join(_with_records(files.where("in_order"), hour), hour, "left_semi")
    dealt = rows.join(_with_records(files.where("not in_order"), hour, "needed"), hour).withColumn("_part", part).repartition(hour, "_part")
    return kept.select(*rows.columns).unionByName(dealt.select(*rows.columns))


def _write_hours(rows: DataFrame, files: DataFrame, path: str, hour: str) -> None:
    """Overwrite the hours present in ``rows``, each with as many files as ``files`` says that it needs."""
    laid_out = _laid_out(rows, files, hour)
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(hour).parquet(path)


def _content(rows: DataFrame, hour: str) -> DataFrame:
    """Per hour, the number of records and two sums of hashes over all their columns, whatever their order."""
    columns = [c for c in rows.columns if c != hour]
    # Which columns are null is hashed, too, as a null leaves a hash as it was.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(hour).agg(F.count(F.lit(1)).alias("records"), *sums)


def _replace(spark: SparkSession, table: HourlyTable, rows: DataFrame, due: DataFrame) -> None:
    """Give the hours in ``due``, which are rows of ``hour_files``, their content in ``rows``, after checking a copy of it."""
    if path_exists(spark, f"{table.path}/_spark_metadata"):
        raise ValueError(f"{table.path} belongs to a stream's file sink, whose log names its files; copy its hours to a table first")
    copy = fresh_path(spark, "replacements")
    # Records without an hour stay where they are.
    hours = store_table(due.where(F.col(table.hour).isNotNull()), f"{copy}-hours")
    rows = rows.select(*table.schema.names)
    _write_hours(rows, hours, copy, table.hour)
    rows = rows.join(_with_records(hours, table.hour), table.hour, "left_semi")
    copied = _content(_scan(spark, table, copy), table.hour)
    if not _content(rows, table.hour).exceptAll(copied).isEmpty():
        raise ChangedRecords(f"the copy in {copy} differs from the records of {table.path}; the table is unchanged")
    spark.createDataFrame([(copy,)], _NOTE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(table.note)
    finish_replacement(spark, table)


def finish_replacement(spark: SparkSession, table: HourlyTable) -> None:
    """Overwrite the hours of an unfinished replacement from its copy, if there is one."""
    copy = _copy_in_use(spark, table)
    if copy is None:
        return
    nothing = spark.createDataFrame([], table.schema)
    rows = _scan(spark, table, copy)
    filled = _files_by_hour(rows, table.hour).checkpoint()
    _write_hours(rows, filled, table.path, table.hour)
    # Hours that keep no record; at most one row an hour reaches the driver.
    emptied = spark.read.parquet(f"{copy}-hours").join(filled, table.hour, "left_anti").select("folder").collect()
    without_hour = nothing.drop(table.hour).coalesce(1)
    with ThreadPoolExecutor(_WRITERS) as writers:
        list(writers.map(lambda row: without_hour.write.mode("overwrite").parquet(unquote(row["folder"])), emptied))
    spark.createDataFrame([], _NOTE_SCHEMA).write.mode("overwrite").parquet(table.note)
    nothing.write.mode("overwrite").parquet(copy)


def merge_small_files(spark: SparkSession, table: HourlyTable) -> DataFrame:
    """Merge the files of every hour that has more of them than its data need.

    Returns the hour, its ``records`` as read back, ``files_before`` and
    ``files_after``. Hours that are in order are not written again.
    """
    finish_replacement(spark, table)
    rows = _scan(spark, table)
    before = _files_by_hour(rows, table.hour).checkpoint()
    due = before.where(F.col("files") > F.greatest("needed", F.lit(1)))
    if not due.isEmpty():
        _replace(spark, table, rows, due)
    after = hour_files(spark, table).select(table.hour, "records", F.col("files").alias("files_after"))
    return before.select(table.hour, F.col("files").alias("files_before")).join(after, table.hour).select(
        table.hour, "records", "files_before", "files_after"
    )


def erase_records(spark: SparkSession, table: HourlyTable, condition: Column) -> DataFrame:
    """Erase all records that meet a condition, rewriting only the hours that hold any.

    Returns the hour, ``rows_removed`` and ``rows_left`` of every hour that held
    a record before. A null condition keeps a record.
    """
    finish_replacement(spark, table)
    rows, meant = _scan(spark, table), F.coalesce(condition, F.lit(False))
    before = _files_by_hour(rows, table.hour, meant).checkpoint()
    due = before.where(F.col("meant") > 0)
    if not due.isEmpty():
        _replace(spark, table, rows.where(~meant), due)
    return before.select(table.hour, F.col("meant").alias("rows_removed"), (F.col("records") - F.col("meant")).alias("rows_left"))
