"""Warehouse tables: resolve, scan and store them.

A tables directory holds one Parquet table per name (``<dir>/<name>.parquet``).
Stored models are Parquet folders written in full on each run; staging models
can also be exposed as temporary views for SQL users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the source table ``name`` of a tables directory.

    Filters and column selections applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_location(tables_dir, name))


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a model in full, replacing what was there, and scan it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def expose_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` (a temporary view) and return it."""
    df.createOrReplaceTempView(name)
    return df
