"""Bounded-memory summaries: frequent items in one pass.

Each task keeps a Misra-Gries summary of at most ``capacity`` counters over
its rows (exact counts of each Arrow batch folded in, then trimmed). The
summaries are merged by adding counters and trimming again by the
(capacity + 1)-th largest value, which keeps the classic guarantee: every
estimate is at most ``(P - sum of counters) / (capacity + 1)`` below the true
count, where P is the number of items seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SUMMARY_SCHEMA = StructType([StructField("item", StringType()), StructField("n", LongType())])

DEFAULT_CAPACITY = 4000


def _trim(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarize(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            counts = _trim(counts, capacity)
        out = pd.DataFrame({"item": counts.index.astype(str), "n": counts.values.astype("int64")})
        total = pd.DataFrame({"item": [None], "n": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(
    df: DataFrame, column: str, support: float, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Items whose share of the (non-null) values is at least ``support``.

    Returns ``item`` and ``estimate``. Every item with a true count of at
    least ``support * P`` is reported; the estimate is within
    ``P / (capacity + 1)`` of the true count, and an item is reported only if
    its true count is at least ``support * P`` minus that bound.
    """
    values = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    partial = values.mapInPandas(_summarize(column, capacity), SUMMARY_SCHEMA)
    # The merged summary is small (at most capacity rows per task); keeping
    # it means the rows themselves are read exactly once.
    merged = partial.groupBy("item").agg(F.sum("n").alias("n")).checkpoint()
    seen = merged.where(F.col("item").isNull()).agg(F.sum("n")).first()[0] or 0
    counters = merged.where(F.col("item").isNotNull())
    top = counters.orderBy(F.desc("n")).limit(capacity + 1).agg(
        F.count(F.lit(1)).alias("k"), F.min("n").alias("low")
    ).first()
    cut = top["low"] if top["k"] > capacity else 0
    trimmed = counters.select("item", (F.col("n") - F.lit(cut)).alias("n")).where(F.col("n") > 0)
    kept = trimmed.agg(F.sum("n")).first()[0] or 0
    error = (seen - kept) / (capacity + 1)
    return trimmed.where(F.col("n") >= F.lit(support * seen - error)).select(
        "item",
        F.col("n").alias("estimate"),
        F.lit(error).alias("error_bound"),
        F.lit(seen).cast("long").alias("seen"),
    )
