"""The latest value known at a row's time, for keys of any size.

A window over a key's whole history would sort a heavy account in one task.
Here only the rows of one time slice are sorted together; what was known before
the slice comes from a table with one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import MICROS_PER_HOUR, whole_units

_SLICE, _AT, _LAST, _CARRIED = "_slice", "_at", "_slice_last", "_carried"


def latest_value(
    rows: DataFrame, key: str, at: Column, value: str, name: str, including: bool = True,
    slice_width: int = 6 * MICROS_PER_HOUR, slices: str | None = None,
) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the key's latest row up to this one.

    ``at`` gives a row's place in time as a whole number, usually microseconds;
    with its sign changed the next value is found instead of the last.
    ``including`` says whether rows at the same time count. Where several of
    these have a value, any of them is taken. Rows without a key are dropped.

    ``slices`` names a column that already cuts a key's time into ranges. Rows
    that lie together by key and this column are not shuffled again.
    """
    placed = rows.where(F.col(key).isNotNull()).withColumn(_AT, at)
    if slices is None:
        slices, placed = _SLICE, placed.withColumn(_SLICE, whole_units(F.col(_AT), slice_width))
    frame = Window.partitionBy(key, slices).orderBy(_AT).rangeBetween(Window.unboundedPreceding, 0 if including else -1)
    known = F.when(F.col(value).isNotNull(), F.col(_AT))
    before = Window.partitionBy(key).orderBy(_AT).rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(key, slices).agg(F.max_by(value, known).alias(_LAST), F.min(_AT).alias(_AT)).select(
        key, slices, F.last(_LAST, ignorenulls=True).over(before).alias(_CARRIED)
    )
    found = placed.withColumn(name, F.last(value, ignorenulls=True).over(frame)).join(carried, [key, slices])
    return found.withColumn(name, F.coalesce(name, _CARRIED)).select(*rows.columns, name)
