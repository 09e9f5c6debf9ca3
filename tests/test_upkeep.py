"""Merging and erasing in hourly tables: nothing lost, repeated or changed, also after a failure midway."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.plans.erasure import erase_listener
from encore.sources import upkeep
from encore.sources.lake import build_warehouse_events, lake_rows, lake_table, read_lake, warehouse_table
from tests.conftest import as_multiset


@pytest.fixture()
def lake(spark, sf0001):
    """A lake written in two batches, and its records."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    rows = lake_rows(spark.read.parquet(f"{sf0001}/topic_messages.parquet"))
    for k in (0, 1):
        rows.where(F.col("offset") % 2 == k).coalesce(1).write.mode("append").partitionBy("ingest_hour").parquet(path)
    return path, records(read_lake(spark, path))


def records(df):
    return as_multiset(tuple(r) for r in df.select(sorted(df.columns)).collect())


def data_files(path):
    return set(glob.glob(f"{path}/*/*.parquet"))


def test_merged_once(spark, lake):
    path, before = lake
    report = upkeep.merge_small_files(spark, lake_table(path)).collect()
    assert any(r["files_before"] == 2 for r in report) and all(r["files_after"] == 1 for r in report)
    files = data_files(path)
    assert len(files) == len(report) and records(read_lake(spark, path)) == before
    upkeep.merge_small_files(spark, lake_table(path)).collect()
    assert data_files(path) == files


def test_hours_in_order_are_not_shuffled(spark, lake):
    table = lake_table(lake[0])
    rows, files = spark.read.schema(table.schema).parquet(table.path), upkeep.hour_files(spark, table)
    single = {r["ingest_hour"] for r in files.where("files = 1").collect()}
    assert single == {r["ingest_hour"] for r in files.where("in_order").collect()} and 0 < len(single) < files.count()
    laid_out = upkeep._laid_out(rows, files, "ingest_hour")
    assert records(laid_out) == records(rows)
    in_place, dealt = laid_out._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "Join LeftSemi" in in_place and "Join Inner" in dealt


def test_only_hours_with_the_records_are_read_again(spark, lake, monkeypatch):
    """The whole table is scanned once; after that, joins with the hours to replace choose the partitions."""
    path, _ = lake
    table, scan, write = lake_table(path), upkeep._scan, upkeep._write_hours
    scans, plans = [], []

    def noted_write(rows, files, target, hour):
        plans.append(upkeep._laid_out(rows, files, hour)._jdf.queryExecution().executedPlan().toString())
        write(rows, files, target, hour)

    monkeypatch.setattr(upkeep, "_scan", lambda s, t, p=None: scans.append(p or t.path) or scan(s, t, p))
    monkeypatch.setattr(upkeep, "_write_hours", noted_write)
    report = upkeep.erase_records(spark, table, F.col("user_id") == "7")
    assert 0 < report.where("rows_removed > 0").count() < report.count()
    assert scans.count(path) == 1
    # One scan for the hours in order and one for the others, each of them of its own partitions.
    assert plans[0].count(" IN dynamicpruning") == 2


def test_records_without_an_hour_stay(spark, lake):
    path, before = lake
    table = lake_table(path)
    # Made-up records: one of the listener and one of somebody else, both without a time of arrival.
    odd = spark.createDataFrame([("gone",), ("other",)], "user_id string")
    odd.select(*[F.col(f.name) if f.name == "user_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]).write.mode(
        "append").partitionBy(table.hour).parquet(path)
    for _ in range(2):
        report = upkeep.erase_records(spark, table, F.col("user_id") == "gone")
        assert [tuple(r) for r in report.where("rows_removed > 0").collect()] == [(None, 1, 1)]
        assert len(records(read_lake(spark, path))) == len(before) + 2


def test_large_hours_keep_several_files(spark, lake, monkeypatch):
    monkeypatch.setattr(upkeep, "FILE_BYTES", 4_000)
    path, before = lake
    upkeep.merge_small_files(spark, lake_table(path)).collect()
    assert len(data_files(path)) > len(set(f.rsplit("/", 1)[0] for f in data_files(path)))
    assert records(read_lake(spark, path)) == before


def test_failures_leave_every_record_once(spark, lake, monkeypatch):
    """The run stops before the table is touched, or after some hours were replaced and one was deleted."""
    path, before = lake
    table, write = lake_table(path), upkeep._write_hours

    def stop_at_table(rows, files, target, hour):
        if target == path:
            first = rows.agg(F.min(hour)).first()[0]
            write(rows.where(F.col(hour) == first), files, target, hour)
            last = rows.agg(F.max(hour)).first()[0]
            folder = f"{path}/{hour}={last:%Y-%m-%d %H}%3A00%3A00"
            rows.limit(0).drop(hour).write.mode("overwrite").parquet(folder)
            raise RuntimeError("stopped")
        write(rows, files, target, hour)

    monkeypatch.setattr(upkeep, "_content", lambda rows, hour: rows.sample(0.5).groupBy(hour).count())
    with pytest.raises(upkeep.ChangedRecords):
        upkeep.merge_small_files(spark, table)
    monkeypatch.undo()
    assert records(read_lake(spark, path)) == records(spark.read.schema(table.schema).parquet(path)) == before

    monkeypatch.setattr(upkeep, "_write_hours", stop_at_table)
    with pytest.raises(RuntimeError):
        upkeep.merge_small_files(spark, table)
    monkeypatch.undo()
    assert records(read_lake(spark, path)) == before
    upkeep.merge_small_files(spark, table).collect()
    assert records(spark.read.schema(table.schema).parquet(path)) == before


def test_erased_everywhere(spark, sf0001, lake):
    path, _ = lake
    root = path.rsplit("/", 1)[0]
    # Made-up records of a listener who is alone in an hour, and one whose id only starts alike.
    extra = spark.createDataFrame(
        [(b'{"user_id": " gone ", "event_type": "play"}', 1), (b'{"user_id": "gone", "event', 2), (b'{"user_id": "gone2", "event', 3)], "value binary, offset long"
    ).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(9).alias("partition"), "offset",
        F.timestamp_seconds(F.col("offset") * 3600).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    lake_rows(extra).write.mode("append").partitionBy("ingest_hour").parquet(path)
    build_warehouse_events(spark.read.parquet(f"{sf0001}/listen_events.parquet"), f"{root}/warehouse")
    spark.createDataFrame([("gone", 1), ("other", 2)], "user_id string, n int").write.parquet(f"{root}/users")
    others = records(read_lake(spark, path).where("partition <> 9 or offset = 3"))

    stores = (path, f"{root}/warehouse", (f"{root}/users", f"{root}/never built"))
    untouched = data_files(f"{root}/warehouse")
    report = erase_listener(spark, "gone", *stores)
    removed = report.where("rows_removed > 0").collect()
    assert sorted((r["store"], r["ingest_hour"].hour, r["rows_removed"], r["rows_left"]) for r in removed) == [("lake", 1, 1, 0), ("lake", 2, 1, 0)]
    assert records(read_lake(spark, path)) == others and data_files(f"{root}/warehouse") == untouched
    assert [r["user_id"] for r in spark.read.parquet(f"{root}/users").collect()] == ["other"]
    assert not any(b"gone" in open(f, "rb").read().replace(b"gone2", b"") for f in glob.glob(f"{root}/**/*.parquet", recursive=True))
    files = data_files(path)
    assert erase_listener(spark, "gone", *stores).where("rows_removed > 0").isEmpty() and data_files(path) == files
    assert upkeep.read_hours(spark, warehouse_table(f"{root}/warehouse")).count() > 0
