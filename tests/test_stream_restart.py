"""Stream jobs stopped and restarted from their checkpoint equal the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.operators.aggregates import event_counts, location_counts, song_counts
from encore.sources.lake import LAKE_COLUMNS, lake_rows
from encore.sources.topic import decode_records, file_topic_stream
from encore.streaming import jobs
from encore.streaming.runs import run_and_close, run_to_end
from tests.conftest import as_multiset


@pytest.fixture()
def halves(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    median = records.approxQuantile("offset", [0.5], 0.0)[0]
    first = records.where(F.col("offset") <= median)
    second = records.where(F.col("offset") > median)
    return records, folder, first, second


def _run_twice(spark, folder, first, second, start_job):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = f"{scratch}/checkpoint"
    first.write.parquet(f"{folder}/part-1")
    run_to_end(start_job(file_topic_stream(spark, f"{folder}/*"), checkpoint))
    second.write.parquet(f"{folder}/part-2")
    run_to_end(start_job(file_topic_stream(spark, f"{folder}/*"), checkpoint))
    return scratch


@pytest.mark.parametrize("kind,batch", [("songs", song_counts), ("event_types", event_counts), ("locations", location_counts)])
def test_running_counts_survive_restart(spark, halves, kind, batch):
    records, folder, first, second = halves
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _run_twice(spark, folder, first, second, lambda s, c: jobs.running_counts(s, kind, out, c, once=True))
    got = as_multiset(tuple(r) for r in spark.read.parquet(out).collect())
    want = as_multiset(tuple(r) for r in batch(decode_records(records)).collect())
    assert got == want


def test_lake_holds_every_record_once_after_restart(spark, halves):
    records, folder, first, second = halves
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    _run_twice(spark, folder, first, second, lambda s, c: jobs.events_to_lake(s, lake, c, once=True))
    got = as_multiset(tuple(r) for r in spark.read.parquet(lake).select(*LAKE_COLUMNS).collect())
    want = as_multiset(tuple(r) for r in lake_rows(records).select(*LAKE_COLUMNS).collect())
    assert got == want


def test_dedupe_passes_each_payload_once(spark):
    # Made-up records: one payload delivered three times within seconds, one
    # delivered again an hour later, two records without a payload.
    rows = [
        (None, b'{"user_id": "1"}', "t", 0, 10, "2024-05-01 10:00:00"),
        (None, b'{"user_id": "1"}', "t", 1, 4, "2024-05-01 10:00:02"),
        (None, b'{"user_id": "1"}', "t", 0, 11, "2024-05-01 10:00:05"),
        (None, b'{"user_id": "2"}', "t", 0, 12, "2024-05-01 10:01:00"),
        (None, b'{"user_id": "2"}', "t", 0, 40, "2024-05-01 11:01:00"),
        (None, b"\xff\xfe", "t", 1, 6, "2024-05-01 10:03:00"),
        (None, None, "t", 0, 13, "2024-05-01 10:02:00"),
        (None, None, "t", 1, 5, "2024-05-01 10:02:00"),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, ts string")
    records = df.select(
        "key", "value", "topic", "partition", "offset",
        F.to_timestamp("ts").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records.write.parquet(f"{folder}/part-1")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = run_and_close(lambda: file_topic_stream(spark, f"{folder}/*"), jobs.dedupe_messages, out)
    kept = sorted((r.partition, r.offset) for r in table.collect())
    assert kept == [(0, 10), (0, 12), (0, 13), (0, 40), (1, 5), (1, 6)]


def test_dedupe_keeps_the_records_of_a_partition_that_lags(spark):
    """Partition 1 is an hour behind; a restart follows each file, and nothing unique is lost or repeated."""
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    # Made-up payloads as (payload, partition, offset, minute of record time); "b", "e" and "h" are sent twice.
    files = [
        [("a", 0, 1, 0), ("b", 0, 2, 62), ("late 1", 1, 1, 1), ("c", 0, 3, 63)],
        [("d", 0, 4, 90), ("e", 0, 5, 91), ("late 2", 1, 2, 30), ("e", 0, 6, 95)],
        [("f", 0, 7, 130), ("b", 1, 3, 61), ("late 3", 1, 4, 64), (None, 1, 5, 65)],
        [("g", 0, 8, 2000), ("very late", 1, 6, 70), ("h", 1, 7, 1990), ("h", 0, 9, 1995)],
        [("still open", 0, 10, 900_000)],
    ]
    for number, rows in enumerate(files):
        df = spark.createDataFrame(rows, "text string, partition int, offset long, minute int")
        df.select(
            F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("t").alias("topic"),
            "partition", "offset", F.timestamp_seconds(1_714_000_000 + 60 * F.col("minute")).alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).coalesce(1).write.parquet(f"{folder}/part-{number}")
        run_to_end(jobs.dedupe_messages(file_topic_stream(spark, f"{folder}/*"), f"{out}/table", f"{out}/checkpoint", once=True))
    table = spark.read.parquet(f"{out}/table")
    kept = sorted((r["partition"], r["offset"]) for r in table.collect())
    assert kept == [(0, 1), (0, 3), (0, 4), (0, 5), (0, 7), (0, 8), (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (1, 7)]


def test_lake_writer_on_a_processing_time_trigger(spark, halves):
    records, folder, first, second = halves
    first.write.parquet(f"{folder}/part-1")
    second.write.parquet(f"{folder}/part-2")
    lake = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    query = jobs.events_to_lake(file_topic_stream(spark, f"{folder}/*"), lake, f"{lake}-checkpoint", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = as_multiset(tuple(r) for r in spark.read.parquet(lake).select(*LAKE_COLUMNS).collect())
    want = as_multiset(tuple(r) for r in lake_rows(records).select(*LAKE_COLUMNS).collect())
    assert got == want
