"""Payload decoding, CSV cells, event times and lake backfills at their edges."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from encore.config import fresh_path
from encore.functions.payloads import decode_event_payload, payload_reason
from encore.functions.times import parse_event_time, utc_date
from encore.operators.graphs import NotConverged, pagerank
from encore.sources.lake import LAKE_COLUMNS, backfill_lake_day, lake_rows, read_lake, write_lake_partitions
from encore.streaming import runs
from tests.conftest import as_multiset

# Made-up payloads: text, whether it is an event object, its user_id, why it is rejected.
PAYLOADS = [
    ('{"user_id":"1"}', True, "1", None),
    ('{"user_id":"1"} trailing', False, None, "not_json"),
    ('{"user_id":"1"} {"user_id":"2"}', False, None, "not_json"),
    ('{"user_id":"1"},{"user_id":"2"}', False, None, "not_json"),
    ('{"user_id":"1"}] {"user_id":"2"}', False, None, "not_json"),
    ("{'user_id':'1'}", False, None, "not_json"),
    ('{"user_id":1.50}', True, "1.50", None),
    ('{"user_id":1e5}', True, "1e5", None),
    ('{"user_id":"1.50"}', True, "1.50", None),
    ('{"user_id":17}', True, "17", None),
    ('{"user_id":NaN,"device":"a]b"}', True, None, None),
    ("{}", True, None, None),
    ("[1]", False, None, "not_object"),
    ("null", False, None, "not_object"),
    (" ", False, None, "not_json"),
    ("", False, None, "empty"),
    (None, False, None, "null"),
]


def test_payload_rules(spark):
    rows = [(k, None if text is None else bytearray(text, "utf-8")) for k, (text, *_) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "k int, value binary")
    got = df.select("k", decode_event_payload("value").alias("p"), payload_reason("value").alias("reason")).orderBy("k").collect()
    assert [(r.p.is_event, r.p.user_id, r.reason) for r in got] == [(e, u, reason) for _, e, u, reason in PAYLOADS]


def test_event_time_text_ends_with_z(spark):
    df = spark.createDataFrame([("2024-05-01T00:00:00Z\n",), (" 2024-05-01T00:00:00Z ",), ("9999-12-31T23:59:59.999999Z",)], "t string")
    got = df.select(utc_date(parse_event_time("t")).cast("string").alias("d")).collect()
    assert [r.d for r in got] == [None, "2024-05-01", "9999-12-31"]


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 2.0)], "src int, dst int, weight double")
    with pytest.raises(NotConverged):
        pagerank(edges, max_rounds=2)


def test_backfill_replaces_all_hours_of_the_day(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    lake, day = fresh_path(spark, "tests"), "2024-05-10"
    write_lake_partitions(lake_rows(records), lake)
    of_day = F.to_date("timestamp") == F.lit(day)
    fewer = records.where(~of_day | (F.hour("timestamp") == 13))
    backfill_lake_day(fewer, lake, day)
    want = lake_rows(fewer).select(*LAKE_COLUMNS)
    assert as_multiset(map(tuple, read_lake(spark, lake).select(*LAKE_COLUMNS).collect())) == as_multiset(map(tuple, want.collect()))
    empty = fresh_path(spark, "tests")
    backfill_lake_day(records.where("false"), empty, day)
    assert read_lake(spark, empty).count() == 0


def test_deduplication_accepts_any_bytes_and_stays_in_the_jvm(spark, sf0001, sf001):
    # Two sets of tables in one session: the second run must not see the first one's rows.
    large = runs.stream_dedupe_messages_job(spark, sf001).count()
    small = runs.stream_dedupe_messages_job(spark, sf0001).count()
    assert small < large / 5
    assert small <= spark.read.parquet(f"{sf0001}/topic_messages.parquet").count()
