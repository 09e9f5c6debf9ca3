"""Event-time stream jobs resumed from their checkpoint equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.operators.sessionize import sessions
from encore.plans.activity import daily_active_users
from encore.plans.staging import stage_events
from encore.sources.topic import TOPIC_RECORD_SCHEMA, decode_records, file_topic_stream
from encore.streaming import jobs
from encore.streaming.runs import STREAM_PLAY_REACTIONS_SQL, run_to_end
from tests.conftest import as_multiset, check_against_sql


def end_records(spark):
    # Made-up far-future events: they move the watermark past every real window
    # so the append-mode jobs emit them; their own windows never close.
    rows = []
    for offset, kind in enumerate(("play", "like")):
        payload = {"user_id": "end", "event_type": kind, "timestamp": "2999-01-01T00:00:00Z", "song_id": "end",
                   "song_title": None, "artist_name": None, "device": None, "location": None}
        rows.append((None, bytearray(json.dumps(payload), "utf-8"), "end", 0, offset, dt.datetime(2999, 1, 1), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


@pytest.fixture()
def split_topic(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    middle = records.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    first = records.where(F.unix_micros("timestamp") <= middle)
    second = records.where(F.unix_micros("timestamp") > middle)
    return records, first, second


def resume(spark, first, second, start_job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first.write.parquet(f"{folder}/part-1")
    run_to_end(start_job(file_topic_stream(spark, f"{folder}/*"), f"{out}/table", f"{out}/checkpoint"))
    second.write.parquet(f"{folder}/part-2")
    end_records(spark).write.parquet(f"{folder}/part-3")
    run_to_end(start_job(file_topic_stream(spark, f"{folder}/*"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def staged_topic(records):
    return stage_events(decode_records(records).where("is_event")).where(F.col("event_timestamp").isNotNull())


def test_daily_active_users_resumed(spark, split_topic):
    records, first, second = split_topic
    got = resume(spark, first, second, lambda s, p, c: jobs.daily_active_users(s, p, c, once=True))
    want = daily_active_users(staged_topic(records))
    assert as_multiset(tuple(r) for r in got.collect()) == as_multiset(
        tuple(r) for r in want.select("activity_date", "active_users", "plays").collect()
    )


def test_sessions_resumed(spark, split_topic):
    records, first, second = split_topic
    got = resume(spark, first, second, lambda s, p, c: jobs.user_sessions(s, p, c, once=True))
    columns = ["user_id", "session_start_time", "session_end_time", "session_duration_seconds",
               "total_events_in_session", "distinct_songs_in_session"]
    want = sessions(staged_topic(records)).select(*columns)
    assert as_multiset(tuple(r) for r in got.select(*columns).collect()) == as_multiset(
        tuple(r) for r in want.collect()
    )


def test_play_reactions_resumed(spark, split_topic, duck):
    _, first, second = split_topic
    got = resume(spark, first, second, lambda s, p, c: jobs.play_reactions(s, p, c, once=True))
    check_against_sql(got, duck, STREAM_PLAY_REACTIONS_SQL)
