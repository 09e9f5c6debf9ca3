"""Event-time stream jobs, closed at the end, equal their batch statements."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.plans.staging import stage_events
from encore.sources.topic import decode_records, file_topic_stream
from encore.streaming import jobs, runs
from tests.conftest import check_against_sql

CASES = {
    "stream_user_sessions": (runs.stream_user_sessions_job, runs.STREAM_USER_SESSIONS_SQL),
    "stream_daily_active_users": (runs.stream_daily_active_users_job, runs.STREAM_DAILY_ACTIVE_USERS_SQL),
    "stream_weekly_active_users": (runs.stream_weekly_active_users_job, runs.STREAM_WEEKLY_ACTIVE_USERS_SQL),
    "stream_hourly_event_counts": (runs.stream_hourly_event_counts_job, runs.STREAM_HOURLY_EVENT_COUNTS_SQL),
    "stream_top_songs_hourly": (runs.stream_top_songs_hourly_job, runs.STREAM_TOP_SONGS_HOURLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch(name, spark, sf001, duck):
    job, sql = CASES[name]
    check_against_sql(job(spark, sf001), duck, sql)


def test_complete_result_with_one_file_per_batch(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Files arrive in the order of their records.
    low, high = records.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    part = F.floor((F.unix_micros("timestamp") - low) * 4 / (high - low + 1))
    for k in range(4):
        records.where(part == k).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    got = runs.run_and_close(
        lambda: file_topic_stream(spark, f"{folder}/topic", files_per_batch=1), jobs.daily_active_users, f"{folder}/run"
    )
    plays = decode_records(records).where("is_event and event_type = 'play'")
    staged = stage_events(plays).where("event_timestamp is not null")
    assert got.agg({"plays": "sum"}).first()[0] == staged.count()
