"""Incremental session upserts equal a full rebuild, and repeat without change."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from encore.operators.sessionize import SESSION_COLUMNS, sessions
from encore.plans.staging import stage_events
from encore.plans.warehouse import build_sessions_store, upsert_sessions
from encore.sources.topic import TOPIC_RECORD_SCHEMA
from tests.conftest import as_multiset

FIELDS = "user_id string, event_type string, timestamp string, song_id string, song_title string, artist_name string"


def iso(minutes: float) -> str:
    t = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minutes)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


# Made-up history: user a has sessions at minutes 0-10, 100-105 and 1000;
# user b one session at 50.
BASE = [("a", 0, "s1"), ("a", 10, "s2"), ("a", 100, "s1"), ("a", 105, "s3"), ("a", 1000, "s2"), ("b", 50, "s1")]
# Made-up new records: one late event of a at 60 that bridges nothing, one
# at 70 that joins 60 and 100, one long after (2000), a new user c, a retry
# of the same payload and a payload that is not an event.
NEW = [("a", 60, "s4"), ("a", 70, "s4"), ("a", 2000, "s1"), ("c", 5, "s9"), ("c", 5, "s9")]


def records(spark):
    rows = []
    for offset, (user, minute, song) in enumerate(NEW):
        payload = {"user_id": user, "event_type": "play", "timestamp": iso(minute), "song_id": song,
                   "song_title": None, "artist_name": None, "device": None, "location": None}
        rows.append((None, bytearray(json.dumps(payload), "utf-8"), "t", 0, offset, dt.datetime(2024, 6, 1), 0))
    rows.append((None, bytearray(b"{bad"), "t", 0, 99, dt.datetime(2024, 6, 1), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def base_events(spark):
    rows = [(u, "play", iso(m), s, None, None) for u, m, s in BASE]
    return spark.createDataFrame(rows, FIELDS)


def test_upsert_equals_full_rebuild_and_repeats_cleanly(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events_path, sessions_path = f"{folder}/events", f"{folder}/sessions"
    build_sessions_store(stage_events(base_events(spark)), events_path, sessions_path, buckets=3)
    upsert_sessions(spark, records(spark), events_path, sessions_path)
    first = as_multiset(tuple(r) for r in spark.read.parquet(sessions_path).select(*SESSION_COLUMNS).collect())

    everything = base_events(spark).unionByName(
        spark.createDataFrame([(u, "play", iso(m), s, None, None) for u, m, s in NEW], FIELDS)
    )
    staged = stage_events(everything).where(F.col("event_timestamp").isNotNull())
    rebuilt = as_multiset(tuple(r) for r in sessions(staged).select(*SESSION_COLUMNS).collect())
    assert first == rebuilt
    assert len(first) == 6

    upsert_sessions(spark, records(spark), events_path, sessions_path)
    again = as_multiset(tuple(r) for r in spark.read.parquet(sessions_path).select(*SESSION_COLUMNS).collect())
    assert again == first
    stored = spark.read.parquet(events_path)
    assert stored.count() == len(BASE) + len(NEW)
    # The number of buckets is kept with the table, so later batches go on with it.
    assert {r.user_bucket for r in stored.select("user_bucket").distinct().collect()} <= {0, 1, 2}
