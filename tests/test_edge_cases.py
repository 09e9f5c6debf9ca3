"""Hand-worked edge cases: time parsing, staging, sessions, active users, top songs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from encore.functions.times import parse_event_time
from encore.operators.aggregates import song_counts
from encore.plans.marts import active_users, top_songs, user_sessions
from encore.plans.staging import stage_events, stage_song_counts

RAW_SCHEMA = StructType(
    [StructField(n, StringType()) for n in
     ("user_id", "event_type", "timestamp", "song_id", "song_title", "artist_name", "device", "location")]
)

# Made-up events that sit on every boundary of the staging and session rules.
EDGE_ROWS = [
    ("u1", "play", "2024-05-01T00:00:00Z", "s1", "Paris"),
    ("u1", "play", "2024-05-01T00:30:00Z", "s1", "Paris"),
    ("u1", "skip", "2024-05-01T01:00:59.999999Z", "s2", "Paris"),
    ("u1", "play", "2024-05-01T01:31:59.999999Z", "s2", "Paris"),
    ("u1", "login", "2024-05-01T01:31:59.999999Z", None, "Paris"),
    ("u2", "play", "2024-05-20T23:59:59.5Z", "s1", "Lagos"),
    ("u2", "play", "2024-05-21T00:00:00Z", "s3", "Lagos"),
    ("u3", "play", "2024-05-10T12:00:00Z", "s2", None),
    ("u3", "play", "2024-05-10T12:00:00Z", "s2", None),
    ("u4", "play", "2024-05-10T13:00:00Z", None, "Lima"),
    ("u5", "play", "2024-05-10 12:00:00", "s1", "Lima"),
    (None, "play", "2024-05-10T12:00:00Z", "s1", "Lima"),
    ("u6", None, "2024-05-10T12:00:00Z", "s1", "Lima"),
    ("u6", "play", None, "s3", "Lima"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (u, e, t, s, None if s is None else f"title {s}", None if s is None else f"artist {s}", "web", loc)
        for u, e, t, s, loc in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_time_text_rules(spark):
    cases = {
        "2024-05-01T10:00:00.123456789Z": ts("2024-05-01 10:00:00.123456"),
        " 2024-05-01T10:00:00Z ": ts("2024-05-01 10:00:00"),
        "2024-05-01T10:00:00.5Z": ts("2024-05-01 10:00:00.500000"),
        "2024-05-01T10:00:00": None,
        "2024-05-01T10:00:00+02:00": None,
        "2024-05-01T10:00:00z": None,
        "2024-05-01 10:00:00Z": None,
        "2024-05-01": None,
        "2024-02-30T10:00:00Z": None,
        "1714557600": None,
        "junk": None,
        "NaN": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_event_time("t").alias("p")).collect()}
    assert got == cases


def test_staging_keeps_bad_times_and_drops_missing_fields(raw):
    staged = stage_events(raw)
    assert staged.columns == ["user_id", "event_type", "event_timestamp", "song_id", "song_title", "artist_name"]
    rows = staged.collect()
    assert len(rows) == 11
    u5 = [r for r in rows if r.user_id == "u5"]
    assert len(u5) == 1 and u5[0].event_timestamp is None


def test_song_counts_from_raw(raw):
    got = {r.song_id: r.play_count for r in song_counts(raw).collect()}
    assert got == {"s1": 5, "s2": 3, "s3": 2}


def test_sessions_on_boundaries(raw):
    staged = stage_events(raw).where(F.col("event_timestamp").isNotNull())
    for slice_minutes in (1, 7, 15, 30):
        rows = user_sessions(staged, slice_minutes=slice_minutes).collect()
        got = [
            (r.user_id, r.session_start_time, r.session_end_time, r.session_duration_seconds,
             r.total_events_in_session, r.distinct_songs_in_session)
            for r in rows
        ]
        assert got == [
            ("u1", ts("2024-05-01 00:00:00"), ts("2024-05-01 01:00:59.999999"), 3659, 3, 2),
            ("u1", ts("2024-05-01 01:31:59.999999"), ts("2024-05-01 01:31:59.999999"), 0, 2, 1),
            ("u2", ts("2024-05-20 23:59:59.500000"), ts("2024-05-21 00:00:00"), 0, 2, 2),
            ("u3", ts("2024-05-10 12:00:00"), ts("2024-05-10 12:00:00"), 0, 2, 1),
            ("u4", ts("2024-05-10 13:00:00"), ts("2024-05-10 13:00:00"), 0, 1, 0),
        ]
        assert len({r.session_id for r in rows}) == 5


def test_active_users_range_and_order(raw):
    rows = active_users(stage_events(raw)).collect()
    assert [tuple(r) for r in rows] == [
        ("u1", 3, 2, ts("2024-05-01 01:31:59.999999")),
        ("u3", 2, 1, ts("2024-05-10 12:00:00")),
        ("u2", 1, 1, ts("2024-05-20 23:59:59.500000")),
        ("u4", 1, 0, ts("2024-05-10 13:00:00")),
    ]
    assert [r.user_id for r in active_users(stage_events(raw), more_than=2).collect()] == ["u1"]


def test_top_songs_filter_and_order(spark):
    counts = spark.createDataFrame(
        [("a", 5), ("b", 9), ("c", 5), ("d", 0), ("e", -1), ("f", None)], "song_id string, play_count bigint"
    ).withColumn("song_title", F.lit("t")).withColumn("artist_name", F.lit("x"))
    staged = stage_song_counts(counts)
    assert [r.song_id for r in top_songs(staged).collect()] == ["b", "a", "c"]
    assert [r.song_id for r in top_songs(staged, limit=2).collect()] == ["b", "a"]


def test_event_time_from_timestamp_columns(spark):
    from pyspark.sql.types import TimestampNTZType, TimestampType

    from encore.functions.times import cast_event_time

    df = spark.createDataFrame([("2024-05-01 10:00:00.123456",)], "t string")
    ntz = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    ltz = df.select(F.to_utc_timestamp(F.col("t").cast("timestamp"), "UTC").alias("t"))
    want = ts("2024-05-01 10:00:00.123456")
    assert ntz.select(cast_event_time("t", TimestampNTZType()).alias("e")).first().e == want
    assert ltz.select(cast_event_time("t", TimestampType()).alias("e")).first().e == want
