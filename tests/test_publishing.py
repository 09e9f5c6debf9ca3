"""Tables that are published or restated, over small made-up events with odd rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import duckdb
import pytest

from encore.config import fresh_path
from encore.functions.payloads import EVENT_FIELDS
from encore.plans import clean_events, daily_figures, session_reports
from encore.plans.staging import stage_events
from tests.conftest import check_against_sql

SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS) + ", ingest_time timestamp"


def event(user, kind, at, song="s1", artist="A", device="web", location="Oslo", load="2024-05-03"):
    fields = dict(user_id=user, event_type=kind, timestamp=at, song_id=song, song_title="t", artist_name=artist, device=device, location=location)
    return (*(fields[name] for name in EVENT_FIELDS), datetime.fromisoformat(load).replace(tzinfo=timezone.utc))


ROWS = [
    event("u1", "play", "2024-05-01T10:00:00Z", load="2024-05-01"),
    event("u1", "play", "2024-05-01T10:00:00Z", load="2024-05-02"),
    event(" u1 ", "PLAY", " 2024-05-01T10:00:00Z", device="Web ", location="OSLO"),
    event("u2", "play", "2024-05-01T11:00:00Z", artist=None, load="2024-05-03"),
    event("u2", "play", "2024-05-02T11:00:00Z", song=None),
    event("u2", "skip", "2024-05-02T11:00:00Z"),
    event("u2", "pause", "2024-05-02T11:03:00.5Z", song=None),
    event("u2", "play", "2024-05-02T11:04:00Z", song="s2", artist="B"),
    event("u2", "play", "2024-05-02T11:04:00Z", song="s1", artist="B"),
    event("u2", "like", "2024-05-02T11:09:00Z"),
    event("u1", "play", "2024-05-02T23:59:00Z", artist="B", load="2024-05-04"),
    event("u3", "play", "2023-12-31T23:59:59Z", location="oslo", load="2024-05-04"),
    event("NaN", "play", "2024-05-02T11:00:00Z"), event("u1", "  ", "2024-05-02T11:00:00Z"), event("u1", "play", "yesterday"),
    event(None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def own_duck(raw):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("listen_events", raw.toArrow())
    yield con
    con.close()


def timed(events):
    return stage_events(events, keep=("ingest_time",)).where("event_timestamp IS NOT NULL")


def test_listening_ends_with_the_next_stop_or_the_session(raw):
    got = {r["song_id"]: (r["listens"], r["listened_seconds"]) for r in session_reports.song_listening_time(timed(raw)).collect()}
    # The play at 11:04 is heard until the session's last event; s2 of the same instant doesn't count.
    # The other five are alone in their sessions, that of the user named "NaN" among them.
    assert got == {"s1": (6, 300)}


def test_rejected_rows_stay_as_they_were(spark, raw):
    clean_path, rejected_path = fresh_path(spark, "clean"), fresh_path(spark, "rejected")
    clean = clean_events.publish_clean_events(raw, clean_path, rejected_path)
    rejected = spark.read.parquet(rejected_path)
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_timestamp", "no_event_type", "no_user_id", "no_user_id"]
    assert rejected.drop("reason").exceptAll(raw).count() == 0
    first = clean.where("user_id = 'u1' AND event_time = '2024-05-01 10:00:00'").collect()
    assert [(r["deliveries"], r["location"], r["device"]) for r in first] == [(3, "Oslo", "web")]


def test_late_plays_add_versions(spark, raw, own_duck):
    store = fresh_path(spark, "figures")
    assert daily_figures.daily_figures(spark, store).count() == 0
    check_against_sql(daily_figures.restate_daily_figures(timed(raw), store), own_duck, daily_figures.RESTATE_DAILY_FIGURES_SQL)
    before = sorted(map(tuple, daily_figures.daily_figures(spark, store).collect()))
    plays = timed(raw).where("event_type = 'play' AND date(ingest_time) = '2024-05-03'")
    daily_figures.restate_for_load(plays, store, date(2024, 5, 3))
    assert sorted(map(tuple, daily_figures.daily_figures(spark, store).collect())) == before


def test_events_are_read_once_for_all_loads(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("a", "play", datetime(2024, 5, day, 9), datetime(2024, 5, day, 10)) for day in range(1, 6)]
    events = spark.createDataFrame(rows, "user_id string, event_type string, event_timestamp timestamp, ingest_time timestamp")
    figures = daily_figures.restate_daily_figures(events.mapInArrow(count, events.schema), fresh_path(spark, "figures"))
    assert figures.count() == 5
    assert read.value == len(rows)
