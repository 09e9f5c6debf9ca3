"""Streams over a topic table that is stored as a folder of files."""

from __future__ import annotations

import pytest

from encore.streaming import runs
from tests.conftest import as_multiset

JOBS = {
    "stream_dedupe_messages": runs.stream_dedupe_messages_job,
    "stream_user_sessions": runs.stream_user_sessions_job,
    "stream_event_counts": runs.stream_event_counts_job,
    "stream_events_to_lake": runs.stream_events_to_lake_job,
    "stream_location_counts": runs.stream_location_counts_job,
    "stream_now_playing": runs.stream_now_playing_job,
    "stream_song_counts": runs.stream_song_counts_job,
}


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    tables = tmp_path_factory.mktemp("tables")
    spark.read.parquet(f"{sf0001}/topic_messages.parquet").repartition(3).write.parquet(f"{tables}/topic_messages.parquet")
    return str(tables)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_folder_gives_the_rows_of_one_file(name, spark, sf0001, folder_tables):
    got = as_multiset(tuple(row) for row in JOBS[name](spark, folder_tables).collect())
    assert got and got == as_multiset(tuple(row) for row in JOBS[name](spark, sf0001).collect())
