"""Jobs without a SQL statement, checked by brute force, round trips or bounds."""

from __future__ import annotations

import collections
import csv
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq

from encore.functions.payloads import EVENT_FIELDS
from encore.plans import (
    marts,
    warehouse,
)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def csv_cells(line):
    cells = next(csv.reader([line], quotechar='"', doublequote=True))
    return [None if c == "" else c for c in cells]


def parsed_lines(folder):
    rows = table(folder, "dataset_lines")
    headers = {r["file_name"]: csv_cells(r["line"]) for r in rows if r["line_no"] == 1}
    out = {}
    for r in rows:
        if r["line_no"] == 1:
            continue
        header = headers[r["file_name"]]
        cells = csv_cells(r["line"])
        out[(r["file_name"], r["line_no"])] = (header, cells)
    return out


def python_decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in EVENT_FIELDS:
        v = obj.get(f)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out[f] = None
        elif isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v)
    return out


def test_merge_song_count_adds_new_plays(spark, sf001):
    want = collections.Counter()
    for r in table(sf001, "song_count"):
        if r["song_id"] is not None:
            want[r["song_id"]] += r["play_count"] or 0
    for r in table(sf001, "topic_messages"):
        event = python_decode(r["value"])
        if event and event["event_type"] == "play" and event["song_id"] is not None:
            want[event["song_id"]] += 1
    got = {r.song_id: r.play_count for r in warehouse.merge_song_count_job(spark, sf001).collect()}
    assert got == dict(want)


def exact_listeners(folder):
    per_song = collections.defaultdict(set)
    for r in table(folder, "listen_events"):
        if r["event_type"] == "play" and r["song_id"] is not None and r["user_id"] is not None and r["timestamp"] is not None:
            per_song[r["song_id"]].add(r["user_id"])
    return {k: len(v) for k, v in per_song.items()}


def test_core_marts_and_end_to_end_sizes(spark, sf0001):
    sizes = {r.table_name: r.rows for r in warehouse.build_core_marts_job(spark, sf0001).collect()}
    assert sizes[marts.TOP_SONGS_TABLE] == marts.top_songs_job(spark, sf0001).count()
    assert sizes[marts.ACTIVE_USERS_TABLE] == marts.active_users_job(spark, sf0001).count()
    assert sizes[marts.USER_SESSIONS_TABLE] == marts.user_sessions_job(spark, sf0001).count()
    run = {r.table_name: r.rows for r in warehouse.end_to_end_run_job(spark, sf0001).collect()}
    lines = parsed_lines(sf0001)
    assert run[warehouse.RUN_LAKE] == len(lines)
    assert run[warehouse.RUN_WAREHOUSE] == len(lines)
