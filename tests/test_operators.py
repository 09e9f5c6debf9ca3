"""Distributed operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from encore.operators.asof import latest_value
from encore.operators.graphs import connected_components, pagerank, spanning_edges
from encore.operators.sessionize import SLICE, number_sessions, session_numbers, sessions, summarize_sessions
from encore.operators.sketches import frequent_items
from tests.conftest import as_multiset

BASE = dt.datetime(2024, 5, 1)


def random_events(seed: int, users: int = 6, per_user: int = 60):
    """Made-up events whose gaps sit on and around the 30/31-minute boundary."""
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        t = BASE + dt.timedelta(minutes=rng.randint(0, 300))
        for _ in range(rng.randint(1, per_user)):
            step = rng.choice([0, 0, 1, 29, 30, 31, 32, 90, 600, 1859.999999 / 60, 31, 30.999999])
            t = t + dt.timedelta(minutes=step)
            song = rng.choice([None, "s1", "s2", "s3", "s4", "s5"])
            etype = rng.choice(["play", "play", "skip", "login"])
            rows.append((f"u{u}", t, etype, song))
            if rng.random() < 0.1:
                rows.append((f"u{u}", t, etype, song))
    rng.shuffle(rows)
    return rows


def brute_sessions(rows, gap=30):
    by_user = collections.defaultdict(list)
    for u, t, e, s in rows:
        by_user[u].append((t, e, s))
    numbered = []
    for u, events in by_user.items():
        events.sort(key=lambda x: x[0])
        n, prev = 0, None
        for t, e, s in events:
            if prev is None or (t - prev) // dt.timedelta(minutes=1) > gap:
                n += 1
            prev = t
            numbered.append((u, t, e, s, n))
    return numbered


@pytest.mark.parametrize("seed,slice_minutes", [(1, 1), (2, 5), (3, 60), (4, 24 * 60)])
def test_session_numbers_match_per_user_scan(spark, seed, slice_minutes):
    rows = random_events(seed)
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, event_type string, song_id string")
    got = number_sessions(df, slice_minutes=slice_minutes).select(
        "user_id", "event_timestamp", "event_type", "song_id", "session_number", "event_number", "previous_event_timestamp"
    ).collect()
    want = brute_sessions(rows)
    assert sorted((r[0], r[1], r[2] or "", r[3] or "", r[4]) for r in got) == sorted(
        (u, t, e or "", s or "", n) for u, t, e, s, n in want
    )
    per_user = collections.defaultdict(list)
    for r in got:
        per_user[r.user_id].append(r)
    for events in per_user.values():
        assert sorted(r.event_number for r in events) == list(range(1, len(events) + 1))
        ordered = sorted(events, key=lambda r: r.event_number)
        assert [r.event_timestamp for r in ordered] == sorted(r.event_timestamp for r in events)
        assert ordered[0].previous_event_timestamp is None
        assert all(b.previous_event_timestamp == a.event_timestamp for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("seed,slice_minutes", [(5, 1), (6, 13), (8, 30)])
def test_session_summaries_match_per_user_scan(spark, seed, slice_minutes):
    rows = random_events(seed)
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, event_type string, song_id string")
    got = sorted(
        (r.user_id, r.session_number, r.session_start_time, r.session_end_time,
         r.total_events_in_session, r.distinct_songs_in_session)
        for r in sessions(df, slice_minutes=slice_minutes).collect()
    )
    per_session = collections.defaultdict(list)
    for u, t, e, s, n in brute_sessions(rows):
        per_session[(u, n)].append((t, s))
    want = sorted(
        (u, n, min(t for t, _ in ev), max(t for t, _ in ev), len(ev), len({s for _, s in ev if s is not None}))
        for (u, n), ev in per_session.items()
    )
    assert got == want


@pytest.mark.parametrize("seed,slice_minutes", [(10, 1), (11, 17), (12, 30)])
def test_sort_free_session_numbers_match_per_user_scan(spark, seed, slice_minutes):
    rows = random_events(seed)
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, event_type string, song_id string")
    got = session_numbers(df, slice_minutes=slice_minutes).select(
        "user_id", "event_timestamp", "event_type", "song_id", "session_number"
    ).collect()
    want = brute_sessions(rows)
    assert sorted((r[0], r[1], r[2] or "", r[3] or "", r[4]) for r in got) == sorted(
        (u, t, e or "", s or "", n) for u, t, e, s, n in want
    )


def test_session_ends_and_next_events_by_slice(spark):
    """The end of each event's session; the next event of a user, found by slices of either kind."""
    df = spark.createDataFrame(random_events(13), "user_id string, event_timestamp timestamp, event_type string, song_id string")
    numbered = session_numbers(df, keep_slice=True, keep_end=True)
    ends = summarize_sessions(number_sessions(df)).select("user_id", "session_number", F.col("session_end_time").alias("end"))
    assert numbered.join(ends, ["user_id", "session_number"]).where("session_end_time = end").count() == numbered.count() > 0
    rows = numbered.select("user_id", SLICE, F.unix_micros("event_timestamp").alias("at")).distinct()
    found = [latest_value(rows, "user_id", -F.col("at"), "at", "next", including=False, slices=s).select("user_id", "at", "next") for s in (SLICE, None)]
    following = rows.select("user_id", "at", F.lead("at").over(Window.partitionBy("user_id").orderBy("at")).alias("next"))
    want = as_multiset(tuple(r) for r in following.collect())
    assert [as_multiset(tuple(r) for r in f.collect()) for f in found] == [want, want]


def test_both_session_paths_agree(spark):
    rows = random_events(9)
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, event_type string, song_id string")
    by_events = summarize_sessions(number_sessions(df, slice_minutes=45)).collect()
    by_cells = sessions(df).collect()
    assert sorted(tuple(r) for r in by_events) == sorted(tuple(r) for r in by_cells)


def test_session_slices_wider_than_the_gap_are_refused(spark):
    df = spark.createDataFrame([("u", BASE, "play", "s")], "user_id string, event_timestamp timestamp, event_type string, song_id string")
    with pytest.raises(ValueError):
        sessions(df, slice_minutes=31)


def test_pagerank_matches_dense_power_iteration(spark):
    # A made-up weighted graph with a vertex that has no outgoing edge.
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0)]
    got = {r.vertex: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
    for name in names:
        assert got[name] == pytest.approx(r[idx[name]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_dense_graph_keeps_few_edges_and_its_components(spark):
    edges = [(f"{side}{a}", f"{side}{b}") for side in "xy" for a, b in itertools.combinations(range(40), 2)]
    fewer = spanning_edges(spark.createDataFrame(edges, "a string, b string").repartition(3))
    assert fewer.count() <= 3 * 78
    got = {(r.vertex, r.component) for r in connected_components(fewer).collect()}
    assert got == {(f"{side}{k}", f"{side}0") for side in "xy" for k in range(40)}


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "f"), ("c", "z"), ("y", "e")]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(set)
    for v in {x for e in edges for x in e}:
        groups[find(v)].add(v)
    want = {v: min(g) for g in groups.values() for v in g}
    assert got == want


def test_frequent_items_bounds(spark):
    # Made-up values: five heavy items over a long tail.
    rng = random.Random(11)
    values = [f"h{i}" for i in range(5) for _ in range(400)] + [f"t{rng.randint(0, 5000)}" for _ in range(20000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "song_id string").repartition(7)
    exact = collections.Counter(values)
    total = len(values)
    support = 0.01
    found = {r.item: r.estimate for r in frequent_items(df, "song_id", support, capacity=400).collect()}
    for item, count in exact.items():
        if count >= support * total:
            assert item in found
    for item, estimate in found.items():
        assert exact[item] >= support * total - total / 401
        assert 0 <= exact[item] - estimate <= total / 401
