"""Churn scores and automated accounts, on the tables and on made-up listeners."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from encore.plans import accounts
from encore.plans.staging import timed_events

SCHEMA = "user_id string, event_type string, event_timestamp timestamp, song_id string"


def test_later_events_never_change_a_score(spark, sf001):
    timed = timed_events(spark, sf001)
    got = {r["user_id"]: r for r in accounts.listener_churn_scores(timed).collect()}
    cutoff = F.lit("2024-06-17").cast("timestamp")
    # The same events with everyone silent after the cutoff.
    silent = {r["user_id"]: r for r in accounts.listener_churn_scores(timed.where(F.col("event_timestamp") < cutoff)).collect()}
    assert got.keys() == silent.keys() and len(got) > 20
    assert all(abs(r["churn_score"] - silent[u]["churn_score"]) < 1e-9 and silent[u]["churned"] for u, r in got.items())
    plays = timed.where("event_type = 'play'")
    active = plays.where((F.col("event_timestamp") < cutoff) & (F.col("event_timestamp") >= cutoff - F.expr("INTERVAL 28 DAYS")))
    after = plays.where((F.col("event_timestamp") >= cutoff) & (F.col("event_timestamp") < cutoff + F.expr("INTERVAL 14 DAYS")))
    stayed = {r[0] for r in after.select("user_id").distinct().collect()}
    assert {u: r["churned"] for u, r in got.items()} == {r[0]: r[0] not in stayed for r in active.select("user_id").distinct().collect()}


def test_scores_order_made_up_listeners(spark):
    """Made-up listeners: half play on and on, half fade out at a random time."""
    chance, rows = random.Random(4), []
    start = dt.datetime(2024, 4, 15)
    for user in range(400):
        end = chance.uniform(20, 90) if user % 2 else 90
        day = chance.uniform(0, 5)
        while day < end:
            rows.append((str(user), "play", start + dt.timedelta(days=day), "s"))
            day += chance.expovariate(1 / 3) * (1 + 3 * (end < 90) * day / end)
    scores = accounts.listener_churn_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    gone, here = ([r["churn_score"] for r in scores if r["churned"] == c] for c in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in gone for b in here)
    assert wins > 0.7 * len(gone) * len(here) and all(0 <= r["churn_score"] <= 1 for r in scores)


def test_planted_machines_are_found(spark):
    """Made-up accounts: people with uneven pauses and nights, a player with a timer, and one that never sleeps."""
    chance, rows = random.Random(6), []
    start = dt.datetime(2024, 5, 1)
    for user in range(150):
        for day in range(10):
            at = start + dt.timedelta(days=day, hours=chance.uniform(7, 20))
            for _ in range(chance.randint(3, 25)):
                rows.append((f"person {user}", "play", at, "s"))
                at += dt.timedelta(seconds=chance.randint(40, 400))
    rows += [("timer", "play", start + dt.timedelta(seconds=181 * k), "s") for k in range(60)]
    rows += [("sleepless", "play", start + dt.timedelta(seconds=100 * k + chance.randint(0, 60)), "s") for k in range(4000)]
    found = {r["user_id"]: r for r in accounts.automated_listeners(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {"timer", "sleepless"} and all(r["automated"] for r in found.values())
    assert found["timer"]["signs"] == ["regular"] and found["sleepless"]["signs"] == ["sleepless", "busy"]
