"""Physical plan checks: JVM-only marts, one scan of the events for sessions."""

from __future__ import annotations

import re

import pytest

from encore.plans import activity, marts, session_reports
from encore.plans.staging import staged_events, timed_events

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def executed_plan(df) -> str:
    """The plan Spark ran for ``df`` itself (adaptive plans are final after an action)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_part(plan: str) -> str:
    if "== Final Plan ==" in plan:
        return plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    return plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: marts.user_sessions(timed_events(s, d)),
        lambda s, d: marts.active_users(staged_events(s, d)),
        lambda s, d: activity.weekly_active_users_daily(timed_events(s, d)),
    ],
)
def test_marts_run_without_python(spark, sf0001, build):
    assert not PYTHON_NODES.search(executed_plan(build(spark, sf0001)))


def test_sessions_scan_the_events_once(spark, sf0001):
    plan = final_part(executed_plan(marts.user_sessions(timed_events(spark, sf0001))))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_listening_time_keeps_events_by_user_and_slice(spark, sf0001):
    """Only the scans deal out events; sessions are never brought together in one task."""
    # These tables are small enough to be sent to every task; large ones are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_part(executed_plan(session_reports.song_listening_time(timed_events(spark, sf0001))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any("session_number" in keys or "_groupingexpression" in keys for keys in dealt)
    assert plan.count("FileScan parquet") == 3


def test_payloads_are_parsed_once(spark, sf0001):
    """Filters and projections on decoded fields don't repeat the parse: one payload costs the same few calls."""
    from encore.plans.inputs import topic_records
    from encore.plans.staging import stage_events
    from encore.sources.topic import decode_records

    decoded = decode_records(topic_records(spark, sf0001))
    plays = stage_events(decoded.where("is_event")).where("event_type = 'play' and event_timestamp is not null")
    for rows in (decoded, plays):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 4
