"""Properties of sessions on generated (made-up) events."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.operators.sessionize import sessions

BASE = dt.datetime(2024, 5, 1)

# Made-up events: (user, seconds after a base instant, song or None).
EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3"]),
        st.integers(min_value=0, max_value=6 * 3600),
        st.sampled_from([None, "s1", "s2", "s3"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS, parts=st.integers(min_value=1, max_value=4))
def test_session_invariants(spark, rows, parts):
    data = [(u, BASE + dt.timedelta(seconds=s), s2) for u, s, s2 in rows]
    df = spark.createDataFrame(data, "user_id string, event_timestamp timestamp, song_id string")
    got = sessions(df.repartition(parts)).collect()
    assert sum(r.total_events_in_session for r in got) == len(data)
    assert len({r.session_id for r in got}) == len(got)
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    for user_sessions in by_user.values():
        ordered = sorted(user_sessions, key=lambda r: r.session_start_time)
        assert [r.session_number for r in ordered] == list(range(1, len(ordered) + 1))
        for a, b in zip(ordered, ordered[1:]):
            assert b.session_start_time - a.session_end_time >= dt.timedelta(minutes=31)
    reversed_input = spark.createDataFrame(list(reversed(data)), df.schema).repartition(parts + 1)
    again = sessions(reversed_input).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in got)
