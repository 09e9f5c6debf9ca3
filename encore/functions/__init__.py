"""Column expressions shared by every job."""
from encore.functions.payloads import (
    EVENT_FIELDS,
    decode_event_payload,
    encode_event_json,
    payload_reason,
)
from encore.functions.times import (
    ISO_UTC_PATTERN,
    cast_event_time,
    duration_seconds,
    gap_minutes,
    parse_event_time,
    utc_date,
    utc_hour,
    utc_instant,
    utc_week_start,
)

__all__ = [
    "EVENT_FIELDS",
    "ISO_UTC_PATTERN",
    "cast_event_time",
    "decode_event_payload",
    "duration_seconds",
    "gap_minutes",
    "parse_event_time",
    "payload_reason",
    "utc_date",
    "utc_hour",
    "utc_instant",
    "utc_week_start",
]
