"""Readers and writers: warehouse tables, CSV files, the topic and the lake."""

from encore.sources.csv_files import EVENT_CSV_SCHEMA, parse_csv_lines, read_event_csv
from encore.sources.tables import (
    expose_view,
    source_table,
    store_table,
    table_location,
)
from encore.sources.topic import (
    TOPIC_RECORD_SCHEMA,
    decode_records,
    event_messages,
    file_topic_stream,
    kafka_stream,
    publish_to_files,
    publish_to_kafka,
)

__all__ = [
    "EVENT_CSV_SCHEMA",
    "TOPIC_RECORD_SCHEMA",
    "decode_records",
    "event_messages",
    "expose_view",
    "file_topic_stream",
    "kafka_stream",
    "parse_csv_lines",
    "publish_to_files",
    "publish_to_kafka",
    "read_event_csv",
    "source_table",
    "store_table",
    "table_location",
]
