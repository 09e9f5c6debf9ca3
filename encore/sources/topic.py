"""The event topic: publish messages, subscribe to them, decode them.

Records carry the envelope of Spark's Kafka source: ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Without a broker the same envelope can live in Parquet files, which the
batch and streaming readers here accept alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from encore.functions.payloads import EVENT_FIELDS, encode_event_json, parse_once, payload_fields

TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Client settings of the publisher: leader-only acknowledgement, a 15 s
# request timeout and a 90 s metadata age.
PUBLISH_ACKS = "1"
PUBLISH_REQUEST_TIMEOUT_MS = "15000"
PUBLISH_METADATA_MAX_AGE_MS = "90000"

# Consumer settings: a 60 s session and a 75 s request timeout.
CONSUMER_SESSION_TIMEOUT_MS = "60000"
CONSUMER_REQUEST_TIMEOUT_MS = "75000"


def event_messages(events: DataFrame, *keep: str) -> DataFrame:
    """One keyless JSON message per event row (``value`` as text)."""
    return events.select(*keep, encode_event_json().alias("value"))


def publish_options(servers: str, topic: str, acks: str = PUBLISH_ACKS) -> dict[str, str]:
    """Settings of Spark's Kafka sink for the event publisher."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.request.timeout.ms": PUBLISH_REQUEST_TIMEOUT_MS,
        "kafka.metadata.max.age.ms": PUBLISH_METADATA_MAX_AGE_MS,
    }


def subscribe_options(
    servers: str, topic: str, starting_offsets: str = "latest", fail_on_data_loss: bool = True
) -> dict[str, str]:
    """Settings of Spark's Kafka source for a subscriber of one topic."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "kafka.session.timeout.ms": CONSUMER_SESSION_TIMEOUT_MS,
        "kafka.request.timeout.ms": CONSUMER_REQUEST_TIMEOUT_MS,
    }


def publish_to_kafka(
    messages: DataFrame, servers: str, topic: str, acks: str = PUBLISH_ACKS
) -> int:
    """Send every message to a Kafka topic and return the number sent.

    A failed send fails its task and so the job; the count is gathered while
    the rows are written, without a second pass.
    """
    sent = Observation("published")
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .observe(sent, F.count(F.lit(1)).alias("rows"))
        .write.format("kafka")
        .options(**publish_options(servers, topic, acks))
        .save()
    )
    return int(sent.get["rows"])


def publish_to_files(messages: DataFrame, path: str, topic: str) -> int:
    """Append messages to a file-backed topic with Kafka's envelope.

    Offsets are not assigned by a broker here; each record gets the
    partition of the task that wrote it and an offset unique within it.
    """
    sent = Observation("published")
    (
        messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .observe(sent, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .parquet(path)
    )
    return int(sent.get["rows"])


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of records."""
    options = subscribe_options(servers, topic, starting_offsets, fail_on_data_loss)
    return spark.readStream.format("kafka").options(**options).load()


def file_topic_stream(
    spark: SparkSession, directory: str, glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Read a file-backed topic (Parquet with Kafka's envelope) as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


def decode_records(records: DataFrame, time_name: str = "record_time") -> DataFrame:
    """Decode topic records into typed event columns.

    Keeps the envelope position, the record time (renamed, since payloads
    have a ``timestamp`` field of their own), the eight fields as text and
    ``bad_payload``; ``is_event`` marks payloads that are JSON objects.
    """
    envelope = ("topic", "partition", "offset", time_name)
    parsed = records.withColumnRenamed("timestamp", time_name).select(*envelope, parse_once("value"))
    decoded = parsed.select(*envelope, *payload_fields(F.col("text"), F.col("event")))
    return decoded.select(*envelope, *EVENT_FIELDS, "bad_payload", "is_event")
