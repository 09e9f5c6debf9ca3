"""Sources and sinks: CSV files, stored tables and views, the file-backed topic."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from encore.sources.tables import expose_view, store_table
from encore.sources.topic import  publish_options, subscribe_options


def test_store_and_view_round_trip(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, n bigint")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    store_table(df, path)
    stored = store_table(df.where("k = 'a'"), path)
    assert [tuple(r) for r in stored.collect()] == [("a", 1)]
    expose_view(df, "made_up_view")
    assert spark.sql("SELECT count(*) FROM made_up_view").first()[0] == 2


def test_kafka_settings():
    sent = publish_options("broker:9092", "listening-events")
    assert sent["topic"] == "listening-events" and sent["kafka.acks"] == "1" and sent["kafka.request.timeout.ms"] == "15000"
    read = subscribe_options("broker:9092", "listening-events", fail_on_data_loss=False)
    assert read["subscribe"] == "listening-events" and read["failOnDataLoss"] == "false" and read["startingOffsets"] == "latest"
    assert all(isinstance(value, str) for value in (sent | read).values())
