"""Session-level settings and the shared storage root of a run.

Jobs store tables, stream checkpoints and lineage cuts under the directory
the cluster names in ``spark.checkpoint.dir``. Spark appends a unique folder
per application to it, so two runs never share state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class StorageNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint directory."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder of this application (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session with no setting: a private folder of this run.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir to a folder shared by the whole cluster"
        )
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a stored warehouse table of this application."""
    return f"{storage_root(spark)}/tables/{name}"


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused location for a stream checkpoint or a scratch table."""
    return f"{storage_root(spark)}/{kind}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; date and hour logic is UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
