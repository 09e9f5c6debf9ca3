"""Reading the document table and the small rules that all text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of the space and the control characters 0x09 to 0x0D separate words.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(text: str = "text") -> Column:
    """The text column as a string that is never null."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def row_key(*columns: str) -> Column:
    """128 bits that stand for the values of a row, so that rows with null or repeated ids can be told apart."""
    parts = [F.coalesce(F.md5(F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws(" ", *parts)))


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's vocabulary file (a few megabytes at most).

    ``folder`` defaults to the environment variable TOKENIZER_DIR. Jobs read
    the file where they are started and send its bytes to the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that long texts don't pile up in memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
