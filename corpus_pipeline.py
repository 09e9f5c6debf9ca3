"""A training corpus from raw documents, in five stages.

Documents in an unrecognised language go, then exact copies, then near copies;
the sources of what is left are mixed to their target weights, and the result
is encoded to tokens. ``run`` stores each stage's result and reads it back, so
a lost executor costs at most the work of one stage.

All stages but the last return the columns of the documents, whatever their
names. Null texts count as empty; they have no language, so the first stage drops
them. Ids may be null or repeated. An empty table gives an empty result.

    from corpus_pipeline import run
    tokens = run(spark, "s3://corpus/tables")   # reads <folder>/documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import fresh_path
from encore.llm import exact_dedup, language_id, mixing, near_duplicates, piece_encoding
from encore.llm.documents import read_table, tokenizer_file


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text, the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share, repeating small sources for up to three epochs."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    pieces = piece_encoding.read_pieces(tokenizer_file(piece_encoding.MODEL_FILE))
    return piece_encoding.encode_pieces(docs, piece_encoding.PieceEncoder(pieces), keep_ids=True)


STAGES = [
    ("identify languages", identify),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
