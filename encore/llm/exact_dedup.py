"""Exact duplicates: 128-bit content hashes, confirmed by comparing the texts.

Texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) becomes one space. Documents are grouped by the MD5
of that form together with the form itself, so equality is decided on bytes
and two texts that merely share a hash stay apart. The grouping combines
copies inside each map task first: a group of copies that holds a third of
all rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.documents import SPACES, read_table, whole_text


def _plain(text: str) -> Column:
    return F.regexp_replace(whole_text(text), SPACES, " ")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` (of the
    normalised text in UTF-8).

    A null text counts as empty. Null ids come last: a group is represented by
    one only if it has no other id, and ``keep_id`` is then null. Rows that
    repeat an id and its text each give a row and count in ``group_size``.
    An empty table gives an empty result; other columns are ignored.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), _plain(text).alias("_text"))
    digest = F.unhex(F.md5("_text"))
    groups = (
        plain.groupBy(digest.alias("_md5"), "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("_md5", F.unhex(F.sha2("_text", 256)).alias("_sha"), "keep_id", "group_size")
    )
    rows = plain.select("doc_id", digest.alias("_md5"), F.unhex(F.sha2("_text", 256)).alias("_sha"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["_md5", "_sha"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that repeat an id together with its text are reduced to one of them.
    Rows are told apart by id and text, so ids may be null or repeated. An
    empty table stays empty.
    """
    found = exact_duplicates(docs, doc_id, text).where("group_size > 1")
    # One row per id and text in a group of copies: dropped, or kept although repeated.
    marks = found.groupBy(F.col("doc_id").alias("_mark_id"), F.unhex("text_sha256").alias("_mark_sha")).agg(
        F.first("kept").alias("_kept"), (F.count(F.lit(1)) > 1).alias("_repeated")
    )
    marks = marks.where("not _kept or _repeated").checkpoint()
    # The document travels as one value, so no column of it can clash with the marks.
    rows = docs.select(F.struct("*").alias("_document"), F.col(doc_id).alias("_id"), F.unhex(F.sha2(_plain(text), 256)).alias("_sha"))
    same = F.col("_id").eqNullSafe(F.col("_mark_id")) & (F.col("_sha") == F.col("_mark_sha"))
    marked = rows.join(marks, same, "left").where("coalesce(_kept, true)")
    single = marked.where("not coalesce(_repeated, false)").select("_document.*")
    if marks.where("_kept and _repeated").isEmpty():
        return single
    return single.unionByName(marked.where("_repeated").dropDuplicates(["_mark_id", "_mark_sha"]).select("_document.*"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_duplicates(read_table(spark, tables_dir))


EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain_text FROM documents
), groups AS (
    SELECT plain_text, min(doc_id) AS keep_id, count(*) AS group_size FROM plain GROUP BY plain_text
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(plain_text) AS text_sha256
FROM plain JOIN groups USING (plain_text)
"""
