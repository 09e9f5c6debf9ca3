"""Stages that return documents keep every column, also those named like their own."""

from __future__ import annotations

import pytest

from encore.llm import exact_dedup, mixing, near_duplicates

NAMES = ("_row", "_sha", "_size", "_copy", "_kept", "_document", "_id", "_taken", "_mark_id", "first")


@pytest.mark.parametrize("stage", [exact_dedup.drop_exact_duplicates, near_duplicates.drop_near_duplicates, mixing.mixed_documents])
def test_clashing_columns_are_kept(spark, stage):
    texts = ["one two three four five six", "one two  three four five six", "other words stand here alone", "some more of them", None]
    rows = [(k, text, "s", "en", *[f"{name} {k}" for name in NAMES]) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{name}` string" for name in NAMES)
    docs = spark.createDataFrame([*rows, (None, "without an id", *rows[0][2:])], schema)
    got = stage(docs)
    assert got.columns == docs.columns and got.count() > 3
    given = {r["_row"]: r for r in docs.where("doc_id is not null").collect()}
    assert all(r[4:] == given[r["_row"]][4:] and r["doc_id"] == given[r["_row"]]["doc_id"] for r in got.where("doc_id is not null").collect())
    assert stage(docs.limit(0)).count() == 0
