"""License notices in texts, found by the diagonals on which their words line up.

Every two consecutive words of a text are joined with the places where the same
two stand in a template. A match votes for the diagonal ``place in text - place
in template``: a faithful copy puts all its votes on one. A word added or lost
moves the rest of the copy to a neighbouring diagonal, so neighbours are merged
before their votes are compared with the length of the template.

Short phrases are templates too. They allow no gaps, so all their votes must lie
on one diagonal, which means that their words stand there one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.documents import read_table, slices, whole_text
from encore.llm.shingles import mix, word_hashes

#: Words are runs of letters, figures and everything beyond ASCII; all other bytes read as spaces.
_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[[k for k in range(128) if not chr(k).isalnum()]] = ord(" ")


class Template(NamedTuple):
    label: str
    text: str


#: Phrases that name a license. Each place where one stands is reported.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

#: Opening or characteristic sentences of common licenses and of the notices that refer to them.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
             "the Free Software Foundation"),
    Template("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted"),
    Template("cc-by", "licensed under CC BY 4.0"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
)

#: A copy may differ from a notice in one word out of so many. Each difference costs two word pairs.
WORDS_PER_CHANGE = 8

#: Places in templates up to which the table of them is sent to all executors; a few megabytes.
_FEW_PLACES = 50_000

#: Stands before each text's pairs and carries the text through the join, whether anything is found or not.
_START = 0


def word_pairs(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, a hash of every two consecutive words, A to Z in lower case; one entry more than pairs in front.

    A text without words gives no entry, one with a single word only the one
    in front. Two different pairs share a hash about once in 2**63.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(value_buffer, dtype=np.uint8) if value_buffer is not None else np.zeros(0, np.uint8)
    words, counts = word_hashes(_AS_SPACE[data[offsets[0]: offsets[-1]]], offsets - offsets[0])
    pairs = np.zeros(len(words), dtype=np.uint64)
    pairs[1:] = mix(words[:-1] + mix(words[1:])) | np.uint64(1)
    ends = np.cumsum(counts)
    pairs[(ends - counts)[counts > 0]] = _START
    return iter(np.split(pairs.view(np.int64), ends[:-1]))


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        pairs = list(word_pairs(batch.column(2)))
        sizes = np.array([len(p) for p in pairs], dtype=np.int64)
        # A text without words still has its start.
        pairs = [p if len(p) else np.zeros(1, dtype=np.int64) for p in pairs]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pairs)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), listed], names=["doc_id", "row", "n_words", "pairs"])


def _template_places(spark: SparkSession, phrases: tuple[Template, ...], notices: tuple[Template, ...]) -> DataFrame:
    """One row per word pair of each template, and one for the start that every text has."""
    rows = [(_START, 0, -1, "", False, 0)]
    templates = [*phrases, *notices]
    for number, pairs in enumerate(word_pairs(pa.array([t.text for t in templates]))):
        if len(pairs) < 2:
            raise ValueError(f"a template needs two words at least: {templates[number].text!r}")
        label, count = templates[number].label, len(pairs) - 1
        rows += [(pair, at, number, label, number < len(phrases), count) for at, pair in enumerate(pairs[1:].tolist())]
    table = spark.createDataFrame(rows, "pair long, at int, template int, label string, phrase boolean, pairs int")
    return F.broadcast(table) if len(rows) <= _FEW_PLACES else table


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """License phrases and notices in every whole text.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``),
    ``first_word`` and ``last_word`` (their smallest and largest start, counted
    in words from 0), ``base_labels`` (of phrases), ``labels`` (of phrases and
    notices), both distinct, sorted and joined by commas, ``score`` (the largest
    share of a template found; 0 if none) and ``spans`` (label, first and last
    word of everything found, in order).

    Null texts count as empty; such texts have no labels. Each row gives one,
    also if ids are null or repeated. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), whole_text(text).alias("text"))
    id_name = docs.schema[doc_id].dataType.simpleString()
    paired = rows.mapInArrow(_pair_rows, f"doc_id {id_name}, row long, n_words long, pairs array<long>")
    each = paired.select("doc_id", "row", "n_words", F.posexplode("pairs").alias("_place", "pair"))
    votes = each.join(_template_places(docs.sparkSession, phrases, notices), "pair").withColumn("_place", F.col("_place") - 1)
    changes = F.when(F.col("phrase"), 0).otherwise(F.floor(F.col("pairs") / WORDS_PER_CHANGE))
    copy = ["doc_id", "row", "n_words", "template", "label", "phrase", "pairs"]
    diagonals = votes.groupBy(*copy, (F.col("_place") - F.col("at")).alias("_diagonal")).agg(
        F.count(F.lit(1)).alias("_votes"), F.min("_place").alias("_first"), (F.max("_place") + 1).alias("_last")
    )
    # A fragment between two changes has its share of the votes; a few common words in passing don't.
    diagonals = diagonals.where(F.col("_votes") * WORDS_PER_CHANGE >= F.col("pairs"))
    along = Window.partitionBy("row", "template").orderBy("_diagonal")
    apart = F.col("_diagonal") - F.lag("_diagonal").over(along) > changes
    merged = diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_copy", F.sum("_new").over(along))
    found = merged.groupBy(*copy, "_copy").agg(
        F.sum("_votes").alias("_votes"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    # A copy has enough of the template and isn't stretched over much more text.
    complete = (F.col("_votes") >= F.col("pairs") - 2 * changes) & (F.col("_last") - F.col("_first") <= F.col("pairs") + changes)
    is_copy = (F.col("template") >= 0) & complete
    share = F.least(F.try_divide("_votes", "pairs"), F.lit(1.0))
    base = is_copy & F.col("phrase")
    listed = lambda rule: F.array_join(F.array_sort(F.collect_set(F.when(rule, F.col("label")))), ",")
    span = F.struct(F.col("_first").alias("first_word"), F.col("_last").alias("last_word"), "label")
    return found.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("_first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("_first"))).cast("long").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(is_copy).alias("labels"),
        F.coalesce(F.max(F.when(is_copy, share)), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(is_copy, span))).alias("spans"),
    ).drop("row")


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents of a folder."""
    return scan_licenses(read_table(spark, tables_dir))
