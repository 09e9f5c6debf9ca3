"""Mixing sources to target weights by cutting random orders at exact budgets.

Every document gets a hash-random key. Within a source, documents follow the
order of their keys and are taken until the source's budget of words is
spent; a source whose budget exceeds its size is repeated for whole epochs
first. The order is never sorted as a whole: the leading bits of the key
range-partition each source, prefix sums over the ranges show the one range
in which the budget runs out, and only that range is divided further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.config import storage_root
from encore.llm.documents import WORD, read_table, row_key, whole_text

#: Weights given to sources in their order, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: A source is used at most this many times over.
MOST_EPOCHS = 3

#: Up to so many sources, their budgets are sent to every task; those of more are joined like any table.
_FEW_SOURCES = 200_000
_RANGE_BITS = 12


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most_epochs: float = MOST_EPOCHS
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the given weights, repeating,
    and share the sum of all sizes. A target stops at ``most_epochs`` times its
    source's size; what is left over goes to the other sources by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), order, {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * share > most_epochs * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in open_sources}
        targets |= {s: float(most_epochs * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _running_sums(rows: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """The rows with ``upto_`` sums over each row and all before it; no task holds all rows."""
    rows = rows.repartitionByRange(*order).withColumn("_place", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_place").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = rows.groupBy("_place").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns]).select(
        "_place", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns]
    )
    sums = [(F.sum(c).over(inside) + F.col(f"_before_{c}")).alias(f"upto_{c}") for c in columns]
    return rows.join(F.broadcast(offsets), "_place").select(*[c for c in rows.columns if c != "_place"], *sums)


def _shares(rows: DataFrame, weights: tuple[float, ...], most_epochs: int) -> tuple[DataFrame, int]:
    """The targets of ``source_targets`` as a table with whole epochs and the words left, and the number of sources.

    By size over weight, the sources whose target stops at their epochs come
    first: each one is tested with what those before it leave over.
    """
    by_source = F.col("_source").asc_nulls_last()
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("n")).withColumn("one", F.lit(1))
    place = ((F.col("upto_one") - 1) % len(weights) + 1).cast("int")
    weighted = _running_sums(sizes, [by_source], ["one"]).select(
        "_source", "n", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place).alias("w")
    ).withColumn("ratio", F.try_divide("n", "w"))
    ordered = _running_sums(weighted, [F.col("ratio").asc_nulls_last(), by_source], ["n", "w"]).checkpoint()
    n_sources, words, weight = ordered.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.sum("w")).first()
    most = most_epochs * F.col("n")
    left = F.lit(words) - most_epochs * (F.col("upto_n") - F.col("n"))
    share = F.try_divide(left, F.lit(weight or 0.0) - (F.col("upto_w") - F.col("w")))
    ordered = ordered.withColumn("full", F.coalesce(F.col("w") * share > most, F.lit(False)))
    used, open_weight = ordered.agg(F.sum(F.when(F.col("full"), F.col("n"))), F.sum(F.when(~F.col("full"), F.col("w")))).first()
    rest = (words - most_epochs * (used or 0)) / open_weight if open_weight else 0.0
    target = F.when(F.col("full"), most.cast("double")).otherwise(F.col("w") * rest)
    plan = ordered.select(F.col("_source").alias("_plan_source"), F.col("n").alias("source_size"), target.alias("target"))
    plan = plan.withColumn("_budget", F.least(F.rint("target").cast("long"), most_epochs * F.col("source_size")))
    plan = plan.withColumn("_epochs", F.expr("coalesce(_budget div nullif(source_size, 0), 0)"))
    return plan.withColumn("_left", F.col("_budget") - F.col("_epochs") * F.col("source_size")).drop("_budget"), n_sources


def _cut(rows: DataFrame, part: str, level: int) -> DataFrame:
    """Per source, the key range in which its budget runs out and the words before it."""
    before, found = f"_before{level}", f"_cut{level}"
    sums = rows.groupBy("_source", F.col(part).alias(found)).agg(F.sum("size").alias("_sum"), F.first("_left").alias("_left"))
    order = Window.partitionBy("_source").orderBy(found).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("_upto", F.sum("_sum").over(order))
    return sums.where("_upto > _left and _upto - _sum <= _left").select(
        F.col("_source").alias(f"_source{level}"), found, (F.col("_upto") - F.col("_sum")).alias(before)
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: ``doc_id``, ``size`` (words, 0 for a null text), ``source_size``,
    ``target`` and ``taken``. A document is taken once per whole epoch, and once
    more if it lies before the cut; the document on the cut is taken in part,
    so each source meets its target to the word. Documents without words take
    nothing. Equal rows are separate documents and share one place in the
    order. Documents without an id are placed by their text. The result depends
    only on the rows, so reruns agree.
    """
    return _taken(docs, weights, most_epochs, seed, doc_id, text, source).drop("_row")


def _taken(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mix with a key of each row's id, text and source."""
    storage_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col(doc_id).cast("string"), F.md5(whole_text(text))))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("_source"),
        F.regexp_count(whole_text(text), F.lit(WORD)).cast("long").alias("size"),
        key.alias("_key"),
        row_key(doc_id, text, source).alias("_row"),
    ).checkpoint()
    shares, n_sources = _shares(rows, weights, most_epochs)
    small = F.broadcast if n_sources <= _FEW_SOURCES else lambda per_source: per_source
    rows = rows.join(small(shares), F.col("_source").eqNullSafe(F.col("_plan_source"))).drop("_plan_source")
    rows = rows.withColumn("_part1", F.shiftrightunsigned("_key", 64 - _RANGE_BITS)).withColumn(
        "_part2", F.shiftrightunsigned("_key", 64 - 2 * _RANGE_BITS)
    )
    first = _cut(rows, "_part1", 1)
    rows = rows.join(small(first), F.col("_source").eqNullSafe(F.col("_source1")), "left")
    inside = rows.where("_part1 = _cut1").withColumn("_left", F.col("_left") - F.col("_before1"))
    second = _cut(inside.select("_source", "_part2", "size", "_left"), "_part2", 2)
    rows = rows.join(small(second), F.col("_source").eqNullSafe(F.col("_source2")), "left")
    # What is left of the budget when the last, smallest range begins.
    rest = F.col("_left") - F.col("_before1") - F.col("_before2")
    on_cut = F.col("_part2") == F.col("_cut2")
    order = Window.partitionBy("_source").orderBy("_key", "doc_id", "_row").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.where(on_cut).withColumn("_ahead", F.coalesce(F.sum("size").over(order), F.lit(0)))
    partly = F.greatest(F.lit(0), F.least("size", rest - F.col("_ahead")))
    whole = F.when((F.col("_part1") < F.col("_cut1")) | (F.col("_part2") < F.col("_cut2")), F.col("size")).otherwise(0)
    result = ["_row", "doc_id", "size", "source_size", "target"]
    return (
        rows.where(~F.coalesce(on_cut, F.lit(False)))
        .select(*result, (F.col("_epochs") * F.col("size") + whole).cast("long").alias("taken"))
        .unionByName(last.select(*result, (F.col("_epochs") * F.col("size") + partly).cast("long").alias("taken")))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, repeated as often as taken.

    The document on a source's cut appears once more with its first words only,
    up to the budget. Documents of which nothing is taken, and those without
    words, are left out. Rows that repeat an id, its text and its source are
    taken alike, as often as the first of them. An empty table stays empty.
    """
    text = options.get("text", "text")
    key = row_key(options.get("doc_id", "doc_id"), text, options.get("source", "source"))
    mix = _taken(docs, **options).where("taken > 0").groupBy(F.col("_row").alias("_mix_row")).agg(
        F.max("size").alias("_size"), F.max("taken").alias("_taken")
    )
    rows = docs.select(F.struct("*").alias("_document"), key.alias("_row")).join(mix, F.col("_row") == F.col("_mix_row"))
    # Copies 1 to ceil(taken / size); the last one holds the remaining words.
    copy = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("long")))
    rows = rows.select("_document", "_size", "_taken", copy.alias("_copy"))
    words, body = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"), F.col("_document")[text]
    start = F.array_join(F.slice(F.regexp_extract_all(body, F.lit(rf"\s*{WORD}"), F.lit(0)), F.lit(1), words.cast("int")), "")
    part = F.when(words < F.col("_size"), start).otherwise(body)
    return rows.select(*[(part if c == text else F.col("_document")[c]).alias(c) for c in docs.columns])


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents of a folder at the standard weights."""
    return mix_sources(read_table(spark, tables_dir))
