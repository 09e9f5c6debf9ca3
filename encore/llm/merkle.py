"""A Merkle manifest of a dataset: one digest for everything, a short proof for every document.

The documents of each source are the leaves of a tree in order of their ids,
and the trees' roots are the leaves of one more tree in order of source. Every
three consecutive nodes of a level have a parent; the last run may be shorter.

Trees are written as append logs: a node follows as soon as its subtree is
complete, so nodes stand in postorder. Builders work on aligned runs of leaves,
each of which is a whole subtree and thus one unbroken segment of the log. A
segment's root is a leaf of the next layer, which is built in the same way, so
a source of any size is spread over many builders. Where a node stands follows
from the sizes of the subtrees before it: proofs are cut out of a segment at
computed positions, without a search or an index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.config import fresh_path, storage_root
from encore.llm.documents import slices

#: Children of a node, and levels of a segment above its leaves.
WIDTH, SEGMENT_LEVELS = 3, 6

#: The columns that a document's digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

#: Stands for the node itself among the digests of its run.
_OWN = "*"
_DIGEST = 64
_POSITION_BITS = 33


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_digest(*values: Column) -> Column:
    """SHA-256 of values that each carry their length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_of(leaves: int, most: int) -> int:
    """Levels above the leaves of a tree, or of one of its segments."""
    level = 0
    while level < most and WIDTH**level < leaves:
        level += 1
    return level


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of a segment: its leaves and inner nodes in order of completion."""
    log, runs = [], [[] for _ in range(levels)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for level, run in enumerate(runs, 1):
            run.append(node)
            if count % WIDTH**level and count < len(leaves):
                break
            node = digest("".join(run))
            run.clear()
            log.append(node)
    return log


def log_positions(leaves: int, levels: int) -> list[np.ndarray]:
    """Where the nodes of each level stand in the log.

    A node is complete with its last leaf. Before it come all nodes that end
    with that leaf or an earlier one, except its own ancestors.
    """
    positions = []
    for level in range(levels + 1):
        last = np.minimum(np.arange(1, -(-leaves // WIDTH**level) + 1) * WIDTH**level, leaves)
        positions.append(sum(-(-last // WIDTH**k) - (k > level) for k in range(levels + 1)) - 1)
    return positions


def paths(log: str, leaves: int, levels: int) -> Iterator[list[str]]:
    """For each leaf of a segment, the runs on its way up, with ``*`` in place of the node itself."""
    places = [(level * _DIGEST).tolist() for level in log_positions(leaves, levels)]
    for node in range(leaves):
        path = []
        for places_of_level in places[:-1]:
            first = node - node % WIDTH
            run = places_of_level[first: first + WIDTH]
            path.append("".join([_OWN if k == node else log[at: at + _DIGEST] for k, at in enumerate(run, first)]))
            node //= WIDTH
        yield path


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with their ``place`` in their tree, from 0, and its ``count`` of leaves; no task holds a whole tree."""
    order = [F.col("tree").asc_nulls_first(), *order]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", _POSITION_BITS)
    parts = ranged.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("count"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return ranged.join(parts, same).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_tree", "_part", "_shift")


def _grow(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Write the logs of all trees of ``leaves`` (``tree``, ``count``, ``place``, ``leaf`` and others), layer by layer."""
    size, layers = WIDTH**levels, []

    @F.arrow_udf("string")
    def log_of(runs: pa.Array, counts: pa.Array) -> pa.Array:
        logs = ["".join(append_nodes(run, levels_of(n, levels))) for run, n in zip(runs.to_pylist(), counts.to_pylist())]
        return pa.array(logs, pa.string())

    while True:
        others = [c for c in leaves.columns if c not in ("tree", "count", "place")]
        nodes = F.array_sort(F.collect_list(F.struct("place", *others)))
        segments = leaves.groupBy("tree", "count", F.expr(f"place div {size}").alias("segment")).agg(nodes.alias("nodes"))
        path = f"{folder}/layer{len(layers)}"
        segments.withColumn("log", log_of("nodes.leaf", "count")).write.parquet(path)
        layers.append(leaves.sparkSession.read.parquet(path))
        taller = layers[-1].where(F.col("count") > size)
        if taller.isEmpty():
            return layers
        count = F.expr(f"(count + {size - 1}) div {size}")
        leaves = taller.select("tree", count.alias("count"), F.col("segment").alias("place"), F.substring("log", -_DIGEST, _DIGEST).alias("leaf"))


def _roots(layers: list[DataFrame], levels: int) -> DataFrame:
    """The root of each tree, from the layer in which one segment holds all that is left of it."""
    roots = None
    for layer in layers:
        own = layer.where(F.col("count") <= WIDTH**levels).select("tree", F.substring("log", -_DIGEST, _DIGEST).alias("root"))
        roots = own if roots is None else roots.unionByName(own)
    return roots


def _leaf_paths(segments: DataFrame, levels: int) -> DataFrame:
    """One row per leaf with its ``tree`` and ``path`` up to the root, from segments that know their own ``path``."""
    node = segments.schema["nodes"].dataType.elementType
    schema = StructType([*node.fields, segments.schema["tree"], segments.schema["path"]])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            tree, count, nodes, log, path = batch.columns
            sizes = pc.list_value_length(nodes).to_pylist()
            rows = zip(log.to_pylist(), sizes, count.to_pylist(), path.to_pylist())
            whole = [own + rest for text, size, n, rest in rows for own in paths(text, size, levels_of(n, levels))]
            trees = tree.take(pc.list_parent_indices(nodes))
            yield pa.RecordBatch.from_arrays([*nodes.flatten().flatten(), trees, pa.array(whole, pa.list_(pa.string()))], names=names)

    return segments.select("tree", "count", "nodes", "log", "path").mapInArrow(run, schema)


def _proven(layers: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """All leaves with their paths, given the ``path`` of each tree's own root; works down from the last layer."""
    above = None
    roots = roots.select(F.col("tree").alias("_root_tree"), F.col("path").alias("_root_path"))
    for layer in reversed(layers):
        found = layer.join(roots, F.col("tree").eqNullSafe(F.col("_root_tree"))).withColumn("path", F.col("_root_path"))
        if above is not None:
            upper = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_path"))
            same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("segment") == F.col("_place"))
            found = found.join(upper, same, "left").withColumn("path", F.coalesce("_path", "_root_path"))
        above = _leaf_paths(found, levels)
    return above


def _folded(leaf: Column | str) -> Column:
    """The root that a leaf and its ``path`` lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate("path", start, lambda node, run: F.sha2(F.replace(run, F.lit(_OWN), node), 256))


def prove_documents(
    docs: DataFrame,
    found: str | None = None,
    covered: tuple[str, ...] = COVERED,
    doc_id: str = "doc_id",
    source: str = "source",
    segment_levels: int = SEGMENT_LEVELS,
) -> DataFrame:
    """Build the manifest of a dataset and prove every document against it.

    Columns: ``doc_id``, ``leaf`` (digest of the ``covered`` columns),
    ``subroot`` (of its source), ``root``, ``path`` (the runs of digests on the
    way up, with ``*`` for the document's own branch), ``proof_sha256`` (of the
    siblings), ``folded_root`` and ``verified``. ``found`` names a column with
    the digest (``document_digest``) of the document as it was met later; the
    path is then folded from it, and ``verified`` tells whether it is unchanged.

    Nulls have a digest of their own in every column and come first among ids
    and sources. Rows that repeat an id are ordered by their digests. Other
    columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    storage_root(spark)
    folder = fresh_path(spark, "manifests")
    leaf = document_digest(*[F.col(c) for c in covered])
    leaves = docs.select(
        F.col(source).cast("string").alias("tree"), leaf.alias("leaf"), F.col(doc_id).alias("doc_id"),
        (F.col(found) if found else F.lit(None).cast("string")).alias("found"),
    ).checkpoint()
    layers = _grow(_placed(leaves, [F.col("doc_id").asc_nulls_first(), F.col("leaf")]), f"{folder}/documents", segment_levels)
    sources = _roots(layers, segment_levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf"))
    top = _grow(_placed(sources, [F.col("source").asc_nulls_first()]), f"{folder}/sources", segment_levels)
    whole = _roots(top, segment_levels).withColumn("path", F.array().cast("array<string>"))
    subroots = _proven(top, whole, segment_levels).select(
        F.col("source").alias("tree"), "path", F.col("leaf").alias("subroot"), _folded("leaf").alias("root")
    ).checkpoint()
    names = subroots.select(F.col("tree").alias("_source"), "subroot", "root")
    documents = _proven(layers, subroots, segment_levels).join(names, F.col("tree").eqNullSafe(F.col("_source")))
    return documents.select(
        "doc_id", "leaf", "subroot", "root", "path",
        F.sha2(F.replace(F.array_join("path", ""), F.lit(_OWN), F.lit("")), 256).alias("proof_sha256"),
        _folded(F.coalesce("found", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
