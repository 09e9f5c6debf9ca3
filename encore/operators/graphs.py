"""Iterative graph computations as DataFrame joins and aggregations.

Each round is one join of the edge table with the current vertex values and
one aggregation per target vertex. The edge table is cached once; vertex
values are checkpointed every round, so lineage (and the work to recover a
lost executor) stays one round long and the plan never grows. Only scalars
(convergence measures, dangling mass) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


class NotConverged(RuntimeError):
    """Raised when an iteration ends without reaching its tolerance."""


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
) -> DataFrame:
    """Stationary importance of every vertex of a weighted directed graph.

    Solves ``r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N)``
    with ``D`` the rank held by vertices without outgoing edges, by power
    iteration until the L1 change falls below ``tolerance``. Returns
    ``vertex`` and ``rank`` (summing to 1).

    The edge table is hash-partitioned by source and the rank table by
    vertex with the same partition count, so a round's join with the edges
    and its join with the summed contributions need no shuffle; the only
    exchange per round is the aggregation by target vertex.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    out_weight = e.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = (
        e.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    vertices = (
        e.select(F.col("src").alias("vertex"))
        .unionByName(e.select(F.col("dst").alias("vertex")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("vertex"), F.lit(False).alias("_sink")), "vertex", "left")
        .select("vertex", F.coalesce("_sink", F.lit(True)).alias("dangling"))
        .repartition(parts, "vertex")
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        probs.unpersist()
        return vertices.select("vertex", F.lit(0.0).alias("rank"))
    state = vertices.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = vertices.where("dangling").count() / n
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contrib = (
            probs.join(state.select(F.col("vertex").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        spread = damping * dangling_mass / n
        fresh = F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))
        stepped = (
            state.join(contrib, state["vertex"] == contrib["dst"], "left")
            .select("vertex", "dangling", fresh.alias("rank"), F.col("rank").alias("_old"))
            .checkpoint()
        )
        stats = stepped.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("mass"),
        ).first()
        state = stepped.select("vertex", "dangling", "rank")
        dangling_mass = stats["mass"] or 0.0
        if stats["delta"] < tolerance:
            break
    else:
        raise NotConverged(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    probs.unpersist()
    return state.select("vertex", "rank")


def _joining_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on each edge that joins two sets of vertices not joined by the edges before it."""
    numbers: dict = {}
    parent = np.arange(1024)

    def ends(column: pa.Array) -> np.ndarray:
        coded = column.dictionary_encode()
        known = np.array([numbers.setdefault(name, len(numbers)) for name in coded.dictionary.to_pylist()], np.int64)
        return known[coded.indices.to_numpy()]

    def roots(vertices: np.ndarray) -> np.ndarray:
        found = parent[vertices]
        while (parent[found] != found).any():
            found = parent[parent[found]]
        parent[vertices] = found
        return found

    def root(vertex: int) -> int:
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = ends(batch.column(0)), ends(batch.column(1))
        while len(parent) < len(numbers):
            parent = np.concatenate([parent, np.arange(len(parent), 2 * len(parent))])
        a, b = roots(a), roots(b)
        joining = []
        for k in np.flatnonzero(a != b):
            x, y = root(a[k]), root(b[k])
            if x != y:
                parent[max(x, y)] = min(x, y)
                joining.append(k)
        if joining:
            yield batch.take(pa.array(joining))


def spanning_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Fewer edges with the same connected components.

    Each task drops the edges that close a circle among its own, so it keeps
    fewer edges than it has vertices, however dense the graph is.
    """
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
    return ends.mapInArrow(_joining_edges, ends.schema)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest vertex id of each vertex's component, for an undirected graph.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of
    that label, until no label changes. Returns ``vertex`` and ``component``.
    """
    both = (
        edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
        .unionByName(edges.select(F.col(b).alias("u"), F.col(a).alias("v")))
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label")).select(
        F.col("u").alias("vertex"), "label"
    )
    labels = labels.checkpoint()
    changed = 1
    while changed:
        neighbour_min = (
            both.join(labels.select(F.col("vertex").alias("v"), F.col("label").alias("_nl")), "v")
            .groupBy("u")
            .agg(F.min("_nl").alias("_nmin"))
        )
        stepped = labels.join(neighbour_min, labels["vertex"] == neighbour_min["u"], "left").select(
            "vertex", F.least("label", F.coalesce("_nmin", "label")).alias("label"), F.col("label").alias("_old")
        )
        jump = stepped.select(F.col("vertex").alias("_lv"), F.col("label").alias("_ll"))
        jumped = stepped.join(jump, stepped["label"] == jump["_lv"], "left").select(
            "vertex", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old"
        )
        # Each round reads the labels twice; a checkpoint per round keeps the
        # plan from doubling in size.
        jumped = jumped.checkpoint()
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        previous = labels
        labels = jumped.drop("_old")
        previous.unpersist()
    both.unpersist()
    return labels.select("vertex", F.col("label").alias("component"))
