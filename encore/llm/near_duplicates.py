"""Near duplicates: a similarity join of word-shingle sets with prefix trees.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least 0.8; linked documents form groups. The join runs in four steps:

1. Documents with equal shingle sets count as one from the start.
2. Shingles are globally ordered by hash. Every two neighbours among a set's
   first shingles make a key, and documents that share a key and have similar
   sketches meet in a candidate group. For a pair at the threshold, the chance
   to share no key or to have sketches too different is below 1 in 10**9 in
   all; a set shorter than the part that makes keys always shares one. The
   documents of a very common key are dealt out as pairs of blocks. On request
   the candidates are exact: similar sets always share one of their first
   shingles, a fifth of the set, and all documents that share one are compared.
3. A candidate group's sets are stored in a prefix tree, rarest shingle first.
   Each set walks down the tree once: the overlap counted so far is shared by
   all sets below a branch, and a branch is left as soon as what remains of
   its longest set can't reach the threshold. Similarities are exact. Large
   groups are dealt out as pairs of blocks, so no task holds a whole one.
4. The links found span the groups, and their components name them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import fresh_path, storage_root
from encore.llm.documents import read_table, row_key, slices, whole_text
from encore.llm.shingles import mix, shingle_sets
from encore.operators.graphs import connected_components
from encore.sources.tables import store_table

#: Least similarity of linked documents, in percent.
SIMILARITY = 80

#: Shingles of a set that make keys, and bits of a sketch.
_KEYED, _SKETCH_BITS = 32, 256
#: Sketch bits in which linked documents may differ: 26 are expected at the threshold, 37 more is 7 standard deviations.
_MOST_DIFFERENT = 63
#: Sets of a candidate group that one block holds.
_BLOCK = 4000
#: Documents of one key that one block holds, and the part of all documents (one in so many) that tells which keys need several.
_KEY_BLOCK, _COUNTED = 20_000, 64
#: Shingles between two levels of a prefix tree.
_STRIDE = 16

#: Shingles that a sketch takes in at once.
_SKETCH_STEP = 256

_PERMUTATIONS = mix(np.arange(1, _SKETCH_BITS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit from the smallest shingle under each of several permutations: similar sets agree in most.

    All shingles count. With only the first ones of each set, a text and its
    beginning would look less similar than they are.
    """
    low = shingles.astype(np.uint32)[:, None]
    smallest = np.full(_SKETCH_BITS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(low), _SKETCH_STEP):
        np.minimum(smallest, (low[start: start + _SKETCH_STEP] * _PERMUTATIONS).min(axis=0), out=smallest)
    return np.packbits((smallest >> np.uint32(4)).astype(np.uint8) & 1).tobytes()


def _describe_rows(batches: Iterator[pa.RecordBatch], exact: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, digests, keys, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), keys.append(None), sketches.append(None)
                continue
            # Two independent sums over the set make a 128-bit digest.
            sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
            digests.append(sums.tobytes())
            if exact:
                # Sets that share none of these have too few shingles left to be similar.
                keys.append(shingles[: len(shingles) * (100 - SIMILARITY) // 100 + 1].view(np.int64))
            else:
                first = shingles[:_KEYED]
                keys.append(mix(first[1:] + mix(first[:-1])).view(np.int64))
            sketches.append(sketch(shingles))
        arrays = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "row", "n_shingles", "digest", "keys", "sketch"])


def _sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, whole, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if waiting and waiting[-1].column(key)[0].as_py() != values[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _similar_sketches(sketches: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the rows that hang together by similar sketches, for groups of two and more."""
    left = np.arange(len(sketches))
    while len(left) > 1:
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(sketches[left] ^ sketches[queue.pop()]).sum(axis=1) <= _MOST_DIFFERENT
            found, left = left[near], left[~near]
            group.extend(found)
            queue.extend(found)
        if len(group) > 1:
            yield np.array(group)


def _candidate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a key and have similar sketches, as rows of a leader and a member."""
    seen: set[tuple] = set()

    def rows() -> pa.RecordBatch:
        leaders, members = zip(*seen) if seen else ((), ())
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(leaders, pa.binary()), pa.array(members, pa.binary())], names=["leader", "member"])

    for group in _sorted_groups(batches, "key"):
        if group.num_rows < 2:
            continue
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint64).reshape(group.num_rows, -1)
        reps = group.column("rep").to_pylist()
        for near in _similar_sketches(sketches):
            own = [reps[k] for k in near.tolist()]
            leader = min(own)
            seen.update((leader, member) for member in own)
        if len(seen) > 200_000:
            yield rows()
    yield rows()


class PrefixTree:
    """Sets in a common order, stored so that equal beginnings are kept once.

    A node stands for ``_STRIDE`` consecutive elements. ``sets`` hold numbers
    below ``size``, in their common order.
    """

    def __init__(self, sets: list[np.ndarray], size: int) -> None:
        self.lengths = np.array([len(s) for s in sets])
        codes = mix(np.arange(1, size + 2, dtype=np.uint64))
        depths = -(-self.lengths // _STRIDE)
        table = np.full((int(depths.sum()), _STRIDE), size, dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(depths)[:-1]])
        for start, depth, own in zip(starts.tolist(), depths.tolist(), sets):
            table[start: start + depth].ravel()[: len(own)] = own
        # The sum of codes up to a block's end identifies everything before it.
        sums = np.cumsum(codes[table].sum(axis=1, dtype=np.uint64), dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        self.levels = []
        node_of = np.zeros(len(sets), dtype=np.int64)
        for depth in range(int(depths.max())):
            members = np.flatnonzero(depths > depth)
            rows = starts[members] + depth
            _, first, nodes = np.unique(sums[rows] - before[members], return_index=True, return_inverse=True)
            longest, shortest = np.zeros(len(first), dtype=np.int64), np.full(len(first), np.iinfo(np.int64).max)
            np.maximum.at(longest, nodes, self.lengths[members])
            np.minimum.at(shortest, nodes, self.lengths[members])
            ending = depths[members] == depth + 1
            self.levels.append((table[rows[first]], node_of[members[first]], longest, shortest, members[ending], nodes[ending]))
            node_of[members] = nodes

    def linked(self, marked: np.ndarray, length: int) -> np.ndarray:
        """The sets similar enough to the set of ``length`` elements that ``marked`` flags."""
        share = SIMILARITY / (100 + SIMILARITY)
        overlap, open_nodes, found = np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool), []
        for depth, (elements, parents, longest, shortest, members, ends) in enumerate(self.levels, 1):
            reached = np.flatnonzero(open_nodes[parents])
            if not len(reached):
                break
            counts = np.zeros(len(parents), dtype=np.int64)
            counts[reached] = overlap[parents[reached]] + marked[elements[reached]].sum(axis=1)
            live = np.zeros(len(parents), dtype=bool)
            live[reached] = True
            if len(members):
                common = counts[ends]
                similar = live[ends] & (100 * common >= SIMILARITY * (length + self.lengths[members] - common))
                found.append(members[similar])
            # What is left of the longest set below a node must be able to make up for what is missing.
            rest = np.maximum(longest - depth * _STRIDE, 0)
            open_nodes = live & (counts + rest >= share * (length + longest) - 1e-6) & (length >= share * (length + shortest) - 1e-6)
            overlap = counts
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def linked_groups(sets: list[np.ndarray]) -> Iterator[list[int]]:
    """Positions of the sets that hang together by links, for groups of two and more."""
    flat = np.concatenate(sets)
    _, places, counts = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    ordered = [np.sort(part) for part in np.split(ranks[places], np.cumsum([len(s) for s in sets])[:-1])]
    left = np.arange(len(sets))
    inside, tree = left, PrefixTree(ordered, len(order))
    waiting = np.ones(len(sets), dtype=bool)
    marked = np.zeros(len(order) + 1, dtype=bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        group, queue = [start], [start]
        while queue and waiting.any():
            if 2 * np.count_nonzero(waiting) < len(inside):
                # Most sets are placed: go on with a tree of the others.
                inside = np.flatnonzero(waiting)
                tree = PrefixTree([ordered[k] for k in inside], len(order))
            own = ordered[queue.pop()]
            marked[own] = True
            found = inside[tree.linked(marked, len(own))]
            marked[own] = False
            found = found[waiting[found]].tolist()
            waiting[found] = False
            group.extend(found)
            queue.extend(found)
        if len(group) > 1:
            yield group


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        packed = [s.tobytes() for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], names=["row", "shingles", "groups"])


def _link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _sorted_groups(batches, "group"):
        # The blocks of a large group may bring a document along more than once.
        sets = dict(zip(group.column("row").to_pylist(), group.column("shingles").to_pylist()))
        rows, values = list(sets), [np.frombuffer(s, dtype=np.uint64) for s in sets.values()]
        found = [(min(rows[k] for k in linked), [rows[k] for k in linked]) for linked in linked_groups(values)]
        pairs = [(a, b) for a, members in found for b in members if a != b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in pairs], pa.binary()), pa.array([b for _, b in pairs], pa.binary())], names=["a", "b"]
        )


def _meetings(group: str, member: str, blocks: Column) -> Column:
    """The pairs of blocks that a member of a group takes part in, so that any two members meet in one."""
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(group, F.least(own, other), F.greatest(own, other)))


def _similar_candidates(distinct: DataFrame, described: DataFrame) -> DataFrame:
    """Leaders and members of the groups that share a key and have similar sketches."""
    # Counting only says how many tasks share a key's documents, so a part of them will do.
    part = described.where("digest is not null").where(F.pmod(F.xxhash64("digest"), F.lit(_COUNTED)) == 0).groupBy("digest").agg(F.first("keys").alias("keys"))
    size = F.count(F.lit(1)) * _COUNTED
    common = part.select(F.explode("keys").alias("key")).groupBy("key").agg(F.ceil(size / _KEY_BLOCK).cast("int").alias("_blocks")).where("_blocks > 1")
    # As a table its size is known, so it is only sent to every task if it is small.
    common = store_table(common, fresh_path(described.sparkSession, "common_keys"))
    keyed = distinct.select("rep", "sketch", F.explode("keys").alias("key")).join(common, "key", "left")
    places = F.when(F.col("_blocks").isNull(), F.array("key")).otherwise(_meetings("key", "rep", F.col("_blocks")))
    return (
        keyed.select("rep", "sketch", F.explode(places).alias("key")).repartition("key").sortWithinPartitions("key")
        .mapInArrow(_candidate_rows, "leader binary, member binary")
    )


def _exact_candidates(distinct: DataFrame) -> DataFrame:
    """Leaders and members of the groups that share a key, whatever their sketches."""
    keyed = distinct.select("rep", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("rep").alias("leader"), F.count(F.lit(1)).alias("_members")).where("_members > 1")
    return keyed.join(leaders, "key").select("leader", F.col("rep").alias("member"))


def _grouped(docs: DataFrame, doc_id: str, text: str, exact: bool = False) -> DataFrame:
    """Every row with its key and, if it has near duplicates, the first document of its group."""
    storage_root(docs.sparkSession)
    id_name = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"), row_key(doc_id, text).alias("row"))
    described = rows.mapInArrow(
        partial(_describe_rows, exact=exact), f"doc_id {id_name}, row binary, n_shingles long, digest binary, keys array<long>, sketch binary"
    ).checkpoint()
    # Null ids come last.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    distinct = described.where("digest is not null").groupBy("digest").agg(
        F.min(place).alias("_first"), F.count(F.lit(1)).alias("_copies"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")
    ).withColumn("rep", F.col("_first.row"))
    candidates = (_exact_candidates(distinct) if exact else _similar_candidates(distinct, described)).distinct().checkpoint()
    # A group of several blocks is compared block by block: each member goes wherever its block is needed.
    blocks = candidates.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("_blocks"))
    meetings = _meetings("leader", "member", F.col("_blocks"))
    placed = candidates.join(blocks, "leader").groupBy(F.col("member").alias("row")).agg(F.flatten(F.collect_set(meetings)).alias("groups"))
    sets = rows.join(placed, "row").select("row", "text", "groups").mapInArrow(_shingle_rows, "row binary, shingles binary, groups array<long>")
    links = (
        sets.select("row", "shingles", F.explode("groups").alias("group"))
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_link_rows, "a binary, b binary")
        .distinct().checkpoint()
    )
    groups = connected_components(links)
    named = (
        distinct.select("digest", "rep", "_first", "_copies")
        .join(groups, F.col("rep") == F.col("vertex"), "left")
        .where("_copies > 1 or component is not null")
        .select("digest", "_first", F.coalesce("component", "rep").alias("_component"))
    )
    firsts = named.groupBy("_component").agg(F.min("_first").alias("first"))
    named = named.select("digest", "_component").join(firsts, "_component").select("digest", "first")
    return described.select("doc_id", "row", "n_shingles", "digest").join(named, "digest", "left")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", exact: bool = False) -> DataFrame:
    """The group of near duplicates of every document.

    Columns: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached by links, the document itself included. Null texts
    count as empty; a document without words is linked with nothing. Documents
    are told apart by id and text, so ids may be null or repeated; a group has
    a null ``component_id`` only if none of its documents has an id. Rows that
    repeat an id each give a row. An empty table gives no rows.

    ``exact`` rules out the tiny chance to miss a link. It compares many more
    documents, all that share one of a fifth of their shingles, so it suits
    audits and corpora without passages that very many documents share.
    """
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, doc_id, text, exact).select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all columns.

    Rows that repeat the id and the text of a document that stays, stay too.
    An empty table stays empty.
    """
    extra = _grouped(docs, doc_id, text).where("first.row <> row").select(F.col("row").alias("_drop_row")).distinct()
    rows = docs.select(F.struct("*").alias("_document"), row_key(doc_id, text).alias("_row"))
    return rows.join(extra, F.col("_row") == F.col("_drop_row"), "left_anti").select("_document.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents of a folder."""
    return near_duplicates(read_table(spark, tables_dir))
