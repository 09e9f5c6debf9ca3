"""The Merkle manifest against a plain recursive tree, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from encore.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, leaf int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grown(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and the siblings on each leaf's way up."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start: start + 3]
            for k in range(len(run)):
                for leaf in members[start + k]:
                    proofs[leaf] += run[:k] + run[k + 1:]
            parents.append(digest("".join(run)))
            below.append(sum(members[start: start + 3], []))
        nodes, members = parents, below
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Made-up rows with null and repeated ids, null, empty and non-ASCII sources, and columns named like results."""
    chance = random.Random(1)
    own = [
        (k if k % 17 else None, (None, "a", "b", "ü", "")[k % 5 if k % 3 else 1], "en" if k % 2 else None, k,
         chance.choice(["x\ny", "", None, "é\n"]), "p", 1)
        for k in range(200)
    ]
    return own + [(5, "a", None, 1, "q", None, None)] * 2 + [(900, "lone", None, None, "long " * 50_000, None, None)]


def test_positions_are_those_of_the_log():
    for leaves in range(1, 40):
        for most in range(5):
            levels = merkle.levels_of(leaves, most)
            log = merkle.append_nodes([str(k) for k in range(leaves)], levels)
            places = [level.tolist() for level in merkle.log_positions(leaves, levels)]
            assert sorted(sum(places, [])) == list(range(len(log)))
            assert [log[at] for at in places[0]] == [str(k) for k in range(leaves)]
            for below, level in zip(places, places[1:]):
                assert [log[at] for at in level] == [
                    digest("".join(log[at] for at in below[k: k + 3])) for k in range(0, len(below), 3)
                ]


@pytest.mark.parametrize("segment_levels", [2, 6])
def test_proofs_match_a_plain_tree(spark, rows, segment_levels):
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf_of(row)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf for _, leaf in sorted(by_source[s])]) for s in order}
    root, upper = grown([trees[s][0] for s in order])
    want = sorted(
        (leaf, trees[s][0], root, digest("".join(proof + upper[k])), root, True)
        for k, s in enumerate(order) for (_, leaf), proof in zip(sorted(by_source[s]), trees[s][1])
    )
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = merkle.prove_documents(docs, segment_levels=segment_levels).drop("path").collect()
    assert sorted(tuple(r)[1:] for r in got) == want
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)


def test_changed_documents_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    values = [F.lit("other") if c == "text" else F.col(c) for c in merkle.COVERED]
    found = F.when(F.col("doc_id") % 2 == 0, merkle.document_digest(*values))
    got = merkle.prove_documents(docs.withColumn("found", found), "found").collect()
    assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 2 == 1) for r in got)
    assert merkle.prove_documents(docs.limit(0)).count() == 0
