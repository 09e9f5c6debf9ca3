"""Near duplicates with common keys in blocks, and with exact candidates, against all pairs of made-up texts."""

from __future__ import annotations

import random

import pytest

from encore.llm import near_duplicates


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_of_all_pairs(texts: list[str]) -> list[int]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Texts that share a passage of 60 words, near copies of them on both sides of the limit, and very short ones."""
    chance = random.Random(11)
    word = lambda: "".join(chance.choices("abcdefghij", k=4))
    passage, made = [word() for _ in range(60)], ["", "a", "a b", "a b", "a b c d e"]
    for _ in range(60):
        own = passage + [word() for _ in range(chance.choice((5, 12, 20, 200)))]
        made.append(" ".join(own))
        for _ in range(2):
            copy = list(own)
            for _ in range(chance.randint(0, max(1, len(own) // 30))):
                copy[chance.randrange(len(copy))] = word()
            made.append(" ".join(copy[: chance.randint(len(copy) * 3 // 4, len(copy))]))
    return made


@pytest.mark.parametrize("way", ["exact", "in blocks"])
def test_groups_equal_those_of_all_pairs(way, spark, texts, monkeypatch):
    if way == "in blocks":
        monkeypatch.setattr(near_duplicates, "_KEY_BLOCK", 20)
        monkeypatch.setattr(near_duplicates, "_COUNTED", 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, exact=way == "exact").collect()}
    assert [got[k] for k in range(len(texts))] == groups_of_all_pairs(texts)
