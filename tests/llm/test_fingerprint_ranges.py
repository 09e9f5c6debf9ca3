"""Fingerprints against a byte-by-byte chunker, over several ranges of ids, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from encore.llm import fingerprints
from encore.llm.fingerprints import LARGEST, SMALLEST, USUAL


def plain_chunks(data: bytes) -> list[bytes]:
    """One byte at a time: add its code to the hash shifted by one bit, and cut where the leading bits are zero."""
    chunks, start, gear = [], 0, 0
    for k, byte in enumerate(data):
        gear = ((gear << 1) + int(fingerprints._GEAR[byte])) & 0xFFFF
        size = k + 1 - start
        zeros = 6 if size < USUAL else 4
        if (size >= SMALLEST and gear >> (16 - zeros) == 0 and len(data) - start > SMALLEST) or size == LARGEST:
            chunks.append(data[start: k + 1])
            start = k + 1
    return chunks + ([data[start:]] if start < len(data) else [])


def share(chunks: dict[str, int], other: dict[str, int]) -> float:
    total = sum(chunks.values())
    return sum(n for digest, n in chunks.items() if digest in other) / total if total else float(not other)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefé ", k=7)) for _ in range(300)]
    made = [" ".join(chance.choices(words, k=chance.choice([0, 1, 3, 40, 400]))) for _ in range(120)]
    made[7] = made[8]
    return made + ["x" * 3000, "日本語" * 50]


def test_borders(texts):
    for text in texts:
        data, start, chunks = text.encode(), 0, []
        for end in fingerprints.chunk_borders(data):
            chunks.append(data[start:end])
            start = end
        assert chunks == plain_chunks(data)


def test_likeness_over_several_ranges(spark, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "_RANGE_BYTES", 20_000)
    docs = spark.createDataFrame([(3 * k, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert len(fingerprints._bucket_ends(docs)) > 3
    got = {r["doc_id"]: r for r in fingerprints.edit_resistance(docs).collect()}
    marks = lambda text: {xxhash.xxh3_64_hexdigest(c): len(c) for c in plain_chunks(text.encode())}
    for k, text in enumerate(texts):
        following, half = texts[k - 1], len(text) // 2
        edited, row = text[: len(text) - half] + following[:half], got[3 * k]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_edited"] == pytest.approx(share(marks(text), marks(edited)))
        assert row["near_next"] == pytest.approx(share(marks(text), marks(following)))
    assert len(got) == len(texts)


def test_no_rows(spark):
    assert fingerprints.edit_resistance(spark.createDataFrame([], "doc_id long, text string")).count() == 0
