"""License phrases against a plain search, notices with small changes, on made-up texts."""

from __future__ import annotations

import random
import re

from encore.llm.license_scan import NOTICES, PHRASES, Template, scan_licenses

SCHEMA = "doc_id long, text string, row string, pairs int, label string"


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases_match_a_plain_search(spark):
    chance = random.Random(2)
    parts = ["MIT", "license", "License.", "apache-license", "general", "PUBLIC", "public license", "é", "İ", "\n", "--", "x_y", "7"]
    texts = [" ".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "mit", "mit license", "mit\x00license mit license", "general " * 20_000 + "public license", *texts[:5]]
    rows = [(None if k % 50 == 49 else k, text, "r", 1, "l") for k, text in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()

    want = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        found = [(k, p.label) for p in PHRASES for k in range(len(words)) if words[k: k + len(p.text.split())] == p.text.split()]
        starts = [k for k, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want.append((doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None), labels))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert all(r["labels"] == r["base_labels"] and r["score"] == float(r["n_base"] > 0) for r in got)


def test_notices_may_differ_in_a_few_words(spark):
    notice = next(t for t in NOTICES if t.label == "bsd").text
    words = notice.split()
    changed = {
        "whole": notice,
        "other case and marks": "* " + notice.upper().replace(" ", "\n * "),
        "one more": " ".join(words[:9] + ["also"] + words[9:]),
        "one less": " ".join(words[:12] + words[13:]),
        "one other": " ".join(words[:7] + ["shape"] + words[8:]),
        "half": " ".join(words[: len(words) // 2]),
        "mixed": " ".join(sorted(words)),
        "spread out": " and then many other words ".join(words),
    }
    rows = [(k, f"first some words. {text} and some more", name, 0, None) for k, (name, text) in enumerate(changed.items())]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = {name for k, name in enumerate(changed) if got[k]["labels"] == "bsd"}
    assert found == {"whole", "other case and marks", "one more", "one less", "one other"}
    assert got[0]["score"] == 1.0 and got[0]["n_base"] == 0 and got[0]["base_labels"] == ""
    assert got[0]["spans"][0]["first_word"] == 3 and got[0]["spans"][0]["last_word"] == 3 + len(words_of(notice)) - 1


def test_own_templates_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "Shared under the Sunflower Terms, as ever", "", 0, "")], SCHEMA)
    assert scan_licenses(docs, (Template("sun", "sunflower terms"),), ()).first()["labels"] == "sun"
    assert scan_licenses(docs.limit(0)).count() == 0
