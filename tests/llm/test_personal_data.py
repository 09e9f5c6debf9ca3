"""Personal data spans against plain Python over made-up texts, and the numbers that may be candidates."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from encore.llm import personal_data

PIECES = ("a.b@c.de", "@", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (222) 555-7777",
          "+49", "0", "7", " ", " ", ", ", ".", "-", "\n", "é", "😀", "token = \"0123456789abcdef0123456789abcdef\"", "555-123-4567")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    count = lambda m: len(re.sub("[^0-9]", "", m))
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(n) <= 255 for n in m.split("."))),
        (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    )
    return sorted((m.start(), kind, m.end()) for kind, (rule, passes) in enumerate(rules) for m in re.finditer(rule, text) if passes(m[0]))


def test_exact_spans_equal_plain_python(spark):
    chance = random.Random(5)
    texts = ["".join(chance.choices(PIECES, k=chance.randint(0, 60))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        spans = plain_spans(texts[row["doc_id"]])
        listed = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[row["doc_id"]]
        added = [tuple(map(int, x.split(":")[1:])) for x in row["spans"].split(",") if x.startswith(("secret", "number"))]
        assert not any(start < e and s < end for start, end in added for s, _, e in spans)


def test_a_text_full_of_addresses(spark):
    text = " ".join(f"10.{k % 256}.{k % 7}.1" for k in range(60_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    last = text.rindex(" ") + 1
    assert row["n_ip"] == 60_000 and row["spans"].endswith(f"ip:{last}:{len(text)}")


def test_running_totals(spark):
    lists = [[], [5], [0, 0], list(range(1000))]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<int>").select(personal_data.running_totals(F.col("x"))).collect()
    assert [r[0] for r in rows] == [[sum(x[: k + 1]) for k in range(len(x))] for x in lists]


def test_usual_number_forms_are_candidates(spark):
    """Made-up numbers as several countries write them; dates and longer lists of numbers are none."""
    forms = ["06 12 34 56 78", "030 1234567", "91 234 56 78", "0171/2345678", "555-1234", "5551234567", "(555) 123-4567"]
    others = ["2024-05-21", "10 20 30 40 50 60 70 80", "a1234567", "1234567b"]
    docs = spark.createDataFrame([(f"call {x} now",) for x in forms + others], "text string")
    found = docs.select(personal_data.find_spans(F.col("text"), personal_data.NUMBER, F.lit(True))).collect()
    assert [[s["match"] for s in r[0]] for r in found] == [[x] for x in forms] + [[] for _ in others]
