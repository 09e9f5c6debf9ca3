"""Collocations against a plain count of all word sequences, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from encore.llm.phrases import collocations, count_phrases, united

SCHEMA = "doc_id long, text string, lang string, phrase string, score int, n int"


def pieces_of(text: str | None) -> list[list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^\x20\x09]+", piece) for piece in re.split("[.,;:!?\x0A-\x0D]", lower)]


def plain_collocations(rows, least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for words in pieces_of(text):
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k: k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        scored = []
        for p in frequent.keys() - inner:
            a = count[p]
            score, _, left, right = min(
                (1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))
            )
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def made_up_texts(count: int) -> list[tuple[str | None, str | None]]:
    chance = random.Random(3)
    words = ["a", "B", "b", "new", "York", "york.", "é", "日本", "x,y", "\t", "\n", "  ", "rare\x00", "it's", "new york times", "ı"]
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 60))) for _ in range(count)]
    return [(t, chance.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", "fr"), ("same words again " * 5000, "en")]


def test_collocations_match_a_plain_count(spark):
    texts = made_up_texts(300)
    docs = spark.createDataFrame([(k, text, lang, "p", 1, None) for k, (text, lang) in enumerate(texts)], SCHEMA).repartition(5)
    for best in (2000, 7):
        got = sorted(tuple(r) for r in collocations(docs, least=5, best=best).collect())
        assert got == plain_collocations(texts, 5, best)
    assert collocations(docs.limit(0)).count() == 0


def test_united_transducers_add_up():
    texts = [text or "" for text, _ in made_up_texts(200)]
    want = Counter()
    for words in (w for text in texts for w in pieces_of(text)):
        want[""] += len(words)
        want.update(" ".join(words[k: k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    got = Counter()
    for part in range(4):
        blocks = [dict(count_phrases(pa.array(texts[k: k + 50]), 4)).get(part) for k in range(0, len(texts), 50)]
        phrases, sums = united([b for b in blocks if b is not None], 1)
        assert not got.keys() & set(phrases)
        got.update(dict(zip(phrases, sums)))
    assert got == want
