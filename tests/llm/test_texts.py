"""Text operators against brute force and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from encore.config import fresh_path
from encore.llm import exact_dedup, fingerprints, language_id, mixing, near_duplicates, personal_data, piece_encoding, quality
from encore.llm import token_counts, token_files
from encore.llm.documents import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score double, size long"


def words(seed: int, count: int, letters: str = "abcdefgh") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, odd characters, copies, near copies and repeated rows."""
    base = words(1, 120)
    texts = [base, base.replace(" ", "\n  ", 5), base + " one more word", None, "", " \n", "Ａ😀 é\x00 ▁▁ <s>", "x" * 3000, "a b c", "A  b C",
             words(2, 3000), words(3, 80), words(3, 80), "mail a.b@c.de, +1 (222) 555-7777 and 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111"]
    rows = [(k, t, "en" if k % 2 else None, ("s", "t", None)[k % 3], 0.5, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def as_dict(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, nothing):
    got = as_dict(exact_dedup.exact_duplicates(docs))
    assert [(k, r["keep_id"]) for k, r in sorted(got.items()) if k != r["keep_id"]] == [(1, 0), (4, 3), (12, 11)]
    assert got[0]["group_size"] == 3 and got[5]["text_sha256"] == hashlib.sha256(b" ").hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 11
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_exact_duplicates_match_their_statement(spark, sf001, duck):
    from tests.conftest import check_against_sql

    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    check_against_sql(exact_dedup.exact_duplicates_job(spark, sf001), duck, exact_dedup.EXACT_DUPLICATES_SQL)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k: k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates(docs, nothing):
    got = as_dict(near_duplicates.near_duplicates(docs))
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(sets[k]), root[k]) for k in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_truncated_and_extended_copies_are_linked(spark):
    """Made-up texts of numbers, each with a copy of just 80% similarity that lacks the end or goes on."""
    chance, rows = np.random.default_rng(3), []
    for k in range(0, 4000, 2):
        text = list(map(str, chance.integers(0, 10**9, 1000)))
        copy = text[:801] if k % 4 else text + list(map(str, chance.integers(0, 10**9, 249)))
        rows += [(k, " ".join(text)), (k + 1, " ".join(copy))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in got if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_prefix_tree_finds_all_links():
    chance = np.random.default_rng(5)
    sets = []
    for _ in range(12):
        base = np.unique(chance.integers(0, 2**63, 90, dtype=np.uint64))
        for _ in range(6):
            kept = base[chance.random(len(base)) > chance.random() * 0.3]
            sets.append(np.unique(np.concatenate([kept, chance.integers(0, 2**63, chance.integers(0, 12), dtype=np.uint64)])))
    got = sorted(sorted(g) for g in near_duplicates.linked_groups(sets))
    root = list(range(len(sets)))
    plain = [set(s.tolist()) for s in sets]
    for _ in range(8):
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == sorted(g for r in set(root) if len(g := [k for k in range(len(sets)) if root[k] == r]) > 1)


def test_pieces_match_the_library(docs, nothing):
    import sentencepiece

    model = tokenizer_file(piece_encoding.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = piece_encoding.PieceEncoder(piece_encoding.read_pieces(model))
    got = as_dict(piece_encoding.encode_pieces(docs, encoder, keep_ids=True))
    for row in docs.collect():
        ids = library.encode(row["text"] or "")
        assert got[row["doc_id"]]["ids"] == ids and got[row["doc_id"]]["decoded"] == library.decode(ids)
        assert got[row["doc_id"]]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert piece_encoding.encode_pieces(nothing, encoder).count() == 0


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer, models

    pieces = piece_encoding.read_pieces(tokenizer_file(piece_encoding.MODEL_FILE))
    scores = [(p.text, p.score) for p in pieces if p.kind == "normal"]
    lowest = min(score for _, score in scores)
    library = Tokenizer(models.Unigram([(p.text, p.score if p.kind == "normal" else lowest) for p in pieces], unk_id=0, byte_fallback=True))
    got = as_dict(token_counts.count_tokens(docs, token_counts.UnigramCounter(scores)))
    for row in docs.collect():
        text = "▁" + row["text"].replace(" ", "▁") if row["text"] else ""
        assert got[row["doc_id"]]["n_tokens"] == len(library.encode(text).ids)


def test_token_files_hold_the_library_ids(spark, docs, nothing):
    from tokenizers import Tokenizer

    vocabulary, folder = tokenizer_file(token_files.VOCABULARY_FILE), fresh_path(spark, "tests")
    library, start = Tokenizer.from_buffer(vocabulary), 0
    got = sorted(token_files.read_token_files(spark, folder, token_files.write_token_files(docs, vocabulary, folder)).collect(), key=lambda r: r["start"])
    for row, found in zip(sorted(docs.collect(), key=lambda r: r["doc_id"]), got):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert tuple(found) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert token_files.write_token_files(nothing, vocabulary, folder) == []


def test_fingerprints(docs, nothing):
    got = as_dict(fingerprints.edit_resistance(docs.distinct()))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for k, text in texts.items():
        half, other = len(text) // 2, texts[k - 1 if k else max(texts)]
        edited = text[: len(text) - half] + other[:half]
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[11]["fingerprint"] == got[12]["fingerprint"] and got[12]["near_next"] == 1.0
    assert 0.35 < got[10]["near_edited"] < 0.6 and got[10]["near_next"] == 0.0
    assert fingerprints.edit_resistance(nothing).count() == 0


def test_personal_data(docs, nothing):
    got = as_dict(personal_data.find_personal_data(docs))
    assert got[13]["spans"] == "email:5:13,phone:15:32,ip:51:60,card:62:81"
    assert got[3]["spans"] == "" and got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_labelers_that_agree_are_trusted():
    votes = {(True, True, True): 80, (True, True, False): 20, (False, False, False): 300, (False, False, True): 30}
    real = personal_data.vote_probabilities(votes)
    assert real[True, True, False] > 0.9 and real[False, False, True] < 0.1


def test_source_targets():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 50, "b": 100, None: 150})
    capped = mixing.source_targets({"a": 900, "b": 90, "c": 10})
    assert capped == pytest.approx({"a": 700, "b": 270, "c": 30})


def test_mixing_meets_every_budget(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    taken = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        key = (r["source_size"], r["target"])
        taken[key] = taken.get(key, 0) + r["taken"]
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_mixing_takes_any_number_of_sources(spark):
    docs = spark.range(200_001).selectExpr("id doc_id", "repeat('a ', int(id % 50)) text", "string(id) source")
    wanted = mixing.source_targets({str(k): k % 50 for k in range(200_001)})
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(wanted) and got["target"].tolist() == pytest.approx([wanted[str(k)] for k in got["doc_id"]])
    assert (abs(got["taken"] - got["target"]) <= 0.5).all()


def test_null_and_repeated_ids_lose_no_text(spark):
    """Made-up documents: several without an id, and one id with several texts."""
    a, b, c, d, e = (words(k, 100) for k in range(20, 25))
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, a, "s"), (None, a, "s"), (None, b, "s"), (None, c, "s"), (5, a, "s"), (5, d, "s"), (5, e, "s")], schema)
    texts = lambda df: sorted(r["text"] for r in df.collect())
    assert texts(exact_dedup.drop_exact_duplicates(docs)) == sorted([a, b, c, d, e])
    near = spark.createDataFrame(
        [(1, a, "s"), (None, a + " more", "s"), (None, b, "s"), (None, c, "s"), (5, a + " end", "s"), (5, d, "s"), (5, d + " end", "s"), (5, e, "s")], schema
    )
    left = texts(near_duplicates.drop_near_duplicates(near))
    assert len(left) == 5 and {a, b, c, e} < set(left)
    groups = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates.near_duplicates(near).collect())
    assert groups == [(0, 0), (0, 0), (0, 1), (1, 1), (5, 1), (5, 5), (5, 5), (5, 5)]
    uneven = [(k % 2 or None, words(30 + k, 10 + 30 * k), "st"[k % 3 > 0]) for k in range(12)]
    docs = spark.createDataFrame(uneven, schema)
    wanted = mixing.source_targets({s: sum(len(t.split()) for _, t, own in uneven if own == s) for s in "st"})
    got = {s: sum(len(r["text"].split()) for r in mixing.mixed_documents(docs).where(f"source = '{s}'").collect()) for s in "st"}
    assert got == {s: round(n) for s, n in wanted.items()}


def test_languages_held_out(spark, sf001):
    known = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language_id.identify_languages_job(spark, sf001).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in found) > 0.97 * len(found)


def test_language_of_odd_texts(docs, nothing):
    got = as_dict(docs.select("doc_id", language_id.language_of("text", language_id.learn_languages(docs)).alias("x")))
    assert [k for k, r in got.items() if r["x"]["lang_pred"] == "und"] == [3, 4, 5]
    assert language_id.keep_identified(nothing, language_id.learn_languages(nothing)).columns == nothing.columns


def test_quality_held_out(spark, sf001):
    labels = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").collect()}
    found = [r for r in quality.quality_scores_job(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in found) > 0.95 * len(found)


def test_quality_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.quality_scores(docs, labels).collect()} == {0.5}


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file(piece_encoding.MODEL_FILE, os.environ["TOKENIZER_DIR"]) == tokenizer_file(piece_encoding.MODEL_FILE)
