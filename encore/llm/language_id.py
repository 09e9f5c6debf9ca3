"""Language identification by compression.

For every language, a sample of labelled texts becomes a raw-content
Zstandard dictionary. A text is compressed once with each dictionary; the
language whose dictionary makes it smallest is the prediction. Texts are
reduced to lower-case letters and compressed whole, in pieces short enough
that the dictionary, not the text's own repetitions, decides. A prediction
whose lead over the runner-up is too narrow is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.documents import fold_of, read_table

UNKNOWN = "und"

#: Bytes of a language's dictionary, and of all dictionaries together.
DICTIONARY_BYTES = 32 * 1024
ALL_DICTIONARIES_BYTES = 64 << 20
#: Labelled texts sampled for a language's dictionary, and characters taken from each.
SAMPLE_TEXTS = 200
EXCERPT_CHARS = 400
#: Compressed texts longer than this are split; every piece is compressed.
PIECE_CHARS = 4000
#: Lead over the runner-up, as a share of its size, below which a prediction is rejected.
LEAST_LEAD = 0.004

#: A search deep enough to find short matches, with tables small enough to reset for every piece.
_SEARCH = {"window_log": 17, "hash_log": 14, "chain_log": 14, "search_log": 2, "min_match": 4, "target_length": 16, "strategy": 5}
_FOLDS, _HELD_OUT = 4, 2


def letters(text: str) -> Column:
    """A text's lower-case letters, with one space for each run of anything else."""
    return F.regexp_replace(F.lower(F.col(text).cast("string")), r"[^\p{L}]+", " ")


def sample_texts(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """A hash-random sample of excerpts per language, the most frequent language first.

    About ``SAMPLE_TEXTS`` documents per language, or all if it has fewer.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(F.col(lang).cast("string")).count().collect()}
    if not counts:
        return {}
    spread = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))])
    place = F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < spread[F.col(lang).cast("string")])
    # An excerpt from anywhere in the text, so that openings are not overweighted.
    chosen = chosen.withColumn("_letters", letters(text))
    room = F.greatest(F.lit(1), F.length("_letters") - EXCERPT_CHARS)
    start = (F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.lit(7)), room) + 1).cast("int")
    rows = chosen.select(
        F.col(lang).cast("string").alias("lang"), place.alias("place"), F.substring("_letters", start, F.lit(EXCERPT_CHARS)).alias("excerpt")
    ).collect()
    order = sorted(counts, key=lambda k: (-counts[k], k))
    return {k: [r["excerpt"] for r in sorted(rows, key=lambda r: (r["place"], r["excerpt"])) if r["lang"] == k] for k in order}


class CompressionClassifier:
    """One dictionary per language; ties go to the language that comes first."""

    def __init__(self, samples: dict[str, Iterable[str]]) -> None:
        self.languages = list(samples)
        room = min(DICTIONARY_BYTES, ALL_DICTIONARIES_BYTES // max(1, len(samples)))
        self.contents = [" ".join(texts).encode()[:room] for texts in samples.values()]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.contents:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            search = zstandard.ZstdCompressionParameters(**_SEARCH)
            known.precompute_compress(compression_params=search)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=search))
        return made

    def classify(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, float]]:
        """Language, confidence from 0 to 1, and lead over the runner-up, for texts reduced to letters."""
        compressors = self.compressors()
        # Compressed alone, a very short text is stored as it is; after a shared
        # opening, the dictionaries' matches count from the first word on.
        opening = b" " * 64
        for text in texts:
            if not text or text.isspace() or not compressors:
                yield UNKNOWN, 0.0, 0.0
                continue
            pieces = [opening + text[i: i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], dtype=float)
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            lead = float((others.min() - sizes[best]) / others.min()) if len(others) else 1.0
            # Saved bytes read as evidence: one byte is worth a factor of e.
            odds = np.exp(np.maximum(sizes[best] - sizes, -700.0))
            yield self.languages[best], float(1.0 / odds.sum()), lead


def language_of(text: str, classifier: CompressionClassifier, least_lead: float = LEAST_LEAD) -> Column:
    """``lang_pred``, ``score`` and ``rejected`` of a text column, as one struct.

    A null text or one without any letter gives ``und`` with score 0 and is
    rejected, and so is every text if no language was learned.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = list(classifier.classify(batch.to_pylist()))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                    pa.array([x[0] == UNKNOWN or x[2] < least_lead for x in found], pa.bool_()),
                ],
                names=["lang_pred", "score", "rejected"],
            )

    return predict(letters(text))


def keep_identified(docs: DataFrame, classifier: CompressionClassifier, text: str = "text") -> DataFrame:
    """The documents whose language is not rejected, with their own columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), language_of(text, classifier).alias("found"))
    return rows.where("not found.rejected").select("row.*")


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> CompressionClassifier:
    """Dictionaries from the labelled documents outside the held-out fold."""
    return CompressionClassifier(sample_texts(docs.where(fold_of(doc_id, _FOLDS) != _HELD_OUT), doc_id, text, lang))


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir)
    found = docs.select("doc_id", language_of("text", learn_languages(docs)).alias("found"))
    return found.select("doc_id", (fold_of("doc_id", _FOLDS) == _HELD_OUT).alias("held_out"), "found.*")
