"""Token counts of a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary entries that end at each
character. Dynamic programming keeps, for every prefix, the best sum of
scores and the number of pieces behind it. The rules for ties are those of
the usual unigram tokenizer: going through start positions from the left, a
later candidate replaces an earlier one only with a higher score, so of equal
ways the one whose last piece is longest wins. A character that no entry
covers counts as unknown, at the lowest score less a penalty, and as one piece
for each of its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.documents import read_table, slices, tokenizer_file, whole_text
from encore.llm.piece_encoding import MODEL_FILE, PieceEncoder, read_pieces

UNKNOWN_PENALTY = 10.0

#: Words whose counts a task remembers; beyond it the memory starts anew.
MOST_KNOWN_WORDS = 1_000_000


class UnigramCounter:
    """Counts the pieces of the best segmentation under a unigram vocabulary.

    No entry may hold the space sign U+2581 after another character, so that
    words can be counted apart.
    """

    def __init__(self, scores: Iterable[tuple[str, float]]) -> None:
        self.scores = dict(scores)
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._prepare()

    def _prepare(self) -> None:
        self.matches = ahocorasick.Automaton()
        for text, score in self.scores.items():
            self.matches.add_word(text, (len(text), score))
        self.matches.make_automaton()

    def __getstate__(self) -> dict:
        return {"scores": self.scores, "unknown": self.unknown}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of a word."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, entry in self.matches.iter(word):
            ending[end].append(entry)
        best, pieces = [0.0], [0]
        for end, entries in enumerate(ending, 1):
            # Longest entries come first, which is the order of their starts.
            top, count = None, 0
            for length, score in entries:
                total = best[end - length] + score
                if top is None or total > top:
                    top, count = total, pieces[end - length] + 1
            if not entries or entries[-1][0] > 1:
                total = best[-1] + self.unknown
                if top is None or total > top:
                    top, count = total, pieces[-1] + len(word[end - 1].encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]


def _count_rows(counter: UnigramCounter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in slices(batches):
            counts = []
            if len(known) > MOST_KNOWN_WORDS:
                known.clear()
            for text in batch.column(1).to_pylist():
                words = PieceEncoder.words(text)
                for word in words:
                    if word not in known:
                        known[word] = counter.count_word(word)
                counts.append(sum([known[word] for word in words]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, counter: UnigramCounter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text.

    A null or empty text has no tokens. One row per input row, repeated ones
    too; other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    return rows.mapInArrow(_count_rows(counter), f"doc_id {id_type}, n_tokens long")


def count_tokens_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with a vocabulary file's pieces and scores read as a unigram vocabulary."""
    pieces = read_pieces(tokenizer_file(MODEL_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, tables_dir), UnigramCounter((p.text, p.score) for p in pieces if p.kind == "normal"))
