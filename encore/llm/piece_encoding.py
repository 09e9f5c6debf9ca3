"""Byte-pair encoding by a table of last tokens, and decoding.

Every prefix of a text has exactly one encoding, so it is enough to know each
prefix's last token. An Aho-Corasick automaton over the vocabulary lists the
tokens that end at a position; the right one is the only token that may stand
after the last token of the prefix before it. Two tokens may stand together
when encoding their joined text by merges gives just these two back. The ids
are then read off the table from the end.

White space is written as U+2581, and no token has that sign after another
character. Encoding therefore falls apart into words, and a word is worked out
only the first time a task meets it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.documents import read_table, slices, tokenizer_file, whole_text

MODEL_FILE = "piece_bpe_32k.model"

#: Words kept per task; beyond it the memory of words starts anew.
MOST_KNOWN_WORDS = 250_000

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]*")


class Piece(NamedTuple):
    """One vocabulary entry: its text, merge priority and kind."""

    text: str
    score: float
    kind: str


def read_pieces(model: bytes) -> list[Piece]:
    """The vocabulary of a SentencePiece model file, in id order."""
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    kinds = (("unknown", known.is_unknown), ("control", known.is_control), ("byte", known.is_byte), ("unused", known.is_unused))
    return [
        Piece(known.id_to_piece(i), known.get_score(i), next((kind for kind, test in kinds if test(i)), "normal"))
        for i in range(known.get_piece_size())
    ]


class PieceEncoder:
    """Encodes and decodes text with a byte-pair vocabulary that falls back to bytes.

    Expects a model without text normalisation that puts one space before a
    text and keeps all white space. Learning each token's last merge takes
    seconds, so jobs build an encoder once and send it to the tasks.
    """

    def __init__(self, pieces: list[Piece]) -> None:
        self.texts = [p.text for p in pieces]
        self.ids = {p.text: i for i, p in enumerate(pieces) if p.kind == "normal"}
        self.byte_ids = {int(p.text[3:5], 16): i for i, p in enumerate(pieces) if p.kind == "byte"}
        self.sizes = [len(p.text) for p in pieces]
        #: What a token stands for in decoded text.
        self.surfaces = [b"" if p.kind == "control" else p.text.replace(_SPACE, " ").encode() for p in pieces]
        for byte, i in self.byte_ids.items():
            self.surfaces[i] = bytes([byte])
        #: When a token is made by merging; characters are there from the start.
        self.order = [-p.score if len(p.text) > 1 else float("-inf") for p in pieces]
        #: The two tokens whose merge makes a token. Tokens that merging never makes are left out.
        self.halves: dict[int, tuple[int, int]] = {}
        for text, i in self.ids.items():
            parts = self.merge(text, until=2)
            if len(parts) == 2 and all(part in self.ids for part in parts):
                self.halves[i] = (self.ids[parts[0]], self.ids[parts[1]])
        self._prepare()

    def _prepare(self) -> None:
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, i in self.ids.items():
            if len(text) == 1 or i in self.halves:
                self.matches.add_word(text, i)
        self.matches.make_automaton()
        self.compatible: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("matches", "compatible")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Encode literally: join the earliest pair, leftmost first, while more than ``until`` parts are left."""
        parts = list(text)
        while len(parts) > until:
            joined = [(self.order[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not joined:
                break
            at = min(joined)[1]
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before the merges that make the two tokens.

        Undoes those merges from the latest to the earliest. While the tokens
        at the border are ``left`` and ``right``, they must not join before the
        merge undone last; at equal times the one further left goes first.
        """
        limit, wins_tie = float("inf"), True
        while True:
            across = self.ids.get(self.texts[left] + self.texts[right])
            if across is not None:
                at = self.order[across]
                if at < limit or at == limit and wins_tie:
                    return False
            made_left, made_right = self.order[left], self.order[right]
            if made_left == made_right == float("-inf"):
                return True
            if made_left > made_right:
                limit, wins_tie, left = made_left, False, self.halves[left][1]
            else:
                limit, wins_tie, right = made_right, True, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word; a character outside the vocabulary becomes its bytes."""
        # last[k] and size[k]: the last token of the word's first k characters.
        last, size = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        compatible, sizes = self.compatible, self.sizes
        for end, token in self.matches.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            length = sizes[token]
            before = last[end - length] if end > length else -1
            if before >= 0:
                pair = before << 24 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= 1 << 18:
                        compatible.clear()
                    fits = compatible[pair] = self._stay_apart(before, token)
                if not fits:
                    continue
            last[end], size[end] = token, length
        ids, end = [], len(word)
        while end:
            token = last[end]
            if token >= 0:
                ids.append(token)
            else:
                ids.extend([self.byte_ids[b] for b in reversed(word[end - 1].encode())])
            end -= size[end]
        ids.reverse()
        return ids

    @staticmethod
    def words(text: str) -> list[str]:
        """White space and the word after it, for a text with its leading space added."""
        return _WORD.findall(_SPACE + text.replace(" ", _SPACE))[:-1] if text else []

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(word)]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The UTF-8 bytes of a sequence of ids, white space restored."""
        return b"".join([self.surfaces[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space put before it."""
        return self.decode_bytes(ids).removeprefix(b" ").decode("utf-8", "replace")


def _encode_rows(encoder: PieceEncoder, keep_ids: bool):
    """The task function: count, digests and, if wanted, the ids of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, bytes, bytes]] = {}
        written = [str(i).encode() for i in range(len(encoder.texts))]
        for batch in slices(batches):
            texts = [encoder.words(text) for text in batch.column(1).to_pylist()]
            if len(known) > MOST_KNOWN_WORDS:
                known.clear()
            for word in {word for words in texts for word in words if word not in known}:
                ids = encoder.encode_word(word)
                known[word] = (len(ids), b",".join([written[i] for i in ids]), encoder.decode_bytes(ids))
            rows = []
            for words in texts:
                entries = [known[word] for word in words]
                listed = b",".join([e[1] for e in entries])
                decoded = b"".join([e[2] for e in entries])[1:].decode("utf-8", "replace")
                rows.append((
                    sum([e[0] for e in entries]),
                    hashlib.sha256(listed).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest(),
                    [int(i) for i in listed.split(b",")] if keep_ids and listed else [],
                    decoded if keep_ids else None,
                ))
            columns = list(zip(*rows)) or [()] * 5
            arrays = [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                arrays += [pa.array(columns[3], pa.list_(pa.int32())), pa.array(columns[4], pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def encode_pieces(
    docs: DataFrame, encoder: PieceEncoder, keep_ids: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it again.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas), ``decoded_sha256`` (of the decoded text in UTF-8) and,
    with ``keep_ids``, ``ids`` and ``decoded``. A null or empty text has no
    ids. One row per input row, repeated ones too; other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>, decoded string"
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    return rows.mapInArrow(_encode_rows(encoder, keep_ids), schema)


def encode_pieces_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents of a folder."""
    encoder = PieceEncoder(read_pieces(tokenizer_file(MODEL_FILE, tokenizer_dir)))
    return encode_pieces(read_table(spark, tables_dir), encoder)
