"""Token ids as flat binary files with document offsets.

Documents are ordered by id and written in shards, one per range of ids:

- ``<shard>.bin``: the ids of all documents, one after the other, as
  little-endian unsigned integers of 16 bits if all ids fit, else of 32; the
  shard's name ends in ``u2`` or ``u4`` accordingly;
- ``<shard>.idx``: where each document starts, and where the last one ends, as
  little-endian unsigned 64-bit integers counted from the shard's start;
- ``<shard>.doc``: the document ids, as an Arrow file.

A shard's place in the whole corpus is the sum of the tokens before it. These
bases come from the shards' totals, so no document is moved or counted twice.
A task writes files under names of its own and reports them when they are
complete; files of a failed or repeated attempt are never referred to.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import fresh_path
from encore.llm.documents import read_table, slices, tokenizer_file, whole_text
from encore.llm.words import coded_words, picked, text_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1

#: Words that a worker process remembers; beyond it the memory of words starts anew.
MOST_KNOWN_WORDS = 1_000_000

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[*b" \t\n\x0b\x0c\r"]] = False
_MARK = np.zeros(256, dtype=bool)
_MARK[[*b".,;:!?"]] = True
_ALNUM = np.array([chr(k).isalnum() and k < 128 for k in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SHARD = "place int, shard string, n_docs long, n_tokens long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    for scheme in ("s3a://", "s3n://"):
        # Hadoop's names for what is s3:// elsewhere.
        folder = f"s3://{folder.removeprefix(scheme)}" if folder.startswith(scheme) else folder
    return fs.FileSystem.from_uri(folder)


def _kept_words(key: tuple) -> dict[str, bytes]:
    """A dictionary that lives as long as the worker process and serves one vocabulary at a time.

    The code of this package is sent to the tasks and loaded anew for each, so
    its own global values would be empty at the start of every task.
    """
    kept = sys.modules.setdefault("encore_kept_words", ModuleType("encore_kept_words")).__dict__
    if kept.get("key") != key:
        kept.update(key=key, words={})
    return kept["words"]


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    For vocabularies whose splitting rule never joins text across ASCII white
    space, nor ASCII letters and figures with a following mark (``.,;:!?``); the
    library encodes what lies between. If the vocabulary ignores case, words
    that differ only in that are one, too.
    """

    def __init__(self, vocabulary: bytes, end_id: int = END_ID) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        highest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.width = "u2" if max(highest, end_id) < 1 << 16 else "u4"
        self.known = _kept_words((zlib.crc32(vocabulary), len(vocabulary), self.width))
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            # Encoded as one text that is already split: the library then makes one result for all, not one a word.
            part = words[start: start + 10_000]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, dtype=f"<{self.width}").tobytes()
            stops = np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(part) + 1)) * int(self.width[1])
            self.known.update((word, ids[a:b]) for word, a, b in zip(part, stops.tolist(), stops[1:].tolist()))

    def encode(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, each with the id ``end``, and the number of ids of each.

        Ids are little-endian unsigned integers of the tokenizer's ``width``.
        """
        data, offsets = text_bytes(texts)
        if self.ignores_case:
            lower = _LOWER[data]
            # Special tokens do mind the case: where one may stand, letters stay as they are.
            content = lower.tobytes()
            data = data if any(token in content for token in self.special) else lower
        cut = _MARK[data]
        cut[1:] &= _ALNUM[data[:-1]]
        cut[:1] = False
        codes, first, words = coded_words(data, offsets[:-1], _IN_WORD[data], cut)
        if len(self.known) > MOST_KNOWN_WORDS:
            self.known.clear()
        words = words.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in words if word not in self.known])
        # One more entry, the end of a text, follows the last word of each.
        entries = [*map(self.known.__getitem__, words), end]
        sizes = np.array([len(e) for e in entries], dtype=np.int64) // int(self.width[1])
        last = np.searchsorted(first, offsets[1:])
        codes = np.insert(codes, last, len(words))
        ids = np.frombuffer(b"".join(entries), dtype=f"<{self.width}")
        stops = np.append(0, np.cumsum(sizes[codes]))[last + np.arange(1, len(last) + 1)]
        return ids[picked((np.cumsum(sizes) - sizes)[codes], sizes[codes])], np.diff(stops, prepend=0)


def _write_shard(vocabulary: bytes, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary, end_id)
        system, path = open_folder(folder)
        shard, end = f"tokens-{uuid.uuid4().hex}-{tokenizer.width}", np.array([end_id], dtype=f"<{tokenizer.width}").tobytes()
        system.create_dir(path, recursive=True)
        n_docs = n_tokens = 0
        names = None
        with system.open_output_stream(f"{path}/{shard}.bin") as ids, system.open_output_stream(f"{path}/{shard}.idx") as offsets:
            offsets.write(np.zeros(1, dtype="<u8").tobytes())
            for batch in slices(batches):
                if names is None:
                    schema = pa.schema([pa.field("doc_id", batch.schema.field(0).type)])
                    names = pa.ipc.new_file(system.open_output_stream(f"{path}/{shard}.doc"), schema)
                encoded, counts = tokenizer.encode(batch.column(1), end)
                ids.write(encoded.tobytes())
                stops = n_tokens + np.cumsum(counts)
                offsets.write(stops.astype("<u8").tobytes())
                names.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], schema=schema))
                n_docs, n_tokens = n_docs + len(counts), int(stops[-1])
        if names is not None:
            names.close()
            place = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [{"place": place, "shard": shard, "n_docs": n_docs, "n_tokens": n_tokens}],
                schema=pa.schema([("place", pa.int32()), ("shard", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
            )

    return run


def write_token_files(
    docs: DataFrame, vocabulary: bytes, folder: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> list[tuple[str, int, int]]:
    """Encode all documents into shards; returns each shard's name, base and length, in order.

    ``folder`` must be shared by all executors. A null text counts as empty
    and has only the end id. Null ids come first; rows that repeat an id are
    written each time, next to each other. An empty table gives no shard.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One small row per task.
    shards = sorted(ordered.mapInArrow(_write_shard(vocabulary, folder, end_id), _SHARD).collect())
    bases = accumulate((s["n_tokens"] for s in shards), initial=0)
    return [(s["shard"], base, s["n_tokens"]) for s, base in zip(shards, bases)]


def read_shard(folder: str, shard: str) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray]:
    """Ids, document offsets and document ids of a shard; memory-mapped where the folder is a local path."""
    system, path = open_folder(folder)
    local = isinstance(system, fs.LocalFileSystem)

    def numbers(kind: str, dtype: str) -> np.ndarray:
        if local:
            return np.memmap(f"{path}/{shard}.{kind}", dtype=dtype, mode="r")
        with system.open_input_file(f"{path}/{shard}.{kind}") as file:
            return np.frombuffer(file.read_buffer(), dtype=dtype)

    with system.open_input_file(f"{path}/{shard}.doc") as file:
        names = pa.ipc.open_file(file).read_all().column(0)
    return numbers("bin", f"<{shard[-2:]}"), numbers("idx", "<u8"), names


def _read_shards(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, names = read_shard(folder, row["shard"])
                for start in range(0, len(names), 10_000):
                    stops = offsets[start: start + 10_001].tolist()
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(stops, stops[1:])]
                    begins = np.array(stops[:-1], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            names.slice(start, 10_000).combine_chunks(),
                            pa.array(begins + row["base"]),
                            pa.array(np.diff(np.array(stops, dtype=np.int64))),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return run


def read_token_files(spark: SparkSession, folder: str, shards: list[tuple[str, int, int]], id_type: str = "bigint") -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids in 32 bits)."""
    listed = spark.createDataFrame(shards, "shard string, base long, length long").repartition(max(1, len(shards)))
    return listed.mapInArrow(_read_shards(folder), f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents of a folder and list what they hold."""
    docs, folder = read_table(spark, tables_dir), fresh_path(spark, "token_files")
    shards = write_token_files(docs, tokenizer_file(VOCABULARY_FILE, tokenizer_dir), folder)
    return read_token_files(spark, folder, shards, docs.schema["doc_id"].dataType.simpleString())
