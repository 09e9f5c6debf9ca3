"""Collocations: words that stand together far more often than their frequencies explain.

Phrases of up to three words are counted with weighted acyclic automata. Each
block of texts gives one count transducer per range of prefixes: the arcs of
its first two words carry the count of the pair and lead to a state whose arcs
carry the counts of the third words. Pairs that go on alike share a state, which
most rare ones do. The transducers of a range come together in one task, where
their union adds up the weights; only phrases that are frequent enough go on.

A phrase's parts are looked up by composition: the relation of phrases and
parts is joined with that of phrases and counts, on the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.config import storage_root
from encore.llm.documents import read_table, slices, whole_text
from encore.llm.shingles import mix, word_hashes
from encore.llm.words import coded_words, picked, text_bytes

LEAST_COUNT = 10
#: Share of a phrase's occurrences, in percent, from which a longer phrase stands for it.
ABSORBED = 50
BEST = 2000

#: Bytes of text whose phrases one transducer and one range of prefixes hold; bounds the memory of a task.
_BLOCK = 8 << 20
#: Parts in which a language's phrases are ranked before the best of each are ranked together.
_RANKING_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[*b" \t"]] = True
_LOW = np.int64(0xFFFFFFFF)


def words_and_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of the texts as numbers, the piece each one stands in, and the distinct words that the numbers mean.

    A to Z are in lower case. Pieces end at punctuation, line breaks and the ends of texts.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    codes, first, words = coded_words(data, offsets[:-1], ~_BETWEEN[data])
    breaks = np.flatnonzero(_ENDS_PIECE[data])
    return codes, np.searchsorted(breaks, first) + np.searchsorted(offsets[:-1], first, side="right"), words


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each key among them, and the sums of their weights."""
    distinct, which = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(sums, which, weights)
    return distinct, which, sums


class CountTransducer(NamedTuple):
    """Counts of phrases of up to three words.

    ``pairs`` are the first two words (``first << 32 | second``, numbers of
    ``words``) in order, with their ``weights`` and the ``states`` they lead to.
    State ``s`` has ``fans[s]`` arcs, whose words and weights follow those of the
    states before it. The empty word fills up shorter phrases; on its own it
    stands for all words.
    """

    words: pa.Array
    pairs: np.ndarray
    weights: np.ndarray
    states: np.ndarray
    fans: np.ndarray
    thirds: np.ndarray
    third_weights: np.ndarray

    def arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase of three words, the place of its pair and that of its last arc."""
        fans = self.fans[self.states]
        return np.repeat(np.arange(len(self.pairs)), fans), picked((np.cumsum(self.fans) - self.fans)[self.states], fans)


def _minimal(words: pa.Array, pairs: np.ndarray, weights: np.ndarray, fans: np.ndarray, thirds: np.ndarray, third_weights: np.ndarray) -> CountTransducer:
    """A transducer from sorted phrases: only the words in use, and one state for all pairs that go on alike."""
    used, places = np.unique(np.concatenate([pairs >> 32, pairs & _LOW, thirds]), return_inverse=True)
    first, second, thirds = np.split(places, [len(pairs), 2 * len(pairs)])
    codes = np.append(np.uint64(0), np.cumsum(mix((thirds << 32 | third_weights).astype(np.uint64) + np.uint64(1)), dtype=np.uint64))
    ends = np.cumsum(fans)
    _, examples, states = np.unique(codes[ends] - codes[ends - fans], return_index=True, return_inverse=True)
    kept = picked((ends - fans)[examples], fans[examples])
    return CountTransducer(words.take(pa.array(used)), first << 32 | second, weights, states, fans[examples], thirds[kept], third_weights[kept])


def count_phrases(texts: pa.Array, ranges: int) -> Iterator[tuple[int, CountTransducer]]:
    """The phrases of some texts as one transducer for each range of prefixes that occurs."""
    codes, pieces, words = words_and_pieces(texts)
    if not len(codes):
        return
    empty, words = len(words), pa.concat_arrays([words, pa.array([""], words.type)])
    joined = pieces[1:] == pieces[:-1]
    found, which, weights = np.unique((codes[:-1] << 32 | codes[1:])[joined], return_inverse=True, return_counts=True)
    pair_at = np.zeros(len(joined), dtype=np.int64)
    pair_at[joined] = which
    longer = joined[:-1] & joined[1:]
    triples, triple_weights = np.unique((pair_at[:-1] << 32 | codes[2:])[longer], return_counts=True)
    fans = np.bincount(triples >> 32, minlength=len(found))
    starts = np.cumsum(fans) - fans
    # Single words and the number of all words join the pairs; nothing follows them.
    alone = np.arange(empty + 1) << 32 | empty
    counts = np.append(np.bincount(codes, minlength=empty), len(codes))
    pairs, weights = np.concatenate([found, alone]), np.concatenate([weights, counts])
    fans, starts = (np.append(x, np.zeros(empty + 1, dtype=np.int64)) for x in (fans, starts))

    letters, offsets = text_bytes(words)
    hashes = np.zeros(len(words), dtype=np.uint64)
    hashes[np.diff(offsets) > 0] = word_hashes(letters, offsets)[0]
    prefix = mix(hashes[pairs >> 32] + mix(hashes[pairs & _LOW] + np.uint64(1))) >> np.uint64(32)
    part = (prefix * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((pairs, part))
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for own in np.split(order, cuts):
        arcs = picked(starts[own], fans[own])
        yield int(part[own[0]]), _minimal(words, pairs[own], weights[own], fans[own], triples[arcs] & _LOW, triple_weights[arcs])


def united(transducers: list[CountTransducer], least: int) -> tuple[list[str], list[int]]:
    """The phrases whose weights add up to ``least`` or more, words joined by spaces, with their sums."""
    vocabulary = pa.concat_arrays([t.words for t in transducers]).dictionary_encode()
    numbers = np.split(vocabulary.indices.to_numpy().astype(np.int64), np.cumsum([len(t.words) for t in transducers])[:-1])
    renamed = [own[t.pairs >> 32] << 32 | own[t.pairs & _LOW] for t, own in zip(transducers, numbers)]
    pairs, which, weights = _summed(np.concatenate(renamed), np.concatenate([t.weights for t in transducers]))
    longer, longer_weights = [], []
    for t, own, places in zip(transducers, numbers, np.split(which, np.cumsum([len(t.pairs) for t in transducers])[:-1])):
        owners, arcs = t.arcs()
        # A phrase is never more frequent than its beginning.
        open_pairs = weights[places[owners]] >= least
        owners, arcs = owners[open_pairs], arcs[open_pairs]
        longer.append(places[owners] << 32 | own[t.thirds[arcs]])
        longer_weights.append(t.third_weights[arcs])
    triples, _, triple_weights = _summed(np.concatenate(longer), np.concatenate(longer_weights))
    pairs_kept, triples_kept = np.flatnonzero(weights >= least), np.flatnonzero(triple_weights >= least)
    word = vocabulary.dictionary.to_numpy(zero_copy_only=False)
    spell = lambda pair: f"{word[pair >> 32]} {word[pair & 0xFFFFFFFF]}".rstrip(" ")
    phrases = [spell(p) for p in pairs[pairs_kept].tolist()]
    phrases += [f"{spell(pairs[t >> 32].item())} {word[t & 0xFFFFFFFF]}" for t in triples[triples_kept].tolist()]
    return phrases, np.concatenate([weights[pairs_kept], triple_weights[triples_kept]]).tolist()


#: A transducer as a row: words one to a line, numbers in 32 bits, of which a block of text never needs more.
_TRANSDUCER = "words string, firsts array<int>, seconds array<int>, weights array<int>, states array<int>, fans array<int>, thirds array<int>, third_weights array<int>"


def _transducer_rows(ranges: int):
    names = ["lang", "part", *[column.split()[0] for column in _TRANSDUCER.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BLOCK):
            for lang in batch.column(0).unique():
                texts = batch.filter(pa.compute.equal(batch.column(0), lang)).column(1)
                for part, transducer in count_phrases(texts, ranges):
                    numbers = [transducer.pairs >> 32, transducer.pairs & _LOW, *transducer[2:]]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x.astype(np.int32))) for x in numbers]
                    words = pa.array(["\n".join(transducer.words.to_numpy(zero_copy_only=False))])
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([part], pa.int32()), words, *lists], names=names)

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of one to three words that occur ``least`` times or more.

    The empty phrase counts all words of a language. A null language reads ``und``.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), whole_text(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, size // _BLOCK)

    def unite(table: pa.Table) -> pa.Table:
        transducers = []
        for batch in table.select(range(2, table.num_columns)).to_batches():
            for k in range(batch.num_rows):
                firsts, seconds, *others = [c[k].values.to_numpy().astype(np.int64) for c in batch.columns[1:]]
                words = pa.array(batch.column(0)[k].as_py().split("\n"), pa.large_string())
                transducers.append(CountTransducer(words, firsts << 32 | seconds, *others))
        phrases, counts = united(transducers, least)
        langs = pa.array([table.column("lang")[0].as_py()] * len(phrases), pa.string())
        return pa.table({"lang": langs, "phrase": pa.array(phrases, pa.string()), "count": pa.array(counts, pa.int64())})

    transducers = rows.mapInArrow(_transducer_rows(ranges), f"lang string, part int, {_TRANSDUCER}")
    return transducers.groupBy("lang", "part").applyInArrow(unite, "lang string, phrase string, count long")


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, absorbed: int = ABSORBED, best: int = BEST, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The phrases of two and three words that hold together best, per language.

    A phrase cut into two parts scores ``1000000 * a * a / (l * r)``, rounded
    down, with the counts of the phrase and of the parts; its weakest cut counts,
    of equal ones the first. Phrases that stand mostly inside a longer one (its
    count is ``absorbed`` percent of theirs or more) are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. Null texts count as empty; rows are counted
    each time, and other columns are ignored. No rows give no phrases.
    """
    storage_root(docs.sparkSession)
    counts = phrase_counts(docs, least, text, lang).checkpoint()
    split = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), split.alias("_words")).where(F.size("_words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("k")
    joined = lambda start, size: F.array_join(F.slice("_words", start, size), " ")
    cuts = phrases.select("*", cut).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("_left"), joined(F.col("k") + 1, F.size("_words") - F.col("k")).alias("_right")
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"])
    exact = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1_000_000) * exact[0] * exact[0], exact[1] * exact[2]))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))

    inner = F.explode(F.array(joined(F.lit(1), F.lit(2)), joined(F.lit(2), F.lit(2)))).alias("phrase")
    longer = phrases.where(F.size("_words") > 2).select("lang", F.col("a").alias("_longer"), inner)
    longer = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("_longer") >= absorbed * F.col("a"), F.lit(False)))

    order = [F.desc("_cut.score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_PARTS))).orderBy(*order)
    leading = kept.withColumn("_place", F.row_number().over(some)).where(F.col("_place") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language in all documents of a folder."""
    return collocations(read_table(spark, tables_dir))
