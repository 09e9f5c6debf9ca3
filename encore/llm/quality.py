"""Text quality scores: a kernel ridge classifier on document statistics.

Every text is described by a few statistics of its characters, words and
lines. Random Fourier features approximate a Gaussian kernel over them, so a
linear ridge fit on the features is a kernel fit. Its normal equations are
sums over documents: each partition sums its own, and Spark adds them up. The
raw scores are then calibrated by isotonic regression on labelled documents
that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import storage_root
from encore.llm.documents import fold_of, read_table, slices, whole_text
from encore.llm.shingles import word_hashes

#: Random features, width of the kernel in standard deviations, and ridge strength per document.
FEATURES, KERNEL_WIDTH, RIDGE = 160, 4.0, 1e-3
#: A document counts as good from this score on.
THRESHOLD = 0.3

_SEED = 20
_FOLDS, _HELD_OUT, _CALIBRATION = 5, 0, 4
_BINS = 2000


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, dtype=np.uint8)
    groups = (range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), b" \t\r", b"\n", b".,", b"!?", b"|",
              b"#$%&*@^~=+<>{}[]\\_/", b"'\"();:-`", range(0xC0, 0x100), range(0x80, 0xC0))
    for kind, members in enumerate(groups, 1):
        kinds[list(members)] = kind
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
STATISTICS = _N_KINDS + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for every text; zeros for an empty one."""
    encoded = [t.encode() for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded], dtype=np.int64)])
    words, counts = word_hashes(np.frombuffer(b"".join(encoded), dtype=np.uint8), offsets)
    result, at = np.zeros((len(encoded), STATISTICS)), 0
    for row, data, count in zip(result, encoded, counts.tolist()):
        own, at = words[at: at + count], at + count
        if not count:
            continue
        kinds = np.bincount(_KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=_N_KINDS)
        lines = [line for line in data.split(b"\n") if line]
        pairs = own[1:] + own[:-1] * np.uint64(3)
        row[:_N_KINDS] = np.sqrt(kinds / len(data))
        row[_N_KINDS:] = (
            np.log1p(len(data)),
            np.log(len(data) / count),
            len(np.unique(own)) / count ** 0.9,
            len(np.unique(pairs)) / max(1, len(pairs)),
            len(set(lines)) / len(lines),
            np.log(len(data) / len(lines)),
        )
    return result


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` (an array) of every whole text; null counts as empty."""

    @F.arrow_udf("array<double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
            values = np.concatenate([text_statistics(p.column(0)) for p in parts] or [np.zeros((0, STATISTICS))])
            offsets = np.arange(0, values.size + 1, STATISTICS, dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    return docs.select(F.col(doc_id).alias("doc_id"), of(whole_text(text)).alias("stats"))


class QualityModel(NamedTuple):
    """Standardisation, random projection, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.projection + self.phase)
        return np.hstack([waves * np.sqrt(2 / len(self.phase)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def _sum_equations(model: QualityModel):
    """Each partition's part of the normal equations, one row per feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.hstack([x, batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
        offsets = np.arange(0, total.size + 1, FEATURES + 2, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(FEATURES + 1), pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(total.ravel()))],
            names=["feature", "sums"],
        )

    return run


def isotonic_steps(values: np.ndarray, totals: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing rates closest to the observed ones."""
    blocks: list[list[float]] = []
    for value, total, positive in zip(values, totals, positives):
        blocks.append([value, value, total, positive])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, high, total_, positive_ = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + total_, blocks[-1][3] + positive_]
    knots = np.array([x for b in blocks for x in (b[0], b[1])])
    # One imaginary document of each kind keeps rates off 0 and 1, so ranks survive at the ends.
    levels = np.array([(b[3] + 0.5) / (b[2] + 1) for b in blocks for _ in (0, 1)])
    return knots, np.maximum.accumulate(levels)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``stats``, ``label`` (0 or 1) and ``calibrate`` (held back for calibration).

    Without any labelled row every score is 0.5.
    """
    random = np.random.default_rng(_SEED)
    blank = QualityModel(
        np.zeros(STATISTICS), np.ones(STATISTICS), random.normal(size=(STATISTICS, FEATURES)) / KERNEL_WIDTH,
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5),
    )
    at = [F.col("stats")[k] for k in range(STATISTICS)]
    moments = labelled.agg(F.count(F.lit(1)), *[F.avg(x) for x in at], *[F.stddev_pop(x) for x in at]).first()
    if not moments[0]:
        return blank
    mean, scale = np.array(moments[1: STATISTICS + 1]), np.array(moments[STATISTICS + 1:])
    model = blank._replace(mean=mean, scale=np.where(scale > 1e-9, scale, 1.0))
    parts = labelled.where("not calibrate").select("stats", F.col("label").cast("double")).mapInArrow(
        _sum_equations(model), "feature int, sums array<double>"
    )
    sums = parts.groupBy("feature").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(FEATURES + 2)]).alias("sums"))
    table = np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["feature"])])
    left, right = table[:, :-1], table[:, -1]
    ridge = np.eye(len(left)) * (RIDGE * max(1.0, left[-1, -1]))
    ridge[-1, -1] = 1e-9
    model = model._replace(weights=np.linalg.solve(left + ridge, right))

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(stats)))

    # Raw scores lie around 0 to 1; equal bins keep the calibration table bounded.
    place = F.round(F.least(F.greatest(raw("stats"), F.lit(-1.0)), F.lit(2.0)) * _BINS)
    bins = labelled.where("calibrate").groupBy(place.alias("bin")).agg(F.count(F.lit(1)), F.sum("label")).collect()
    if not bins:
        return model._replace(knots=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    values, totals, positives = np.array(sorted(bins), dtype=float).T
    knots, levels = isotonic_steps(values / _BINS, totals, positives)
    return model._replace(knots=knots, levels=levels)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) to rows with ``stats``."""

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(values)))

    return stats.withColumn("score", score("stats"))


def quality_scores(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Score every document, learning from the labelled ones outside the held-out fold.

    Columns: ``doc_id``, ``held_out``, ``score`` and ``predicted``. Texts are read
    once: their statistics are stored and serve both fitting and scoring. Null
    labels are skipped; rows that repeat an id are scored alike; an empty
    text gets the score of its all-zero statistics.
    """
    storage_root(docs.sparkSession)
    stats = document_statistics(docs, doc_id, text).checkpoint()
    fold = fold_of("doc_id", _FOLDS)
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    labelled = stats.where(fold != _HELD_OUT).join(known, "doc_id").withColumn("calibrate", fold == _CALIBRATION)
    scored = score_quality(stats, fit_quality(labelled.select("stats", "label", "calibrate")))
    return scored.select(
        "doc_id", (fold == _HELD_OUT).alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted")
    )


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents of a folder, learned from its ``labels`` table."""
    return quality_scores(read_table(spark, tables_dir), read_table(spark, tables_dir, "labels"))
