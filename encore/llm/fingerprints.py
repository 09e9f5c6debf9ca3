"""Document fingerprints from content-defined chunks.

A rolling gear hash over the UTF-8 bytes sets the chunk borders, so an edit
moves only the borders near it. Cutting is normalised: a stricter condition
holds before the usual chunk size and a looser one after it. The fingerprint
is the set of chunk digests with their lengths; the share of a text's length
whose chunks also occur in another text measures how far it is contained there.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.documents import read_table, slices, whole_text
from encore.llm.shingles import mix

SMALLEST, USUAL, LARGEST = 24, 64, 512
#: The hash's leading bits that must be zero at a border, before and after the usual size.
_STRICT, _LOOSE = np.uint16(0xFC00), np.uint16(0xF000)

#: Bytes of text in a range of ids, and the most ranges, whose ends pass through the driver.
_RANGE_BYTES, _MOST_RANGES = 16 << 20, 100_000

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def chunk_borders(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of a byte string."""
    if len(data) <= SMALLEST:
        return [len(data)] if data else []
    # The hash at a byte adds the codes of the last 16 bytes, each shifted by
    # its distance; doubling the span four times gives all positions at once.
    gear = _GEAR[np.frombuffer(data, dtype=np.uint8)]
    for span in (1, 2, 4, 8):
        longer = gear.copy()
        longer[span:] += gear[:-span] << np.uint16(span)
        gear = longer
    loose = np.flatnonzero((gear & _LOOSE) == 0) + 1
    strict = loose[(gear[loose - 1] & _STRICT) == 0].tolist()
    loose = loose.tolist()
    ends, start, size = [], 0, len(data)
    while size - start > SMALLEST:
        k = bisect_left(strict, start + SMALLEST)
        end = strict[k] if k < len(strict) else size
        if end > start + USUAL:
            k = bisect_left(loose, start + USUAL)
            end = min(loose[k] if k < len(loose) else size, start + LARGEST)
        end = min(end, size)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str) -> dict[str, int]:
    """Digest and length in bytes of each distinct chunk."""
    data, start, chunks = text.encode(), 0, {}
    for end in chunk_borders(data):
        chunk = data[start:end]
        chunks[xxhash.xxh3_64_hexdigest(chunk)] = len(chunk)
        start = end
    return chunks


def written(chunks: dict[str, int]) -> str:
    """A fingerprint as text: ``digest:length`` entries in order of digest."""
    return ",".join([f"{digest}:{chunks[digest]}" for digest in sorted(chunks)])


def containment(chunks: dict[str, int], other: dict[str, int]) -> float:
    """The share of a fingerprint's length that another one holds; an empty text is contained only in an empty one."""
    total = sum(chunks.values())
    if not total:
        return float(not other)
    return sum([chunks[digest] for digest in chunks.keys() & other.keys()]) / total


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` of every whole text; null counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([written(fingerprint(t)) for t in texts.to_pylist()], pa.string())

    body = whole_text(text)
    return docs.select(F.col(doc_id).alias("doc_id"), F.length(body).cast("long").alias("n_chars"), of(body).alias("fingerprint"))


def _bucket_ends(rows: DataFrame) -> list:
    """The largest id of each range of ids, in order; ranges hold about ``_RANGE_BYTES`` of text each.

    Their number is given, as the ids alone are so small that Spark would put them all into one range.
    """

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = None
        for batch in batches:
            if batch.num_rows:
                end = batch.slice(batch.num_rows - 1)
        if end is not None:
            yield end

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ids = rows.select("doc_id").where("doc_id is not null")
    ranges = min(_MOST_RANGES, 1 + size // _RANGE_BYTES)
    ordered = ids.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    return sorted(r[0] for r in ordered.mapInArrow(last, ids.schema).collect())


def _compare_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by bucket and id; each document's neighbour is the row before it."""
    before: tuple[str, dict[str, int]] | None = None
    for batch in slices(batches):
        rows = []
        for name, text, own in zip(*[batch.column(k).to_pylist() for k in range(3)]):
            chunks = fingerprint(text)
            if own:
                other, other_chunks = before or (text, chunks)
                half = len(text) // 2
                edited = text[: len(text) - half] + other[:half]
                edited_chunks = fingerprint(edited)
                rows.append((
                    name, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(chunks), written(edited_chunks),
                    containment(chunks, edited_chunks), containment(chunks, other_chunks),
                ))
            before = (text, chunks)
        columns = list(zip(*rows)) or [()] * 7
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def edit_resistance(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How a document's fingerprint stands up to replacing its second half.

    The documents form a ring in descending order of id. The last half of each
    text gives way to as many opening characters of the next document (all, if
    it is shorter). ``near_edited`` and ``near_next`` are the containment of the
    document in its edited form and in the next document. Null texts count as
    empty, null ids are smaller than all others, and rows that repeat an id
    follow each other. A single document is its own neighbour.

    The ring is cut into ranges of ids. Each range also receives the one
    document that precedes it, so ranges are compared independently.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    ends = _bucket_ends(rows)
    count = max(1, len(ends))

    @F.arrow_udf("int")
    def bucket_of(ids: pa.Array) -> pa.Array:
        """Twice the number of an id's range, and one more for its last id."""
        at = [(i, 0 if i is None else bisect_left(ends, i)) for i in ids.to_pylist()]
        return pa.array([2 * k + (i is not None and i == ends[k]) for i, k in at], pa.int32())

    # A range's last document also opens the range after it; the very last one opens the first.
    bucket = F.shiftright("_at", 1)
    own = F.struct(bucket.alias("bucket"), F.lit(True).alias("own"))
    opening = F.struct(F.pmod(bucket + 1, F.lit(count)).cast("int").alias("bucket"), F.lit(False).alias("own"))
    places = F.when(F.col("_at") % 2 == 1, F.array(own, opening)).otherwise(F.array(own))
    placed = rows.withColumn("_at", bucket_of("doc_id")).select("doc_id", "text", F.explode(places).alias("_place"))
    ordered = (
        placed.select("doc_id", "text", F.col("_place.own").alias("own"), F.col("_place.bucket").alias("_bucket"))
        .repartition(count, "_bucket")
        .sortWithinPartitions("_bucket", "own", "doc_id", F.xxhash64("text"))
        .select("doc_id", "text", "own")
    )
    id_type = docs.schema[doc_id].dataType.simpleString()
    return ordered.mapInArrow(
        _compare_rows,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def edit_resistance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of a folder, before and after an edit."""
    return edit_resistance(read_table(spark, tables_dir))
