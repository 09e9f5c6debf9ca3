"""Word shingles of whole texts as sorted sets of 64-bit hashes.

A text's A-Z letters are lower-cased and its words are the maximal runs of
bytes other than space and the control characters 0x09 to 0x0D. Its shingles
are the distinct runs of ``width`` consecutive words; a text with fewer words
has one shingle, its whole word sequence; a text without words has none.

Hashing works on the bytes of a whole Arrow batch at once. Prefix sums of
``code[byte] * base**position`` (modulo 2**64) give the hash of any word from
two lookups, so the cost per byte is a few vector operations whatever the
length of a text. Two different shingles share a hash about once in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5

_BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _PowerTable:
    """Powers of the hash base and its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, count: int) -> None:
        if len(self.up) < count:
            self.up, self.down = _powers(_BASE, count), _powers(_INVERSE, count)


_TABLE = _PowerTable()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of adjacent texts, and the number of words of each text.

    ``data`` holds the UTF-8 bytes; text ``i`` spans ``offsets[i]:offsets[i + 1]``.
    """
    space = _SPACES[data]
    inside = ~space
    starts = inside.copy()
    starts[1:] &= space[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside
    ends[1:-1] &= space[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts] |= inside[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    _TABLE.reach(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _TABLE.up[: len(data)], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _TABLE.down[first])
    return hashes, np.diff(np.searchsorted(first, offsets))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(value_buffer, dtype=np.uint8) if value_buffer is not None else np.zeros(0, np.uint8)
    factors = _powers(0xD1342543DE82EF95, width + 1)[1:]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1)
        stop = min(stop, len(texts))
        block = data[offsets[row]: offsets[stop]]
        words, counts = word_hashes(block, offsets[row: stop + 1] - offsets[row])
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs += words[k: k + len(runs)] * factors[k]
        runs = mix(runs)
        at = 0
        for count in counts.tolist():
            if count >= width:
                yield np.unique(runs[at: at + count - width + 1])
            elif count:
                # A shorter sequence: the same sum, told apart by its length.
                total = (words[at: at + count] * factors[:count]).sum(dtype=np.uint64)
                yield mix(np.array([total + np.uint64(count)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
            at += count
        row = stop
