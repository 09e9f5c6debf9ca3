"""The words of many texts at once, as numbers into a list of the distinct ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of adjacent texts, and where each text starts and the last one ends; no text may be null."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(value_buffer, dtype=np.uint8) if value_buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def coded_words(data: np.ndarray, starts: np.ndarray, inside: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers of all words, the place where each begins, and the distinct words that the numbers mean.

    ``inside`` flags the bytes that belong to words. A word also begins where a
    text does (``starts``) and at the bytes that ``cut`` flags.
    """
    begins = np.diff(inside, prepend=False) & inside
    inner = starts[starts < len(data)]
    begins[inner] = inside[inner]
    if cut is not None:
        begins |= cut & inside
    first = np.flatnonzero(begins)
    letters = data[inside]
    bounds = np.append(np.cumsum(inside, dtype=np.int64)[first] - 1, len(letters))
    words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), first, words.dictionary


def picked(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
