"""Vectorised text helpers for work inside tasks: Arrow text columns as byte arrays, word and shingle hashes.

A *word* is a run of characters other than the six ASCII white-space characters
(space and 0x09 to 0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so memory doesn't follow the Arrow batch size.
SLICE_BYTES = 1 << 19

_POSITIONS = 64  # positions of a word with their own row of random numbers
_RANDOM = np.random.default_rng(20240229).integers(0, 1 << 64, (_POSITIONS, 256), dtype=np.uint64)
_STEPS = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that scatters neighbouring values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes (a longer text is a run of its own).

    Yields the first row, the UTF-8 bytes of the run and the texts' offsets in them.  Null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a run of texts, and the offsets of each text's words in them.

    With ``fold_case`` the letters A to Z count as a to z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kept = np.flatnonzero(inside)
    word = np.cumsum(begins)[kept] - 1
    place = kept - starts[word]
    letters = data[kept]
    if fold_case:
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    value = _RANDOM[place % _POSITIONS, letters]
    if (far := place >= _POSITIONS).any():
        value[far] *= mix64((place[far] // _POSITIONS).astype(np.uint64)) | np.uint64(1)
    first_byte = np.flatnonzero(begins[kept])
    return mix64(np.add.reduceat(value, first_byte)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words of one text; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        total += words[k:k + runs] * _STEPS[k]
    return mix64(total)
