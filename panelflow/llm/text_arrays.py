"""Vectorised hashing of the words of many texts at once.

Texts are laid end to end in one byte array with a separator between them. A polynomial prefix sum
over that array gives the hash of any byte range in constant time, so word, word-prefix and
shingle hashes of a whole batch cost a few array passes and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
#: ASCII white space: space and the controls from tab to carriage return.
SPACES = (0x20, *range(0x09, 0x0E))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (an invertible finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse; the tables are kept and grow with the longest array."""
    if size > len(_powers[0]):
        length = 1 << (size - 1).bit_length()
        for k, base in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            _powers[k] = np.full(length, base, dtype=np.uint64)
            _powers[k][0] = 1
            np.multiply.accumulate(_powers[k], out=_powers[k])
    return _powers


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class RangeHash:
    """Hashes of byte ranges of one array."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        powers, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by start."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, row after the last, bytes, offsets) for runs of rows of a text column.

    Runs hold about ``CHUNK_BYTES`` (one text at least), which bounds memory whatever the batch.
    NULL counts as empty. Offsets has one entry more than the run has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and the text (by position) each belongs to."""
    letter = np.ones(len(data) + 1, dtype=bool)
    for space in SPACES:
        letter[:-1] &= data != space
    letter[-1] = False
    before = np.empty_like(letter)
    before[0], before[1:] = False, letter[:-1]
    cuts = offsets[1:-1]
    joined = cuts[(cuts > 0) & letter[cuts] & before[cuts]]  # a word may not run into the next text
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(~letter & before)
    if len(joined):
        joined = joined[np.append(True, joined[1:] != joined[:-1])]  # empty texts repeat a cut
        starts, ends = np.sort(np.concatenate((starts, joined))), np.sort(np.concatenate((ends, joined)))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words inside one text, and the text of each."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + count] * np.uint64((2 * i + 3) * 0xD6E8FEB86659FD93 & _MASK)
    inside = owner[:count] == owner[size - 1 : size - 1 + count]
    return mix(total[inside]), owner[:count][inside]
