"""Work on whole Arrow batches of UTF-8 text as flat NumPy byte arrays.

A batch's texts lie end to end in one buffer, so words, lines and their hashes
are found for all of them at once, without a Python loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BATCH_BYTES = 4 << 20

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[65:91] = WORD[97:123] = WORD[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = _BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of ``column``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def parts(texts: list[str], most: int = 1 << 19) -> Iterator[pa.Array]:
    """The texts in Arrow arrays of about ``most`` bytes each."""
    batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    return (part.column(0) for part in slices(iter([batch]), "text", most))


def lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for null."""
    return np.diff(flat(column)[1])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (one more entry at the end); null is empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + column.offset + 1)[column.offset :]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; no run crosses from one text to the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(inside))]
    begins[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


class Hasher:
    """64-bit hashes of any spans of one byte array, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.powers = np.full(n + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:n], out=self.sums[1:])
        # Shifts every span to one fixed power, so that hashes do not depend on the array's length either.
        self.shift = np.uint64(pow(int(_BASE), (1 << 40) - n, 1 << 64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[len(self.powers) - 1 - starts] * self.shift)

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` bytes, from the first place on."""
        n = len(self.powers) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.powers[::-1][:n] * self.shift)


def shingles(words: np.ndarray, firsts: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place in ``firsts`` on."""
    total = np.zeros(len(firsts), np.uint64)
    for i in range(width):
        total = (total + words[firsts + i]) * _BASE
    return mix(total)
