"""Words of whole Arrow batches of texts, as arrays.

Texts are handled as UTF-8 bytes. Words are hashed to 64 bits all at once:
a prefix sum of byte values times powers of an odd number gives any
substring's polynomial as a difference, and the inverse power moves it to
the origin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def fold(lower: bool, gaps: bytes) -> bytes:
    """Translation table for ``bytes.translate``: gap bytes become blanks, A-Z optionally a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in gaps:
        table[b] = 32
    return bytes(table)


# Everything in ASCII but letters and digits parts words.
ALNUM_FOLD = fold(True, bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Only white space parts words.
SPACE_FOLD = fold(True, bytes([*range(9, 14), 32]))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """Hashes of the words of a text, with tables that grow to the longest text seen."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, _CHUNK)
        self._down = _powers(_INVERSE, _CHUNK)

    def _grow(self, n: int) -> None:
        if n > len(self._up):
            size = 1 << (n - 1).bit_length()
            self._up, self._down = _powers(_BASE, size), _powers(_INVERSE, size)

    def __call__(self, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first byte of every word of ``folded``, bytes in which blanks part the words."""
        self._grow(len(folded) + 1)
        inside = np.zeros(len(folded) + 2, dtype=np.int8)
        inside[1:-1] = folded != 32
        change = np.diff(inside)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        sums = np.zeros(len(folded) + 1, dtype=np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * self._up[: len(folded)], dtype=np.uint64, out=sums[1:])
        return mixed((sums[end] - sums[start]) * self._down[start]), start


def text_runs(
    column: pa.Array, table: bytes, most: int = 1 << 20, row_bytes: int = 1
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``most`` bytes of text: first row, row after the last, bytes, row offsets.

    A longer text makes a run of its own. Bytes are translated by ``table``
    and each text is followed by one blank, so no word spans two rows; null
    texts are empty. ``row_bytes`` is what a row costs besides its text.
    """
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    first = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, row, *_joined(texts[first:row], table)
            first, size = row, 0
        size += len(text) + row_bytes
    if texts:
        yield first, len(texts), *_joined(texts[first:], table)


def _joined(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return np.frombuffer((b" ".join(texts) + b" ").translate(table), dtype=np.uint8), offsets


def word_runs(column: pa.Array, table: bytes, hasher: WordHasher) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As ``text_runs``, with hashed words and the rows' offsets in them."""
    for first, end, data, offsets in text_runs(column, table):
        words, starts = hasher(data)
        yield first, end, words, np.searchsorted(starts, offsets)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(width)
    data = np.ascontiguousarray(matrix)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def matrix_of(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Binary values of ``width`` items each, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)
