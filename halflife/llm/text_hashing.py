"""Vectorised hashes of words and word shingles over whole columns of texts.

Words are runs of characters other than ASCII white space, with A-Z lowered.
All work is done on an Arrow column's UTF-8 bytes, a slice of texts at a time, so
memory stays bounded however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 64_000

_BLANKS = bytes([0x20, *range(0x09, 0x0E)])
# One byte per input byte: 1 for ASCII white space, else 0; and A-Z as a-z.
_IS_SPACE = bytes(int(b in _BLANKS) for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes words of text slices; keeps the power tables between slices."""

    def __init__(self) -> None:
        self._grow(SLICE_BYTES + 1)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)

    def words(self, data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, their begin and end bytes, and each text's first word.

        ``starts`` holds where each text begins in ``data``, and its end at last.
        """
        if not len(data):
            none, self._total = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.uint64)
            return np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(starts), dtype=np.int64)
        if len(data) >= len(self._up):
            self._grow(len(data) + 1)
        raw = data.tobytes()
        inside = np.frombuffer(raw.translate(_IS_SPACE), dtype=bool) ^ True
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[starts] = True
        before = np.empty(len(data), dtype=bool)
        before[0], before[1:] = True, ~inside[:-1]
        after = np.empty(len(data), dtype=bool)
        after[-1], after[:-1] = True, ~inside[1:]
        begin = np.flatnonzero(inside & (before | edge[:-1]))
        end = np.flatnonzero(inside & (after | edge[1:])) + 1
        total = self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        letters = np.frombuffer(raw.translate(_LOWER), dtype=np.uint8) if lower else data
        np.cumsum(letters * self._up[: len(data)], out=total[1:])
        return self.ranges(begin, end), begin, end, np.searchsorted(begin, starts)

    def ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of the slice whose words were hashed last."""
        return mix((self._total[end] - self._total[begin]) * self._down[begin])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text + 1, bytes, starts) of slices of at most ``limit``
    bytes, or one longer text. A null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    # A few texts at a time: preparing them copies them.
    for at in range(0, len(column), 256):
        for first, last, data, starts in _slices(column.slice(at, 256), limit):
            yield at + first, at + last, data, starts


def _slices(column: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def shingles(hashes: np.ndarray, first_word: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` consecutive words; a text
    with fewer words is one shingle, one without words has none."""
    joined = hashes
    if len(hashes) >= size:
        joined = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
        for i in range(size):
            joined = joined * np.uint64(_BASE) + hashes[i : i + len(joined)]
        joined = mix(joined)
    out = []
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        if b - a >= size:
            s = np.sort(joined[a : b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.bitwise_xor(np.multiply(whole, np.uint64(_BASE), dtype=np.uint64), h)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
