"""Text columns as UTF-8 bytes, with a sparse index between code points and bytes.

Most characters take one byte. Only the others are recorded, with the bytes that they add,
so that a position converts by one binary search and everything between stays arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estatelens.llm.codepoints import mixed


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty), one after another, and where each starts (one more entry: the end)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(texts: pa.Array, size: int = 4_000_000) -> list[tuple[int, int]]:
    """Row ranges of about `size` bytes each, so that array work needs bounded memory; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    out, begin = [], 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        stop = max(int(np.searchsorted(ends, before + size, side="right")), begin + 1)
        out.append((begin, stop))
        begin = stop
    return out


class Wide(NamedTuple):
    """First bytes of the characters that take more than one, and the running sum of the bytes that they add, from 0."""

    at: np.ndarray
    excess: np.ndarray

    def to_chars(self, byte: np.ndarray) -> np.ndarray:
        """Code points before each byte position that begins a character."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def to_bytes(self, char: np.ndarray) -> np.ndarray:
        """Byte position of each code point."""
        return char + self.excess[np.searchsorted(self.at - self.excess[:-1], char)]


def wide(data: np.ndarray) -> Wide:
    at = np.flatnonzero(data >= 0xC0)
    first = data[at]
    return Wide(at, np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))]).astype(np.int64))


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of bytes: polynomials of their bytes, read off prefix sums."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(7)) * powers[:-1])])
    back = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))
    return mixed((sums[end] - sums[start]) * back[start])
