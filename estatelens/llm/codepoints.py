"""Texts as arrays of code points, with a class for every code point.

Text scans that would need a regular expression per row become a few array
operations over a whole batch of texts.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

OTHER, LETTER, NUMBER, WHITE = 0, 1, 2, 3
#: Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def classes() -> np.ndarray:
    """The class of every code point: letter (L*), number (N*), white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major == "L":
            table[code] = LETTER
        elif major == "N":
            table[code] = NUMBER
    table[WHITE_SPACE] = WHITE
    return table


def joined(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one string, its code points, and where each text starts (one more entry: the end)."""
    whole = "".join(texts)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return whole, np.frombuffer(whole.encode("utf-32-le"), np.uint32), bounds


def in_portions(texts: list[str], chars: int = 2_000_000) -> list[tuple[int, int]]:
    """Row ranges of about `chars` characters each, so that array work needs bounded memory; a longer text stands alone."""
    out, begin, size = [], 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            out.append((begin, i))
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        out.append((begin, len(texts)))
    return out


@cache
def capitals() -> np.ndarray:
    """Whether each code point is an upper-case letter."""
    return np.array([unicodedata.category(chr(code)) == "Lu" for code in range(0x110000)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, so that equal bits of two results mean equal values."""
    out = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out = (out ^ (out >> np.uint64(shift))) * np.uint64(factor)
    return out ^ (out >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def words(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of the runs of letters and digits; no run crosses a position that `first` marks.

    A run's hash is a polynomial of its code points, read off prefix sums.
    """
    kind = classes()[codes]
    inside = np.concatenate([[False], (kind == LETTER) | (kind == NUMBER), [False]])
    begins = inside[1:-1] & (~inside[:-2] | first)
    stops = inside[1:-1] & (~inside[2:] | np.append(first[1:], True))
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers = np.cumprod(np.full(len(codes) + 1, _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes.astype(np.uint64) + np.uint64(7)) * powers[:-1])])
    back = np.cumprod(np.full(len(codes) + 1, _INVERSE))
    return start, mixed((sums[end] - sums[start]) * back[start])
