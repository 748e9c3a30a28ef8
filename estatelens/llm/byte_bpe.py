"""Byte-level BPE encoding and decoding of a text column.

Pre-tokenisation runs without regular expressions. Each code point gets a class
(letter, number, white space, other). Read as a state machine, a code point's
transition depends only on the class before it, so the composed transitions of a
whole batch reduce to comparing neighbouring classes, and a prefix sum numbers the
slices. The slices feed a cache of merged pairs. Every id keeps the byte offset at
which it ends, which lets decoding place all tokens at once.

Null texts are read as empty, and empty texts have no ids. Very long texts are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.llm.codepoints import WHITE, classes, in_portions, joined

#: Slices whose ids are remembered in one Python worker; past it, the cache starts anew.
CACHED_SLICES = 400_000
#: Contractions that stand alone when a slice starts at their apostrophe.
SHORT_ENDINGS = ["s", "t", "m", "d"]
LONG_ENDINGS = ["re", "ve", "ll"]
_LONG_SLICE = 200


def slice_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each code point; `first` marks the first one of every text.

    Equal to splitting by
    `'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`.
    """
    if not len(codes):
        return np.zeros(0, bool)
    kind = classes()[codes]
    before = np.concatenate([[255], kind[:-1]])
    starts = first | (kind != before)
    after_white = np.flatnonzero((kind != WHITE) & (before == WHITE) & ~first)
    starts[after_white - 1] = True
    starts[after_white[codes[after_white - 1] == 0x20]] = False
    quotes = np.flatnonzero((codes == 0x27) & starts)
    if len(quotes):
        end = np.append(np.flatnonzero(first), len(codes))
        limit = end[np.searchsorted(end, quotes, side="right")]
        padded = np.concatenate([codes, [0, 0]])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(x) for x in SHORT_ENDINGS]) & (quotes + 1 < limit)
        long = np.zeros(len(quotes), bool)
        for a, b in LONG_ENDINGS:
            long |= (one == ord(a)) & (two == ord(b)) & (quotes + 2 < limit)
        for found, size in ((quotes[short], 2), (quotes[long], 3)):
            starts[found + 1] = False
            ends = found + size
            starts[ends[ends < len(codes)]] = True
    return starts


class ByteBpe:
    """Ids of texts by merge ranks, and texts of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.slices = _Slices(self)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """From a rank file: a base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > _LONG_SLICE:
            return self._merge_long(piece)
        none = len(ranks) + 1
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            pairs.pop(i)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges by a heap over a linked list, for slices of any length."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
        before = list(range(-1, size))
        heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
                if (rank := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, i, end[stop]))
            if i and (rank := ranks.get(piece[before[i] : stop])) is not None:
                heapq.heappush(heap, (rank, before[i], stop))
        out, i = [], 0
        while i < size:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        whole, codes, bounds = joined(texts)
        first = np.zeros(len(codes), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        at = np.flatnonzero(slice_starts(codes, first))
        split = np.searchsorted(at, bounds).tolist()
        at = at.tolist()
        pieces = list(map(self.slices.__getitem__, map(whole.__getitem__, map(slice, at, [*at[1:], len(whole)]))))
        return [b"".join(pieces[a:b]) for a, b in zip(split, split[1:])]

    def ends(self, ids: bytes) -> bytes:
        """Where each id's bytes end in the text, packed as little-endian unsigned 32-bit integers."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes of the text: every id's token is copied to its offset."""
        tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        shift = np.repeat(self.begins[tokens] - (stops - sizes), sizes)
        return self.flat[shift + np.arange(stops[-1])].tobytes()


class _Slices(dict):
    """Packed ids by slice, merged when first seen."""

    def __init__(self, bpe: ByteBpe) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_SLICES:
            self.clear()
        ids = np.array(self.bpe.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= _LONG_SLICE:
            self[piece] = ids
        return ids


@cache
def loaded(path: str) -> ByteBpe:
    """One encoder per Python worker and rank file."""
    return ByteBpe.load(path)


def encode(text: str | Column, ranks_path: str) -> Column:
    """struct<ids, ends>: packed 32-bit ids of a text column and packed 32-bit byte offsets where they end."""

    @F.pandas_udf("ids binary, ends binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = loaded(ranks_path)
        for batch in batches:
            texts = batch.fillna("").tolist()
            for a, b in in_portions(texts):
                ids = bpe.encode(texts[a:b])
                yield pd.DataFrame({"ids": ids, "ends": [bpe.ends(i) for i in ids]})

    return encoded(text)


def decode(ids: str | Column, ends: str | Column, ranks_path: str) -> Column:
    """The UTF-8 bytes of encoded texts."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        bpe = loaded(ranks_path)
        for tokens, stops in batches:
            yield pd.Series([bpe.decode(i, e) for i, e in zip(tokens, stops)], dtype=object)

    return decoded(ids, ends)


def round_trip(text: str | Column, ranks_path: str) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: digests of a text column's packed ids and of the bytes they decode to.

    Encoding and decoding meet in one pass, so that the ids never leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = loaded(ranks_path)
        for batch in batches:
            texts = batch.fillna("").tolist()
            for a, b in in_portions(texts):
                rows = [
                    (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids, bpe.ends(ids))).hexdigest())
                    for ids in bpe.encode(texts[a:b])
                ]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return checked(text)
