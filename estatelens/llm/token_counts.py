"""Token counts of a text column by a transducer compiled from a piece vocabulary.

A greedy pair-merging vocabulary is compiled into a deterministic finite-state
transducer: a state holds the pieces that may still grow at the end of the text read
so far, each with the piece before it, and a transition carries the number of tokens
that one more character adds (or takes back). States are compiled when first
reached, so only those that texts use exist.

No piece of such a vocabulary holds a word mark after another character, so a word mark
resets the transducer. A chunk of text thus maps any state before it to a known
one: it is summarised by its first word, the tokens between, and its last word. Chunk
summaries compose associatively and are combined in a balanced tree, so a text can be
cut anywhere.

Null texts are read as empty; empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_MARK = "▁"
#: Words and transducer states remembered in one Python worker; past either, they are compiled anew.
CACHED_WORDS = 600_000
CACHED_STATES = 150_000
CHUNK_CHARS = 1 << 16
_WORDS = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*|[^{WORD_MARK}]+")


class Chunk(NamedTuple):
    """What a stretch of text does to the count; its first and last word may go on in the neighbours.

    A stretch of one word has no `tail`.
    """

    head: str
    count: int
    tail: str | None


class Transducer:
    """Counts tokens of words by merge ranks (`ranks`: piece to rank, lowest merges first)."""

    def __init__(self, ranks: dict[str, float], singles: set[str]) -> None:
        """`singles`: characters with an id of their own; others cost a token per UTF-8 byte."""
        self.ranks, self.singles = ranks, singles
        self.longest = max(map(len, ranks), default=1)
        self.prefixes = {piece[:n] for piece in ranks for n in range(1, len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.words = _Words(self)
        self.restart()

    @classmethod
    def load(cls, path: str) -> Transducer:
        """From a sentencepiece model file of the BPE kind without normalisation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [
            i
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        pieces = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        return cls(pieces, {p for p in pieces if len(p) == 1})

    def restart(self) -> None:
        """Forget all compiled states."""
        self.states: dict[tuple, dict[str, tuple[dict, int]]] = {}
        self.open_pieces: dict[int, tuple] = {}
        self.start = self._state((("", None, 0),))

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text, merging the best adjacent pair, leftmost first."""
        parts = list(text)
        while True:
            found = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stands(self, piece: str) -> bool:
        """Whether merging builds this piece from its own characters."""
        if piece not in self.whole:
            self.whole[piece] = self.merged(piece) == [piece]
        return self.whole[piece]

    def _follows(self, before: str | None, piece: str) -> bool:
        """Whether two pieces stay apart when merged together."""
        if before is None:
            return True
        if (before, piece) not in self.pairs:
            self.pairs[before, piece] = self.merged(before + piece) == [before, piece]
        return self.pairs[before, piece]

    def _state(self, growing: tuple) -> dict:
        """growing: (characters that may become a piece, the piece before them, tokens before them less tokens now)."""
        if growing not in self.states:
            self.states[growing] = state = {}
            self.open_pieces[id(state)] = growing
        return self.states[growing]

    def step(self, state: dict, char: str) -> tuple[dict, int]:
        """Compile one transition: the next state, and the tokens that the character adds."""
        last, added, kept = None, 0, []
        for text, before, less in self.open_pieces[id(state)]:
            longer = text + char
            if last is None and (len(longer) == 1 or longer in self.ranks and self._stands(longer)) and self._follows(before, longer):
                cost = 1 if len(longer) > 1 or char in self.singles else len(char.encode())
                last, added = longer, less + cost
            if longer in self.prefixes:
                kept.append((longer, before, less))
        state[char] = found = (self._state((*((t, b, less - added) for t, b, less in kept), ("", last, 0))), added)
        return found

    def count_word(self, word: str) -> int:
        """Tokens of a text that begins at a word mark."""
        if len(self.states) > CACHED_STATES:
            self.restart()
        state, total = self.start, 0
        for char in word:
            state, added = state.get(char) or self.step(state, char)
            total += added
        return total

    def _sum(self, words: list[str]) -> int:
        return sum(map(self.words.__getitem__, words))

    def summarise(self, text: str) -> Chunk:
        """The summary of a stretch of marked text."""
        words = _WORDS.findall(text)
        return Chunk(words[0], self._sum(words[1:-1]), words[-1]) if len(words) > 1 else Chunk(text, 0, None)

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """The summary of two neighbouring stretches together; associative."""
        if a.tail is None and b.tail is None:
            return self.summarise(a.head + b.head)
        if a.tail is None:
            first, *rest = _WORDS.findall(a.head + b.head)
            return Chunk(first, self._sum(rest) + b.count, b.tail)
        middle = _WORDS.findall(a.tail + b.head)
        if b.tail is None:
            return Chunk(a.head, a.count + self._sum(middle[:-1]), middle[-1])
        return Chunk(a.head, a.count + self._sum(middle) + b.count, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text, from the scan of its chunks."""
        if not text:
            return 0
        marked = WORD_MARK + text.replace(" ", WORD_MARK)
        chunks = [self.summarise(marked[i : i + chunk_chars]) for i in range(0, len(marked), chunk_chars)]
        while len(chunks) > 1:
            chunks = [self.compose(*chunks[i : i + 2]) if i + 1 < len(chunks) else chunks[i] for i in range(0, len(chunks), 2)]
        head, count, tail = chunks[0]
        return count + self._sum([head] if tail is None else [head, tail])


class _Words(dict):
    """Token counts by word, counted when first seen."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self.transducer.count_word(word)
        if len(word) < 100:
            self[word] = count
        return count


@cache
def loaded(path: str) -> Transducer:
    """One transducer per Python worker and model file."""
    return Transducer.load(path)


def count_tokens(text: str | Column, model_path: str) -> Column:
    """Tokens of a text column, without begin, end or other added tokens."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = loaded(model_path)
        for texts in batches:
            yield texts.fillna("").map(transducer.count).astype("int64")

    return counted(text)
