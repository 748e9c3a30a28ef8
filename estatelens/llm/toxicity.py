"""Toxicity of documents by a learnt lexicon that also catches misspelt terms.

The lexicon holds words and word stems that occur in toxic texts in many different
contexts and hardly ever in others. Its trie is intersected with a Levenshtein automaton:
a state is the set of trie nodes that can be reached with up to one edit, compiled when a
text first leads there. Terms found are weighed by their context window: inside
quotation marks they count little, next to further terms they count more. A logistic
curve turns the sum into the score.

Null and empty texts hold no terms and get the lowest score. Texts are read whole. Equal texts get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.quality import logistic
from estatelens.session import stored

#: Lengths at which the beginnings of words are tried as stems.
STEMS = [4, 5, 6]
#: Words from this length on are also found with one edit.
MISSPELT_FROM = 5
#: Words on either side that a term's context window holds.
WINDOW = 8
EXACT, MISSPELT, QUOTED, NEAR_OTHERS = 1.0, 0.5, 0.25, 1.5
_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile(r"[\"“”„«»]")
_CACHED_WORDS = 200_000


class Lexicon(NamedTuple):
    """Whole words, stems of words, the words also found with one edit, and the curve from a text's weight to its score."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    misspelt: tuple[str, ...]
    slope: float
    offset: float


class Matcher:
    """How much each word resembles the lexicon: 1 if it is a term, less if it is one edit away, else 0."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.trie: list[dict[str, int]] = [{}]
        self.word_ends: dict[int, str] = {}
        self.misspelt = set(lexicon.misspelt)
        self.stem_ends: set[int] = set()
        for terms, is_stem in ((lexicon.words, False), (lexicon.stems, True)):
            for term in terms:
                node = 0
                for char in term:
                    if char not in self.trie[node]:
                        self.trie.append({})
                        self.trie[node][char] = len(self.trie) - 1
                    node = self.trie[node][char]
                if is_stem:
                    self.stem_ends.add(node)
                else:
                    self.word_ends[node] = term
        self.states: dict[frozenset, tuple[dict, float, bool]] = {}
        self.start = self._state({(0, 0)})
        self.known: dict[str, float] = {}

    def _state(self, reached: set[tuple[int, int]]) -> tuple[dict, float, bool]:
        """reached: trie nodes with the edits spent. Returns transitions, weight if the word ends here, and whether that is final."""
        reached |= {(child, 1) for node, edits in reached if not edits for child in self.trie[node].values()}  # a letter left out
        reached -= {(node, 1) for node, edits in reached if not edits}
        key = frozenset(reached)
        if key not in self.states:
            stem = any(node in self.stem_ends and not edits for node, edits in reached)
            exact = any(node in self.word_ends and not edits for node, edits in reached)
            near = any(self.word_ends.get(node) in self.misspelt for node, edits in reached)
            weight = EXACT if stem or exact else MISSPELT if near else 0.0
            self.states[key] = ({"": key}, weight, stem or not reached)
        return self.states[key]

    def _step(self, state: tuple[dict, float, bool], char: str) -> tuple[dict, float, bool]:
        reached = set()
        for node, edits in state[0][""]:
            if char in self.trie[node]:
                reached.add((self.trie[node][char], edits))
            if not edits:  # a letter too many, or another letter
                reached.add((node, 1))
                reached.update((child, 1) for child in self.trie[node].values())
        state[0][char] = found = self._state(reached)
        return found

    def one_edit_away(self, word: str) -> set[str]:
        """Terms that the word is a misspelling of, if it isn't a term itself."""
        if self(word) != MISSPELT:
            return set()
        state = self.start
        for char in word:
            state = state[0].get(char) or self._step(state, char)
        return {self.word_ends[node] for node, _ in state[0][""] if self.word_ends.get(node) in self.misspelt}

    def __call__(self, word: str) -> float:
        weight = self.known.get(word)
        if weight is None:
            state = self.start
            for char in word:
                state = state[0].get(char) or self._step(state, char)
                if state[2]:
                    break
            weight = state[1]
            if len(self.known) >= _CACHED_WORDS:
                self.known.clear()
            self.known[word] = weight
        return weight


def text_weight(matcher: Matcher, text: str) -> float:
    """Weight of all lexicon terms in a text, by their context windows."""
    low = text.lower()
    if not any(map(matcher, _WORD.findall(low))):
        return 0.0
    found = [(n, m.start(), m.end(), matcher(m[0])) for n, m in enumerate(_WORD.finditer(low))]
    found = [f for f in found if f[3]]
    quotes = np.array([m.start() for m in _QUOTES.finditer(low)])
    lines = np.array([m.start() for m in re.finditer("\n", low)])
    total = 0.0
    for i, (n, start, end, weight) in enumerate(found):
        line = np.searchsorted(lines, start)
        before = np.searchsorted(quotes, start) - (np.searchsorted(quotes, lines[line - 1]) if line else 0)
        after = np.searchsorted(quotes, end)
        quoted = before % 2 and after < len(quotes) and (line == len(lines) or quotes[after] < lines[line])
        beside = i and n - found[i - 1][0] <= WINDOW or i + 1 < len(found) and found[i + 1][0] - n <= WINDOW
        total += weight * (QUOTED if quoted else NEAR_OTHERS if beside else 1.0)
    return total


def learn_terms(labelled: DataFrame, share: float, *, evidence: float = 12.0) -> tuple[list[str], list[str]]:
    """All words and stems of a bounded sample whose contexts are toxic far more often than the `share` of toxic text.

    A term's toxic contexts are the different words before it, counted in 64 bits, so copies of
    one text count once. `evidence` is the least log likelihood ratio.
    """
    low = F.transform(F.array(F.lower("text")), lambda t: F.split(t, r"[^\p{L}]+"))[0]
    tokens = labelled.select("label", low.alias("words")).select(
        "label", F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before")))
    )
    word = F.col("col.word")
    terms = tokens.filter(F.length(word) >= STEMS[0]).select(
        "label",
        (F.pmod(F.xxhash64("col.before"), F.lit(64))).cast("int").alias("context"),
        F.explode(F.array_distinct(F.array(F.concat(word, F.lit("$")), *(F.substring(word, 1, n) for n in STEMS)))).alias("term"),
    )
    toxic = F.bit_count(F.bit_or(F.when(F.col("label") == 1, F.expr("shiftleft(1L, context)")).otherwise(F.lit(0).cast("long"))))
    clean = F.sum(F.when(F.col("label") == 1, 0).otherwise(1))
    counted = terms.groupBy("term").agg(toxic.alias("toxic"), clean.alias("clean"))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0)
    best = counted.filter((F.col("toxic") > 0) & (part > max(0.9, share)) & (ratio >= evidence))
    found = [r["term"] for r in best.select("term").collect()]
    return sorted(t[:-1] for t in found if t[-1] == "$"), sorted(t for t in found if t[-1] != "$")


def ordinary_neighbours(labelled: DataFrame, lexicon: Lexicon) -> set[str]:
    """Terms that are one edit away from words of texts that aren't toxic; at most the lexicon."""

    @F.pandas_udf("array<string>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield texts.map(lambda t: sorted(set().union(*map(matcher.one_edit_away, set(_WORD.findall(t.lower()))))))

    # exploding adds a filter on the terms; marked so, they are not computed a second time for it in further Python workers
    clean = labelled.filter("label = 0").select(near.asNondeterministic()("text").alias("terms"))
    return {r["term"] for r in clean.select(F.explode("terms").alias("term")).distinct().collect()}


def fit(labelled: DataFrame) -> Lexicon:
    """Learn terms and the curve from a bounded sample of text and label (1: toxic).

    Rows with a null label are not used. Without both labels the score is the same for all texts.
    """
    sample = stored(labelled.filter("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), "label"))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    if not 0 < share < 1:
        return Lexicon((), (), (), 0.0, 5.0 if share else -5.0)
    words, stems = learn_terms(sample, share)
    lexicon = Lexicon(tuple(words), tuple(stems), tuple(w for w in words if len(w) >= MISSPELT_FROM), 1.0, 0.0)
    lexicon = lexicon._replace(misspelt=tuple(sorted({*lexicon.misspelt} - ordinary_neighbours(sample, lexicon))))
    weighed = sample.select("label", weigh("text", lexicon).alias("weight")).toPandas()
    slope, offset = logistic(np.log1p(weighed["weight"].to_numpy()), weighed["label"].to_numpy(float))
    return lexicon._replace(slope=slope, offset=offset)


def weigh(text: str | Column, lexicon: Lexicon) -> Column:
    """Weight of lexicon terms in a text column."""

    @F.pandas_udf("double")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pd.Series([text_weight(matcher, t) for t in texts.fillna("")], dtype="float64")

    return weighed(text)


def score(text: str | Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column from 0 to 1."""
    return 1 / (1 + F.exp(-(lexicon.slope * F.log1p(weigh(text, lexicon)) + lexicon.offset)))
