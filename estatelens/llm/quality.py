"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its potentials come from what it is made of (capitals,
symbols, digits, repeated words, length) and from the same features of the lines beside
it; a transition matrix ties neighbouring labels. Forward-backward marginals, weighted by
line length, give a document's share of bad text, and a logistic curve turns that into
the score.

Null, empty and blank texts have no lines and get the score of a document without bad
text. Texts are read whole, whatever their length. Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.codepoints import LETTER, NUMBER, OTHER, WHITE, capitals, classes, in_portions, joined, words

FEATURES = ["capitals", "symbols", "symbols_per_word", "digits", "repeats", "word_size", "short"]
#: Common punctuation, which does not count as symbols.
PUNCTUATION = ".,;:?'\"()-"
#: Documents that one padded array holds, as lines times documents.
_PADDED = 1 << 20
#: Lines of a long text that are fitted as one chain.
STRETCH = 64


class LineField(NamedTuple):
    """A fitted model: weights of the line features for "bad", transitions, and the curve from bad share to score."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    offset: float


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with those of both neighbours, the length, and the text number of every line that is not blank."""
    whole, codes, bounds = joined(texts)
    if not len(codes):
        return np.zeros((0, 3 * len(FEATURES) + 1)), np.zeros(0), np.zeros(0, np.int64)
    first = np.zeros(len(codes), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    breaks = codes == 10
    first[1:] |= breaks[:-1]
    start = np.flatnonzero(first)
    kind = classes()[codes]

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, start, dtype=np.int64)

    letters, digits, white = (total(kind == k) for k in (LETTER, NUMBER, WHITE))
    symbols = total((kind == OTHER) & ~np.isin(codes, [ord(c) for c in PUNCTUATION]))
    size = np.diff(np.append(start, len(codes))) - white
    word, hashes = words(codes, first)
    line_of = np.searchsorted(start, word, side="right") - 1
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line_of[1:] == line_of[:-1])])[: len(word)]
    n_words = np.bincount(line_of, minlength=len(start))
    repeats = np.bincount(line_of[same], minlength=len(start))
    some = np.maximum(size, 1)
    own = np.stack(
        [
            total(capitals()[codes]) / np.maximum(letters, 1),
            symbols / some,
            np.minimum(symbols / np.maximum(n_words, 1), 1),
            digits / some,
            repeats / np.maximum(n_words, 1),
            np.minimum((letters + digits) / np.maximum(n_words, 1), 30) / 10,
            1 / np.sqrt(some),
        ],
        axis=1,
    )
    text = np.searchsorted(bounds, start, side="right") - 1
    kept = size > 0
    own, size, text = own[kept], size[kept], text[kept]
    with_before = np.concatenate([[False], text[1:] == text[:-1]])[: len(text), None]
    with_after = np.concatenate([text[1:] == text[:-1], [False]])[-len(text) :, None] if len(text) else with_before
    sides = [np.where(with_before, np.roll(own, 1, 0), own), np.where(with_after, np.roll(own, -1, 0), own)]
    return np.hstack([own, *sides, np.ones((len(own), 1))]), size.astype(float), text


def _groups(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line positions and a mask per group of texts with similar numbers of lines, padded to the longest."""
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)
    count = np.diff(np.append(begin, len(text)))
    order, at = np.argsort(count, kind="stable")[::-1], 0
    while at < len(order):
        longest = count[order[at]]
        stop = at + max(1, _PADDED // longest)
        stop = min(stop, at + int(np.searchsorted(-count[order[at:]], -(longest // 2), side="right")) or at + 1)
        some = order[at : max(stop, at + 1)]
        steps = np.arange(longest)
        yield np.minimum(begin[some][:, None] + steps, len(text) - 1), steps < count[some][:, None]
        at += len(some)


def marginals(potentials: np.ndarray, transitions: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and the expected label pairs of neighbouring lines.

    potentials: log odds of "bad" per line. Forward and backward messages stay normalised.
    """
    bad, pairs, moves = np.zeros(len(potentials)), np.zeros((2, 2)), np.exp(transitions)
    for at, real in _groups(text):
        odds = np.clip(potentials[at], -30, 30)
        local = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=-1)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0]
        for t in range(1, at.shape[1]):
            step = (forward[:, t - 1] @ moves) * local[:, t]
            forward[:, t] = step / step.sum(1, keepdims=True)
        for t in range(at.shape[1] - 2, -1, -1):
            step = (backward[:, t + 1] * local[:, t + 1]) @ moves.T
            backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
        both = forward * backward
        bad[at[real]] = (both[..., 1] / both.sum(-1))[real]
        if at.shape[1] > 1:
            joint = forward[:, :-1, :, None] * moves * (local * backward)[:, 1:, None, :]
            joint /= joint.sum((-1, -2), keepdims=True)
            pairs += joint[real[:, 1:]].sum(0)
    return bad, pairs


def bad_shares(model: LineField, texts: list[str]) -> np.ndarray:
    """Length-weighted marginal of "bad" over each text's lines."""
    features, size, text = line_features(texts)
    bad, _ = marginals(features @ model.weights, model.transitions, text)
    total = np.bincount(text, size, len(texts))
    return np.bincount(text, bad * size, len(texts)) / np.maximum(total, 1)


def fit_lines(texts: list[str], good: np.ndarray, *, rounds: int = 3, steps: int = 100) -> LineField:
    """Fit to texts marked good (1) or not (0).

    Lines start with their text's mark. A bad text also has good lines, so after each round the
    lines of bad texts that look good are marked good. Long texts are fitted in stretches of lines.
    """
    portions = in_portions(texts)
    parts = [line_features(texts[a:b]) for a, b in portions]
    features = np.concatenate([part[0] for part in parts])
    text = np.concatenate([part[2] + a for part, (a, _) in zip(parts, portions)])
    new = np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]
    place = np.arange(len(text)) - np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    chain = np.cumsum(new | (place % STRETCH == 0))
    of_bad = good[text] == 0
    marks = of_bad.astype(float)
    joins = np.flatnonzero(chain[1:] == chain[:-1])
    weights, transitions = np.zeros(features.shape[1]), np.zeros((2, 2))
    for turn in range(rounds):
        here = marks.astype(int)
        seen = np.bincount(2 * here[joins] + here[joins + 1], minlength=4).reshape(2, 2)
        squares, pair_squares = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
        for _ in range(steps):  # gradient: marked less expected counts, each coordinate scaled by its past gradients
            bad, pairs = marginals(features @ weights, transitions, chain)
            slope = features.T @ (marks - bad) / max(len(marks), 1) - 1e-4 * weights
            pair_slope = (seen - pairs) / max(len(marks), 1) - 1e-3 * transitions
            squares, pair_squares = squares + slope**2, pair_squares + pair_slope**2
            weights, transitions = weights + slope / np.sqrt(squares), transitions + 0.3 * pair_slope / np.sqrt(pair_squares)
        if turn + 1 < rounds:
            bad, _ = marginals(features @ weights, transitions, chain)
            worst = np.zeros(len(texts))
            np.maximum.at(worst, text, bad)
            marks = np.where(of_bad & (bad < 0.5) & (bad < worst[text]), 0.0, of_bad)
    draft = LineField(weights, transitions, 1.0, 0.0)
    shares = np.concatenate([bad_shares(draft, texts[a:b]) for a, b in portions])
    return draft._replace(**dict(zip(("slope", "offset"), logistic(shares, good))))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic curve, by Newton's method."""
    design, found = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([1e-2, 1e-3])
        change = np.linalg.solve(curve, design.T @ (y - p) - np.array([1e-2, 1e-3]) * found)
        found = found + np.clip(change, -5, 5)
    return float(found[0]), float(found[1])


def fit(sample: DataFrame, *, most_chars: int = 20_000_000) -> LineField:
    """Fit on a bounded sample of text and label (1: good): whole texts, by hash, until they have `most_chars` together.

    Rows with a null label are not used. Without both labels the score is the same for all texts.
    """
    texts = sample.filter("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), "label")
    so_far = Window.orderBy(F.xxhash64("text"), "label").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("text")).over(so_far), F.lit(0))
    rows = texts.withColumn("before", before).filter(F.col("before") < most_chars).toPandas()
    if not len(rows):
        return LineField(np.zeros(3 * len(FEATURES) + 1), np.zeros((2, 2)), 0.0, 0.0)
    return fit_lines(rows["text"].tolist(), rows["label"].to_numpy(float))


def score(text: str | Column, model: LineField) -> Column:
    """Quality of a text column from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = texts.fillna("").tolist()
            shares = [bad_shares(model, rows[a:b]) for a, b in in_portions(rows)]
            odds = model.slope * np.concatenate([*shares, np.zeros(0)]) + model.offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return scored(text)
