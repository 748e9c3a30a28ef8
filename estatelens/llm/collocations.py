"""Phrases whose words stand together more often than chance.

Texts are split at punctuation and line breaks into pieces, and those at spaces into words. At every
word a window of up to five words begins. Only these longest windows are counted, with a column for
each word, padded with nulls where the piece ends; ROLLUP then sums them into the counts of all shorter
phrases, of single words and of the language.

A phrase cannot be frequent if a word, or two or three successive words in it, are not. So these short
runs are counted first, by hash, and windows end before a run that is too rare. The hashes of frequent
runs fit a bitmap of fixed size. Runs that share a hash are counted together, which can only make
windows longer than needed, never a count wrong. On larger inputs more runs pass and more windows stay long.

Null texts count as empty, a null language as "und". Repeated rows count as often as they stand there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.codepoints import mixed
from estatelens.llm.utf8 import portions, run_hashes, text_bytes
from estatelens.session import checked_broadcast, stored

LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
UNKNOWN_LANGUAGE = "und"
#: The bitmap of frequent runs has 2 ** RUN_BITS bits: 32 MB.
RUN_BITS = 28
#: Bytes of text that are worked on at a time.
PORTION = 2_000_000
#: Bits of one bitmap that Spark builds.
_BITMAP = 8 * 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK, _SPACE = (np.isin(np.arange(256), list(chars)) for chars in (BREAKS, SPACES))


class Words(NamedTuple):
    """Lower-cased bytes of texts and which of them are in words; for every word its place, its text, and how many
    words of its piece follow."""

    data: np.ndarray
    inside: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    left: np.ndarray

    def runs(self, languages: pa.Array) -> list[np.ndarray]:
        """The bits of the runs of one, two and three words that begin at each word, in the language of its text."""
        names, bounds = text_bytes(languages)
        words = run_hashes(self.data, self.start, self.end)
        runs = [mixed(words ^ run_hashes(names, bounds[:-1], bounds[1:])[self.text])]
        for _ in range(2):
            words = np.append(words[1:], np.uint64(0))
            runs.append(mixed(runs[-1] * np.uint64(3) + words))
        return [(run >> np.uint64(64 - RUN_BITS)).astype(np.int64) for run in runs]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    first = np.zeros(len(data), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    breaks = _BREAK[data]
    inside = np.concatenate([[False], ~(breaks | _SPACE[data]), [False]])
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | np.append(first[1:], True))) + 1
    piece = np.cumsum(breaks | first)[start]
    last = np.searchsorted(piece, piece, side="right") - 1
    return Words(data, inside[1:-1], start, end, np.searchsorted(bounds, start, side="right") - 1, last - np.arange(len(start)))


def _among(bits: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether a bitmap has each bit."""
    return (seen[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def in_portions(docs: DataFrame, count: Callable[[Words, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """What `count` finds in the words and languages of every portion of texts that has words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in portions(batch["text"], PORTION):
                found = split_words(batch["text"].slice(begin, stop - begin))
                if len(found.start):
                    yield count(found, batch["lang"].slice(begin, stop - begin))

    return docs.mapInArrow(counted, schema)


def run_counts(docs: DataFrame, pairs: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """The bit and number of all words and pairs or, given a bitmap of frequent pairs, of the triples made of them."""

    def count(found: Words, languages: pa.Array) -> pa.RecordBatch:
        one, two, three = found.runs(languages)
        if pairs is None:
            runs = np.concatenate([one, two[found.left > 0]])
        else:
            frequent = _among(two, pairs.value)
            runs = three[(found.left > 1) & frequent & np.append(frequent[1:], False)]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(runs, return_counts=True)], names=["run", "n"])

    return in_portions(docs, count, "run long, n long")


def bitmap(runs: DataFrame, least: int) -> np.ndarray:
    """The bits that are counted at least `least` times."""
    one = F.col("run") + 1
    maps = (
        runs.groupBy("run")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(one).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(one)).alias("bits"))
    )
    found = np.zeros((2**RUN_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in maps.collect():  # never more than the bitmap holds
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def frequent_runs(docs: DataFrame, least: int) -> Broadcast[np.ndarray]:
    """A bitmap of the runs of up to three words that occur at least `least` times, and of some others."""
    context = docs.sparkSession.sparkContext
    short = bitmap(run_counts(docs), least)
    return context.broadcast(short | bitmap(run_counts(docs, context.broadcast(short)), least))


def windows(docs: DataFrame, frequent: Broadcast[np.ndarray]) -> DataFrame:
    """lang, the words of the window that begins at each word, padded with nulls, and how often a portion of texts has it.

    Windows at a rare word are padding only: they count for their language.
    """

    def count(found: Words, languages: pa.Array) -> pa.RecordBatch:
        one, two, three = (_among(run, frequent.value) for run in found.runs(languages))
        at = np.arange(len(one))
        ends = np.flatnonzero(~two | (found.left == 0) | (at == len(at) - 1))  # no window goes on behind these words
        cuts = np.append(np.flatnonzero(~three & (found.left > 1)), len(at))  # nor more than one word beyond these
        last = np.minimum(ends[np.searchsorted(ends, at)], cuts[np.searchsorted(cuts, at)] + 1)
        size = np.where(one, np.minimum(last - at + 1, LONGEST), 0)
        offsets = np.concatenate([[0], np.cumsum(found.end - found.start)]).astype(np.int64)
        letters = pa.py_buffer(found.data[found.inside])
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), letters).cast(pa.string())
        columns = [words.take(pa.array(np.minimum(at + k, len(at) - 1), mask=size <= k)) for k in range(LONGEST)]
        table = pa.table([languages.take(pa.array(found.text)), *columns], names=["lang", *COLUMNS])
        counts = table.group_by(["lang", *COLUMNS], use_threads=False).aggregate([([], "count_all")])
        return counts.rename_columns(["lang", *COLUMNS, "n"]).combine_chunks().to_batches()[0]

    return in_portions(docs, count, f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and n: all phrases and words that occur at least `least` times, and with size 0 all words together."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    longest = windows(texts, frequent_runs(texts, least)).groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    rolled = F.grouping_id()  # a bit for each word that is summed over
    sizes = {(1 << (LONGEST - size)) - 1: size for size in range(LONGEST + 1)}
    size = F.coalesce(*(F.when(rolled == bits, F.lit(size)) for bits, size in sizes.items()))
    summed = longest.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), size.alias("size"))
    words = F.array_compact(F.array(*COLUMNS))
    whole = (F.col("size") == F.size(words)) & ((F.col("n") >= least) | (F.col("size") == 0))  # others end in padding
    return summed.filter(F.col("lang").isNotNull() & whole).select("lang", F.concat_ws(" ", words).alias("phrase"), "size", "n")


def mine(docs: DataFrame, *, least: int = 100, within_percent: int = 100, most: int = 2000) -> DataFrame:
    """The best phrases of every language among those that occur at least `least` times."""
    return ranked(stored(phrase_counts(docs, least)), within_percent=within_percent, most=most)


def ranked(counts: DataFrame, *, within_percent: int = 100, most: int = 2000) -> DataFrame:
    """The `most` best phrases of every language, by how much more often they occur than their parts would by chance.

    A phrase of a occurrences, cut in two parts of l and r, scores floor(1000 * a * n / (l * r)) among n words;
    its worst cut counts. A phrase is left out if a longer frequent one around it has `within_percent` of its occurrences.
    """
    phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    def part(begin: Column | int, size: Column | int) -> Column:
        return F.concat_ws(" ", F.slice("words", begin, size))

    total = counts.filter("size = 0").select("lang", F.col("n").cast("decimal(19,0)").alias("total"))
    total = checked_broadcast(total, 10_000)  # a join on so few languages would have very large groups
    one, rest = (counts.select("lang", F.col("phrase").alias(p), F.col("n").alias(n)) for p, n in (("one", "l"), ("rest", "r")))
    whole = F.col("n").cast("decimal(15,0)") * 1000 * F.col("total")
    by_chance = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "n", "k", part(1, F.col("k")).alias("one"), part(F.col("k") + 1, F.col("size")).alias("rest"))
        .join(one, ["lang", "one"])
        .join(rest, ["lang", "rest"])
        .join(total, "lang")
        .withColumn("score", F.call_function("div", whole, by_chance))
    )
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "n", "total")).alias("cut"))
    inner = F.filter(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), F.col("size") - 1),
                lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: part(at, size)),
            )
        ),
        lambda p: p != F.col("phrase"),
    )
    around = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "cut.*")
        .join(around, ["lang", "phrase"], "left")
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("n")))
        .select("lang", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").cast("long").alias("n"), "score")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
