"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set: its five-word shingles, by frequency times inverse document
frequency. Improved consistent weighted sampling draws samples that two documents share
with the probability of their weighted Jaccard similarity. Bands of samples bring
similar documents together; inside such a meeting, every document is compared with every
other by their exact weighted similarity, and the links that hold are joined into groups.

Words are runs of letters and digits in lower case. Documents with the same words are one
from the start. Shorter documents than a shingle are one shingle; null, empty and wordless
ones resemble nothing, each other neither. Rows without an id stay alone. Rows that repeat
an id are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.codepoints import in_portions, joined, mixed, words
from estatelens.llm.components import connected
from estatelens.session import stored

SHINGLE_WORDS = 5
BANDS, ROWS = 16, 4
#: Document frequencies are counted in so many buckets of hashed shingles, whatever the size of the corpus.
BUCKETS = 1 << 16
#: Documents and characters of a part. Larger meetings are dealt into parts, and every two parts meet in one task.
PART_DOCS, PART_CHARS = 1024, 1 << 22
_PORTION_CHARS = 300_000
#: Sets of documents whose common shingles are weighed at once.
_WEIGHED = 2048
_LEVELS = 4096


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution with shape two."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_table()
_LOG_GAMMA = np.log(_GAMMA)
_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_ORDER = mixed(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of each text: text number, hash and count, sorted; and a digest of each text's words."""
    whole, codes, bounds = joined([t.lower() for t in texts])
    first = np.zeros(len(codes), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    start, hashes = words(codes, first) if len(codes) else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    split = np.searchsorted(start, bounds)
    digests = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else b"" for a, b in zip(split, split[1:])]
    text = np.repeat(np.arange(len(texts)), np.diff(split))
    end = split[1:][text]
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(_ORDER):
        total[: len(hashes) - k] += np.where(at[k:] < end[: len(hashes) - k], hashes[k:] * factor, np.uint64(0))
    full = (at + SHINGLE_WORDS <= end) | (at == split[:-1][text])
    text, total = text[full], mixed(total[full])
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (total[1:] != total[:-1])])[: len(text)])
    return text[new], total[new], np.diff(np.append(new, len(text))), digests


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Logarithmic inverse document frequency of every bucket of shingles, from all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            rows += len(texts)
            for a, b in in_portions(texts, _PORTION_CHARS):
                text, hashes, _, _ = shingles(texts[a:b])
                bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
                seen += np.bincount(np.unique(text * BUCKETS + bucket) % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(held, -1), "n": np.append(seen[held], rows)})

    totals = docs.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    held = totals[totals["bucket"] >= 0]
    counts[held["bucket"].to_numpy()] = held["n"]
    documents = totals.loc[totals["bucket"] < 0, "n"].sum()
    return (np.log((documents + 1) / (counts + 1)) + 1).astype(np.float32)


def samples(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and their consistent weighted samples: one row of 32-bit values each.

    Every shingle draws r and c from a gamma distribution and b uniformly. Its weight falls into a step of a
    grid of width r shifted by b, and the shingle with the smallest c / (step's upper end) is the sample.
    """
    begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])[: len(text)])
    out = np.empty((len(begin), len(_SEEDS)), np.uint32)
    if not len(begin):
        return text[begin], out
    logs, at = np.log(weights).astype(np.float32), np.arange(len(hashes))
    for j, seed in enumerate(_SEEDS):
        bits = (hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15)
        r = _GAMMA[bits >> np.uint64(52)]
        log_c = _LOG_GAMMA[(bits >> np.uint64(40)) & np.uint64(_LEVELS - 1)]
        b = ((bits >> np.uint64(16)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        step = np.floor(logs / r + b)
        rank = log_c - r * (step - b) - r
        best = np.minimum.reduceat(((rank * 2**20).astype(np.int64) << 31) | at, begin) & 0x7FFFFFFF
        out[:, j] = mixed(hashes[best] + seed + step[best].astype(np.int64).astype(np.uint64)) >> np.uint64(32)
    return text[begin], out


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """doc_id, content (a digest of the words), chars and bands of documents with words."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in in_portions(texts, _PORTION_CHARS):
                text, hashes, counts, digests = shingles(texts[a:b])
                held, found = samples(text, hashes, counts * rarity[(hashes % np.uint64(BUCKETS)).astype(np.int64)])
                wide = found.astype(np.uint64).reshape(len(found), BANDS, ROWS)
                keys = mixed((wide * _ORDER[:ROWS]).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                ids, content = batch["doc_id"].to_numpy()[a:b][held], [digests[t] for t in held]
                chars = [len(texts[a + t]) for t in held]
                yield pd.DataFrame({"doc_id": ids, "content": content, "chars": chars, "bands": list(keys)})

    schema = "doc_id long, content binary, chars long, bands array<long>"
    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(signed, schema)


def similarities(texts: list[str], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every text with every other.

    A shingle that a text holds n times counts as n members of its set. Members that the same texts
    have in common are weighed as one.
    """
    found = []
    for a, b in in_portions(texts, _PORTION_CHARS):
        text, hashes, counts, _ = shingles(texts[a:b])
        found.append((text + a, hashes, counts))
    text, hashes, counts = (np.concatenate(part) for part in zip(*found))
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text, hashes = np.repeat(text, counts), np.repeat(hashes, counts)
    weights = rarity[(hashes % np.uint64(BUCKETS)).astype(np.int64)].astype(np.float64)
    sizes = np.bincount(text, weights, len(texts))

    members = hashes + turn.astype(np.uint64)
    order = np.argsort(members, kind="stable")
    members, text, weights = members[order], text[order], weights[order]
    begin = np.flatnonzero(np.concatenate([[True], members[1:] != members[:-1]])[: len(members)])
    holders = np.diff(np.append(begin, len(members)))
    shared = np.zeros((len(texts), len(texts)))
    if (holders > 1).any():
        held_by = np.add.reduceat(mixed(text.astype(np.uint64) + np.uint64(1)), begin)
        begin, holders, held_by = begin[holders > 1], holders[holders > 1], held_by[holders > 1]
        _, first, same = np.unique(held_by, return_index=True, return_inverse=True)
        total, begin, holders = np.bincount(same, weights[begin]), begin[first], holders[first]
        for a in range(0, len(begin), _WEIGHED):
            n = holders[a : a + _WEIGHED]
            column = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(column)) + np.repeat(begin[a : a + _WEIGHED] - (np.cumsum(n) - n), n)
            holds = np.zeros((len(texts), len(n)))
            holds[text[at], column] = 1
            shared += (holds * total[a : a + _WEIGHED]) @ holds.T
    np.fill_diagonal(shared, sizes)
    return shared / np.maximum(sizes[:, None] + sizes - shared, 1e-9)


def linked(ids: np.ndarray, close: np.ndarray) -> list[tuple[int, int]]:
    """Each document with the first one that it reaches over close pairs, unless it is that one itself."""
    apart, found = np.ones(len(ids), bool), []
    for first in range(len(ids)):
        if apart[first]:
            apart[first], reached = False, np.array([first])
            while len(reached):
                reached = np.flatnonzero(close[reached].any(0) & apart)
                apart[reached] = False
                found += [(int(i), int(ids[first])) for i in ids[reached]]
    return found


def links(signed: DataFrame, texts: DataFrame, rarity: np.ndarray, least_similarity: float) -> DataFrame:
    """Links a, b that join the similar documents, given doc_id, chars and bands, and doc_id and text.

    Documents that share a band meet under the smallest id there, so that those who meet in many bands
    meet once. A large meeting is dealt into parts, and each part joins each of the others, so that no two
    documents miss each other; the work grows with the square of the meeting.
    """
    met = signed.select("doc_id", "chars", F.explode("bands").alias("band"))
    leaders = met.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = stored(met.join(leaders.select("band", "leader"), "band").select("leader", "doc_id", "chars").distinct())
    # stored, so that a leader whom very many meet can be split below
    sizes = stored(members.groupBy("leader").agg(F.count("*").alias("n"), F.sum("chars").alias("all_chars")))
    last = F.greatest(F.col("n") / PART_DOCS, F.col("all_chars") / PART_CHARS).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), last + 1).cast("int")
    others = F.filter(F.sequence(F.lit(0), last), lambda other: (other != part) | (last == 0))
    both = F.transform(others, lambda other: F.array(F.least(part, other), F.greatest(part, other)))
    dealt = members.join(sizes, "leader").select("doc_id", "leader", F.explode(both).alias("parts"))
    held = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").distinct()

    def compared(meeting: pd.DataFrame) -> pd.DataFrame:
        close = similarities(meeting["text"].fillna("").tolist(), rarity) >= least_similarity
        return pd.DataFrame(linked(meeting["doc_id"].to_numpy(), close), columns=["a", "b"], dtype="int64")

    return dealt.join(held, "doc_id").groupBy("leader", "parts").applyInPandas(compared, "a long, b long").filter("a != b").distinct()


def group_documents(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """doc_id, component_id (the smallest id of its group) and kept, for every document with an id."""
    rarity = document_frequencies(docs)
    signed = stored(signatures(docs, rarity))
    # stored, so that both sides of the joins below are shuffled anew and a content with very many copies can be split
    contents = stored(signed.groupBy("content").agg(F.min("doc_id").alias("first_id")))
    first = signed.join(contents.select(F.col("first_id").alias("doc_id"), "content"), ["doc_id", "content"]).dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    groups = connected(links(stored(first.select("doc_id", "chars", "bands")), texts, rarity, least_similarity))
    own = signed.select("doc_id", "content").join(contents, "content").select("doc_id", "first_id")
    grouped = own.join(groups, own["first_id"] == groups["id"], "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component_id", "first_id")).alias("component_id")
    )
    ids = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    return ids.join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
