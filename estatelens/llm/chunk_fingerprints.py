"""Fingerprints of texts from content-defined chunks.

A gear hash over the last 16 bytes decides where a chunk ends, so an edit changes only the chunks
around it and later ones are found again wherever they have moved. Cutting is normalised: before
a chunk has its normal length few hashes end it, after that many do. A fingerprint is the set of a
text's distinct chunks with their lengths. One text is contained in another to the degree that
the other has its chunks, by length.

Null texts count as empty; their fingerprint is empty. An empty text is wholly contained in an empty
one and not at all in others. Equal texts have equal fingerprints. Repeated chunks count once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.codepoints import mixed
from estatelens.llm.utf8 import portions, run_hashes, text_bytes, wide

#: Bytes of the shortest, the normal and the longest chunk.
SHORTEST, NORMAL, LONGEST = 16, 32, 96
#: Hash bits that are all zero where a chunk ends: before its normal length, and after it.
FEW, MANY = 0b1111_1100_0000_0000, 0b1111_0000_0000_0000
_GEAR = (mixed(np.arange(1, 257)) >> np.uint64(48)).astype(np.uint16)
COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks, in order, and the number of chunks of every text."""
    rolling = _GEAR[data]
    for shift in (1, 2, 4, 8):  # doubling the window each time, up to the 16 bytes that a 16-bit hash remembers
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint16(shift))
    size = len(data)
    after = np.arange(1, size + 1, dtype=np.int32)

    def nearest(bits: int) -> np.ndarray:
        """For every position, the first end at or after it, with room behind the data."""
        ends = np.full(size + LONGEST + 2, size + LONGEST, np.int32)
        ends[1 : size + 1] = np.where(rolling & np.uint16(bits), size + LONGEST, after)
        return np.minimum.accumulate(ends[::-1])[::-1]

    here = np.arange(size, dtype=np.int32)
    early = nearest(FEW)[SHORTEST : SHORTEST + size]
    late = np.minimum(nearest(MANY)[NORMAL : NORMAL + size], here + LONGEST)
    follow = memoryview(np.where(early < here + NORMAL, early, late))
    ends: list[int] = []
    counts = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        had = len(ends)
        while begin < end:
            begin = follow[begin]
            ends.append(begin)
        if len(ends) > had:
            ends[-1] = end
        counts.append(len(ends) - had)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def fingerprints(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Per text, its distinct chunks in order: 48 bits of digest above 16 bits of length."""
    ends, counts = chunk_ends(data, bounds)
    start = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    chunks = run_hashes(data, start, ends) & ~np.uint64(0xFFFF) | (ends - start).astype(np.uint64)
    return [np.unique(own) for own in np.split(chunks, np.cumsum(counts)[:-1])] if len(counts) else []


def contained(one: np.ndarray, other: np.ndarray) -> float:
    """The share of one fingerprint, by length, that the other has too."""
    if not len(one):
        return float(not len(other))
    lengths = one & np.uint64(0xFFFF)
    return float(lengths[np.isin(one, other, assume_unique=True)].sum() / lengths.sum())


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def fingerprint(text: str | Column) -> Column:
    """Fingerprints of a text column, as strings."""

    @F.arrow_udf("string")
    def printed(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(a, b - a) for a, b in portions(texts))
        return pa.array([as_text(own) for part in parts for own in fingerprints(*text_bytes(part))], pa.string())

    return printed(text)


def containment(one: str | Column, other: str | Column) -> Column:
    """How far the text of one fingerprint is contained in that of another, from 0 to 1."""

    @F.arrow_udf("double")
    def shares(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([contained(from_text(a), from_text(b)) for a, b in pairs], pa.float64())

    return shares(one, other)


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text of all documents, laid out so that every one is followed by the next in its partition.

    Documents go by descending id (equal ids by text, null ids last), and the first follows the last. Ranges of ids with
    about equal numbers of documents make up the partitions. Each ends with a copy, marked so, of the document after it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", "text", key.alias("key"), key.cast("double").alias("place"))
    shares = [i / parts for i in range(1, parts)]
    inner = sorted(set(rows.approxQuantile("place", shares, 0.25 / parts) if shares else [])) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="place", outputCol="range")
    dealt = ranges.transform(rows).withColumn("range", (len(inner) - F.col("range")).cast("int")).drop("place")
    firsts = dealt.groupBy("range").agg(F.max("key").alias("key")).collect()  # one row per partition
    firsts = sorted((r["range"], r["key"]) for r in firsts)
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    schema = "first long, before int"
    edges = docs.sparkSession.createDataFrame(list(before.items()), schema)
    copied = dealt.join(F.broadcast(edges), F.col("key") == F.col("first"), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (
        copied.select("doc_id", "text", "key", F.explode(places).alias("at"))
        .select("doc_id", "text", "key", "at.*")
        .repartitionById(len(inner) + 1, "range")
        .sortWithinPartitions("range", "copy", F.desc("key"), "text")
        .select("doc_id", "text", "copy", "range")
    )


def _compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    """All rows but the last and the copies, each with its edited text and the next row."""
    data, bounds = text_bytes(rows["text"])
    places, whole = wide(data), data.tobytes()
    first = places.to_chars(bounds)
    chars = np.diff(first)
    half = chars[:-1] // 2
    cut = places.to_bytes(first[1:-1] - half)
    lead = places.to_bytes(first[1:-1] + np.minimum(half, chars[1:]))
    spans = zip(bounds[:-2].tolist(), cut.tolist(), bounds[1:-1].tolist(), lead.tolist())
    edited = [whole[a:b] + whole[c:d] for a, b, c, d in spans]
    own, other = fingerprints(data, bounds), fingerprints(*text_bytes(pa.array(edited, pa.large_binary())))
    columns = [
        rows["doc_id"].slice(0, len(edited)),
        pa.array(chars[:-1]),
        pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
        pa.array([as_text(chunks) for chunks in own[:-1]], pa.string()),
        pa.array([as_text(chunks) for chunks in other], pa.string()),
        pa.array([contained(a, b) for a, b in zip(own, other)], pa.float64()),
        pa.array([contained(a, b) for a, b in zip(own, own[1:])], pa.float64()),
    ]
    done = pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COMPARED.split(", ")])
    return done.filter(pc.invert(rows["copy"].slice(0, len(edited))))


def compare_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints stand an edit: every document against its edited text and against the next document.

    The edit replaces the last half of a text by the beginning of the next document's. Returns one row per document.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.take(pa.array([rows.num_rows - 1]))
            for begin, stop in portions(rows["text"]):
                some = rows.slice(begin, stop + 1 - begin)  # with the row after them
                if some.num_rows > 1:
                    yield _compared(some)

    return with_next(docs).mapInArrow(compared, COMPARED)
