"""Best-fit decreasing packing of tokenised documents into fixed-length sequences.

Documents of one length are interchangeable, so the packing of any number of them is
planned from their counts per length: at most as many numbers as a sequence has
tokens. The plan places lengths in decreasing order, each into the tightest open
sequence that holds it, found by a segment tree over the remaining capacities. Its
steps assign whole ranges of equally long pieces, and every piece looks up its own
place by its number among the pieces of its length.

Null texts are read as empty; an empty document is its end token alone. Longer documents
than a sequence are cut into full pieces after a first one that may be shorter. Repeated
rows are packed each. Null ids are kept as they are.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class Steps(NamedTuple):
    """Packing steps by length and first number: where the pieces of each range go."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


class OpenSequences:
    """Ranges of open sequences by remaining capacity, under a segment tree that marks the capacities in use."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.used[node] = bool(self.ranges[capacity])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self.ranges[capacity].append((first, count))
            self._mark(capacity)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the range of sequences with the least capacity that holds `length`."""
        node = self.leaves + length
        while not self.used[node]:
            while node % 2:  # a right child: what follows lies under an ancestor's right neighbour
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        found = self.ranges[capacity].pop()
        self._mark(capacity)
        return capacity, *found


def plan(counts: dict[int, int], capacity: int) -> Steps:
    """Place counts[length] pieces of every length, longest first, each into the tightest open sequence.

    A sequence that takes a piece is the tightest one for the next of the same length as
    long as that fits, so whole ranges of sequences fill in one step.
    """
    steps, opened, sequences = [], OpenSequences(capacity), 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        placed, left = 0, counts[length]
        while left:
            found = opened.take_tightest(length)
            room, first, count = found or (capacity, sequences, -(-left // (capacity // length)))
            sequences += 0 if found else count
            each = room // length
            full = min(count, left // each)
            if full:
                steps.append((length, placed, each, first, capacity - room))
                opened.add(room - each * length, first, full)
                placed, left = placed + full * each, left - full * each
            if full < count and left:
                steps.append((length, placed, left, first + full, capacity - room))
                opened.add(room - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            opened.add(room, first + full, count - full)
    columns = np.array(steps, np.int64).reshape(-1, 5)
    return Steps(*columns[np.lexsort((columns[:, 1], columns[:, 0]))].T)


def look_up(steps: Steps, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers among their length."""
    span = int(max(number.max(initial=0), steps.first.max(initial=0))) + 1
    at = np.searchsorted(steps.length * span + steps.first, length * span + number, side="right") - 1
    within = number - steps.first[at]
    return steps.sequence[at] + within // steps.each[at], steps.offset[at] + within % steps.each[at] * length


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to items of 1 to `capacity` tokens each; input columns of those names are replaced."""
    kept = [c for c in items.columns if c not in ("sequence_id", "offset", "_task", "_number")]

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for rows in batches:
            sizes = rows[length].to_numpy()
            if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
                raise ValueError(f"items must have 1 to {capacity} tokens")
            number = rows.groupby(length).cumcount().to_numpy() + seen[sizes]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield rows.assign(_task=task, _number=number)

    chosen = items.select(*kept)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in chosen.schema)}, _task long, _number long"
    # numbers depend on the order in which rows arrive, so they are stored before anything is derived from them
    pieces = stored(chosen.mapInPandas(numbered, schema))
    by_task = pieces.groupBy("_task", length).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", length, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    totals = {r[length]: r["n"] for r in by_task.groupBy(length).agg(F.sum("_n").alias("n")).collect()}  # one row per length
    steps = plan(totals, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = look_up(steps, sizes.to_numpy(np.int64), numbers.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        pieces.join(before, ["_task", length])
        .withColumn("_at", placed(F.col(length), F.col("_number") + F.col("_before")))
        .select(*kept, "_at.sequence_id", "_at.offset")
    )


@cache
def encoder(ranks_path: str):
    """One encoder per Python worker and rank file; the end-of-text string in a text stands for its own id."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(
    docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, *, with_ids: bool = False
) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids_crc32 and, on request, the packed 32-bit ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path).encode_to_numpy
        for docs in batches:
            rows = []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    own = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out if with_ids else out.drop(columns="ids")

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: the ids of all their pieces, in order. A sequence's size bounds each group."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(in_order.alias("pieces")).select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.aggregate("pieces", F.lit(b""), lambda whole, piece: F.concat(whole, piece["ids"])).alias("ids"),
    )
