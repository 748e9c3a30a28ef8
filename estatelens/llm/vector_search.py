"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into groups. Within a group every dimension has a list of the vectors
sorted by that component. A query reads all lists from their better ends at once, scores
each vector when first seen, and stops when its k-th best score beats the best that any
unseen vector could reach. The k best of all groups then meet per query.

Components are scaled and rounded down to whole numbers. Vectors that are null or empty or
hold null or non-finite components, and rows without an id, take no part. An id that
repeats stands once, with its smallest vector. Only vectors of one size are compared.
Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 8192
GROUP_QUERIES = 1024
#: List entries read per dimension before the first look at the bound; each further look doubles them.
FIRST_DEPTH = 2


def usable(vector: str | Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


class SortedLists:
    """A group's vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0)
        self.values = np.take_along_axis(self.vectors, self.order, 0)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors whose id is not `own`."""
        rows, start, depth = len(self.ids), 0, min(FIRST_DEPTH, len(self.ids))
        up, seen, scores = query > 0, self.ids == own, np.full(len(self.ids), -np.inf)
        while True:
            read = np.zeros(rows, bool)
            read[np.where(up, self.order[rows - depth : rows - start], self.order[start:depth])] = True
            new = np.flatnonzero(read & ~seen)
            seen[new], scores[new] = True, self.vectors[new] @ query
            least = np.partition(scores, -k)[-k] if k <= rows else -np.inf
            bound = query @ np.where(up, self.values[rows - depth], self.values[depth - 1])
            if least > bound or seen.all():
                kept = np.flatnonzero((scores >= least) & (scores > -np.inf))
                best = kept[np.argsort(-scores[kept], kind="stable")][:k]
                return best, scores[best]
            start, depth = depth, min(2 * depth, rows)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, *, scale: float = 256.0) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors; both inputs have vec_id and embedding."""

    def whole_numbers(df: DataFrame) -> DataFrame:
        rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return (
            df.filter("vec_id is not null")
            .filter(usable("embedding"))
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
            .select("vec_id", rounded.alias("vector"), F.size("embedding").alias("dims"))
        )

    rows, asked = whole_numbers(vectors), whole_numbers(queries)
    groups = vectors.count() // GROUP_ROWS + 1
    query_groups = queries.count() // GROUP_QUERIES + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")
    own_query = F.pmod(F.xxhash64("vec_id"), F.lit(query_groups)).alias("query_group")
    # each group of queries meets each group of vectors in a task of its own
    rows = rows.select("*", own, F.explode(F.expr(f"sequence(0L, {query_groups - 1}L)")).alias("query_group"))
    asked = asked.select("*", own_query, F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"))
    keys = ["dims", "group", "query_group"]

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            lists = SortedLists(held["vec_id"].to_numpy(), np.stack(held["vector"]))
            for query_id, vector in zip(asked["vec_id"], asked["vector"]):
                at, scores = lists.top(vector, query_id, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": lists.ids[at], "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
