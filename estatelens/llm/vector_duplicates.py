"""Near-duplicate vectors: all links by cosine, and one representative per group.

Spherical k-means divides the sphere into cells. A vector belongs to the cell of its nearest
centre and also visits every cell that a linked vector could belong to: the distance to
the plane between two centres bounds the distance to anything beyond it. So each vector
meets all its links in its own cell, and the result is that of comparing everything. Tasks
compare large blocks of vectors, cell by cell, by matrix products.

Only vectors with the same label and size are compared. Vectors that are null, empty or zero,
hold null or non-finite components, or have no label link with nothing. Rows without an id are
left out. An id that repeats stands once, with its smallest label and vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected
from estatelens.llm.vector_search import usable
from estatelens.session import stored

#: Numbers in a block of vectors, at most: 32 MB in double precision.
BLOCK_VALUES = 1 << 22
#: Rows and columns of one matrix of cosines.
TILE_ROWS = 2048
#: Only vectors that are equal in these columns are compared.
ALIKE = ["label", "dims"]


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, cells: int, sample_rows: int = 10_000, rounds: int = 10) -> dict[int, np.ndarray]:
    """Centres by vector size, from a sample of at most `sample_rows` chosen by hash."""
    sample = vectors.select("vec_id", "embedding", "dims").orderBy(F.xxhash64("vec_id")).limit(sample_rows).toPandas()
    found = {}
    for dims, rows in sample.groupby("dims"):
        points = unit(rows["embedding"])
        centres = points[:cells]
        for _ in range(rounds):
            nearest = (points @ centres.T).argmax(1)
            sums = np.stack([points[nearest == c].sum(0) for c in range(len(centres))])
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
        found[int(dims)] = centres
    return found


def visited(points: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own cell, and which cells hold or could hold a point within `reach` of it."""
    near = points @ centres.T
    own = near.argmax(1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[own]
    return own, near[np.arange(len(points)), own][:, None] - near <= reach * apart + 1e-9


def local_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the rows and columns of a link matrix; -1 without links."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(1)):
        if rows[start] >= 0:
            continue
        new = np.array([start])
        while len(new):
            rows[new] = start
            reached = np.flatnonzero(linked[new].any(0) & (columns < 0))
            columns[reached] = start
            new = np.flatnonzero(linked[:, reached].any(1) & (rows < 0))
    return rows, columns


def compare_blocks(
    ids: np.ndarray, points: np.ndarray, left: np.ndarray, right: np.ndarray, centres: np.ndarray, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows `left` and `right` of `points`: how many each row has, and the first row it is connected to.

    `left` and `right` are the same rows or have none in common. Each cell's rows of `left` are multiplied with the rows
    of `right` that visit the cell, some thousand at a time.
    """
    n_links, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
    reach, same = float(np.sqrt(2 - 2 * least_cosine)), left is right
    own = visited(points[left], centres, reach)[0]
    visits = visited(points[right], centres, reach)[1]
    for cell in np.unique(own):
        held, visitors = left[own == cell], right[visits[:, cell]]
        for i in range(0, len(held), TILE_ROWS):
            some = held[i : i + TILE_ROWS]
            for j in range(0, len(visitors), TILE_ROWS):
                others = visitors[j : j + TILE_ROWS]
                linked = points[some] @ points[others].T >= least_cosine
                if same:
                    linked &= ids[some][:, None] != ids[others]
                if not linked.any():
                    continue
                n_links[some] += linked.sum(1)
                if not same:
                    n_links[others] += linked.sum(0)
                rows, columns = local_groups(linked)
                ends = np.concatenate([some[rows >= 0], others[columns >= 0]])
                first = joined(first, ends, some[np.concatenate([rows[rows >= 0], columns[columns >= 0]])])
    return n_links, first


def joined(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`first`, the first row of each row's group, after the groups of the rows `a` and `b` are joined pair by pair."""
    first = first.copy()
    while (first[a] != first[b]).any():
        np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
        while (first != first[first]).any():
            first = first[first]
    return first


def block_pairs(vectors: DataFrame) -> DataFrame:
    """Every vector once for each pair of blocks (`a`, `b`) that its own `block` is part of.

    Vectors of one label and size are dealt into blocks of up to about BLOCK_VALUES numbers.
    """
    blocks = F.ceil(F.count("*") * F.col("dims") / F.lit(BLOCK_VALUES)).cast("int").alias("blocks")
    held = vectors.join(vectors.groupBy(*ALIKE).agg(blocks), ALIKE).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    return held.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        *ALIKE, F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "vec_id", "embedding"
    )


def find_links(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """vec_id, n_links and root: partial link counts, and links that connect the same vectors as all links do.

    A task compares two blocks, so a vector is sent once for each block and not for each cell that it visits.
    """
    vectors = stored(vectors)
    cells = max(1, round(vectors.count() ** 0.5 / 32))
    centres = fit_centres(vectors, cells)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, dims, a, b = key
        rows = rows.sort_values("vec_id")  # so that the first row of a group has its smallest id
        ids, block, points = rows["vec_id"].to_numpy(), rows["block"].to_numpy(), unit(rows["embedding"])
        left = np.flatnonzero(block == a)
        right = left if a == b else np.flatnonzero(block == b)
        # a size that the sample missed has a single cell
        n_links, first = compare_blocks(ids, points, left, right, centres.get(dims, points[:1]), least_cosine)
        return pd.DataFrame({"vec_id": ids, "n_links": n_links, "root": ids[first]})[n_links > 0]

    return block_pairs(vectors).groupBy(*ALIKE, "a", "b").applyInPandas(compare, "vec_id long, n_links long, root long")


def group_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector, given vec_id, embedding and label."""
    single = vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = single.select("vec_id", "row.label", "row.embedding")
    nonzero = F.exists("embedding", lambda x: x != 0)
    compared = rows.filter(F.col("label").isNotNull()).filter(usable("embedding")).filter(nonzero)
    found = stored(find_links(compared.withColumn("dims", F.size("embedding")), least_cosine))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected(found.select("vec_id", "root")).withColumnRenamed("id", "vec_id")
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
