"""Connected components of a graph given by its links, in rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import stored


def connected(links: DataFrame) -> DataFrame:
    """id and component_id (the smallest id reachable) of every node with a link; `links` has two long columns.

    Each round hangs the larger neighbours of a node below its smallest one, then the smaller ones, until
    every node hangs directly below the smallest id of its component. The number of rounds grows with the
    logarithm of the longest path. Links of a node to itself and links with nulls are ignored.
    """
    a, b = links.columns
    tree = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("above")).distinct()
    )
    state = None
    while state != (state := tree.agg(F.count("*"), F.sum(F.xxhash64("id", "above").cast("decimal(38,0)"))).first()):
        tops = tree.groupBy("id").agg(F.min("above").alias("top"))
        raised = tree.join(tops.withColumnRenamed("id", "above"), "above", "left").select("id", F.coalesce("top", "above").alias("above"))
        tops = raised.groupBy("id").agg(F.min("above").alias("top"))
        joined = raised.join(tops, "id")
        beside = joined.filter("above != top").select(F.col("above").alias("id"), F.col("top").alias("above"))
        tree = stored(tops.select("id", F.col("top").alias("above")).union(beside).distinct())
    top = tree.select(F.col("above").alias("id")).distinct()
    return tree.select("id", F.col("above").alias("component_id")).union(top.select("id", F.col("id").alias("component_id")))
