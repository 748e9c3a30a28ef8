"""Exact order statistics that stay distributed for very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    extra_aggs: Sequence[Column] = (),
    pre_aggs: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group of ``keys``.

    Instead of gathering each group's values in one task, values are first
    counted per (group, value) with a map-side partial aggregate, then a
    running count over the distinct values of each group locates the two
    ranks around ``(n - 1) * p``. Only distinct values cross the shuffle and
    the window sorts spill to disk, so a group holding a large share of the
    rows does not have to fit in memory. Null values are ignored; groups
    without values are absent. ``extra_aggs`` are computed over the per-value
    rows and may use the columns ``_c`` (row count of the value), ``value``
    and the columns made by ``pre_aggs``, which are aggregates over the input
    rows of each (group, value). ``weight`` names a column that says how many
    rows each input row stands for.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"), *pre_aggs)
    )
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumn("_end", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        aggs.append(F.min(F.when(F.col("_end") > F.floor(pos), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_end") > F.ceil(pos), F.col(value))).alias(f"_{name}_hi"))
    agg = ranked.groupBy(*keys).agg(*aggs, *extra_aggs)
    out = agg
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out = out.withColumn(name, lo + frac * (hi - lo))
    drop = [f"_{n}_{s}" for n in probs for s in ("lo", "hi")]
    return out.drop(*drop).withColumnRenamed("_n", "_n_values")
