"""Running maxima over an arrival order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_prior_max(df: DataFrame, value: str = "scraped_date", out: str = "_prior", carried=None,
                   order: tuple = ("ingested_at", "record_id"), bucket: str = "minute") -> DataFrame:
    """Add, per row, the greatest ``value`` among rows earlier in ``order``.

    Rows are cut into arrival buckets (the minute or hour of ``order[0]``, as
    written, so the session time zone has no say): a
    running max inside each bucket, plus a carry of the maxima of all earlier
    buckets from a one-row-per-bucket summary. ``carried`` is a maximum from
    rows before ``df`` altogether (for example earlier micro-batches).
    """
    first = order[0]
    digits = {"hour": 13, "minute": 16}[bucket]  # of yyyy-MM-dd HH:mm:ss
    df = df.withColumn("_bucket", F.substring(F.col(first).cast("timestamp_ntz").cast("string"), 1, digits))
    buckets = df.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.lit(carried).cast("timestamp_ntz"), F.col("_carry"), F.max(value).over(inside))
    return df.join(carry, "_bucket", "left").withColumn(out, prior).drop("_bucket", "_carry")
