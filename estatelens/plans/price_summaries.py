"""Monthly price summaries per city that new loads extend without reading earlier prices.

Layout under the store folder (all Parquet)::

    ids/batch_id=N         record ids that load N brought first
    summaries/batch_id=N   per city and month, the number of load N's prices and a sketch of them

The sketches (KLL) can be merged, so quartiles over any span of months come from the summaries
alone. Their rank is off by well under one percent of the prices covered. Repeating a load
replaces its own folders; a record id that another load brought before counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.timeutil import month_start
from estatelens.operators.records import clean_listings
from estatelens.streaming.common import read_batches, write_batch

SUMMARY_DDL = "city string, period date, n bigint, sketch binary"
#: Size of the sketches: a rank error of about 0.3 percent, in up to 30 KB per city and month.
SKETCH_SIZE = 1000


def load_prices(spark: SparkSession, store: str, records: DataFrame, seq: int) -> None:
    """Add the unit prices of load ``seq`` (1, 2, ...) to the summaries."""
    known = read_batches(spark, f"{store}/ids", "record_id bigint", before=seq).select("record_id")
    write_batch(records.select("record_id").distinct().join(known, "record_id", "left_anti"), f"{store}/ids", seq)
    new = spark.read.schema("record_id bigint").parquet(f"{store}/ids/batch_id={seq}")
    priced = clean_listings(records.join(new, "record_id", "left_semi")).where("city is not null and unit_price is not null")
    summary = priced.groupBy("city", month_start(F.col("scraped_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("unit_price", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    write_batch(summary, f"{store}/summaries", seq)


def yearly_quartiles(spark: SparkSession, store: str) -> DataFrame:
    """Per city and month with prices: their number and quartiles over that month and the eleven before it."""
    loaded = read_batches(spark, f"{store}/summaries", SUMMARY_DDL)
    months = loaded.groupBy("city", "period").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    covering = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda later: F.add_months("period", later)))
    spread = months.select("city", covering.alias("period"), "n", "sketch")
    year = spread.join(months.select("city", "period"), ["city", "period"], "left_semi").groupBy("city", "period").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return year.withColumn("q", quartiles).select("city", "period", "n", *(F.col("q")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))))
