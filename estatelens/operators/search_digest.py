"""What is new for saved searches: fitting listings that appeared, or became cheaper, within a week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.records import LISTING_KEY, current_listings
from estatelens.operators.search_index import fitting


def saved_search_digest(clean: DataFrame, searches: DataFrame, days: int = 7) -> DataFrame:
    """A row per search and fitting listing with news since ``days`` before the latest record.

    ``old_price`` is what the listing asked at that time. ``now_affordable`` tells whether that was above the search's limit.
    """
    since = clean.select(F.max("scraped_date") - F.make_dt_interval(days=F.lit(days))).scalar()
    known = (F.col("scraped_date") <= since) & F.col("price").isNotNull()
    old = clean.where(known).groupBy(*LISTING_KEY).agg(F.max_by("price", F.struct("scraped_date", "record_id")).alias("old_price"))
    news = F.when(F.col("first_seen") > since, "new").when(F.col("price") < F.col("old_price"), "price_drop")
    listings = current_listings(clean).where("price is not null").join(old, LISTING_KEY, "left").withColumn("news", news)
    return fitting(listings.where("news is not null"), searches).select(
        "search_id", *LISTING_KEY, "news", "price", "old_price",
        F.coalesce(F.col("old_price") > F.col("max_price"), F.lit(False)).alias("now_affordable"),
    )
