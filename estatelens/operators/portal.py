"""The second site's feed: its current ads and alignment with the site's records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.config import PORTAL_TOWN_SPELLINGS
from estatelens.functions.prices import price_from_text
from estatelens.functions.stats import exact_quantiles
from estatelens.functions.text import canonical_city, strip_ws


def portal_current_ads(portal: DataFrame) -> DataFrame:
    """Latest capture of each ad with its parsed price, capture count and distinct prices.

    The latest capture has the greatest captured_at; among equal times the
    greatest parsed price wins, nulls last.
    """
    rows = portal.withColumn("price", price_from_text(F.col("asking_price")))
    order = F.struct(
        "captured_at", F.col("price").isNotNull(), F.coalesce(F.col("price"), F.lit(float("-inf")))
    )
    agg = rows.groupBy("ad_code").agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_captures"),
        F.count_distinct("price").alias("n_prices"),
        F.max_by(F.struct("price", "town", "category"), order).alias("_latest"),
    )
    return agg.select("ad_code", "first_seen", "last_seen", "n_captures", "n_prices", "_latest.*")


MERGED_COLUMNS = [
    "source", "external_id", "scraped_date", "price", "city", "property_type", "bedrooms",
    "bathrooms", "property_area_sqm", "amenities",
]


def portal_as_listings(portal: DataFrame, source_name: str = "portal") -> DataFrame:
    """Map the feed's own schema onto the listing columns."""
    return portal.select(
        F.lit(source_name).alias("source"),
        F.col("ad_code").alias("external_id"),
        F.col("captured_at").alias("scraped_date"),
        price_from_text(F.col("asking_price")).alias("price"),
        F.coalesce(canonical_city(F.col("town"), PORTAL_TOWN_SPELLINGS), strip_ws(F.col("town"))).alias("city"),
        F.col("category").alias("property_type"),
        F.col("rooms").alias("bedrooms"),
        F.col("baths").alias("bathrooms"),
        F.col("covered_m2").alias("property_area_sqm"),
        "amenities",
    )


def merge_sources(clean: DataFrame, portal: DataFrame) -> DataFrame:
    """Cleaned site records and the mapped feed in one schema; no cross-site matching."""
    site = clean.select(
        *[F.col(c).cast("double").alias(c) if c == "property_area_sqm" else F.col(c) for c in MERGED_COLUMNS]
    )
    return site.unionByName(portal_as_listings(portal))


def source_price_comparison(merged: DataFrame) -> DataFrame:
    """Median asking price per square metre per city, property type and source."""
    rows = merged.where(
        F.col("city").isNotNull() & (F.col("price") > 0) & (F.col("property_area_sqm") > 0)
    ).withColumn("unit", F.col("price") / F.col("property_area_sqm"))
    return exact_quantiles(
        rows, ["city", "property_type", "source"], "unit", {"median_unit": 0.5},
        extra_aggs=[F.sum("_c").alias("n")],
    ).select("city", "property_type", "source", "n", "median_unit")
