"""A stored table of listing versions that later loads, late records included, are merged into.

Layout under the store folder (all Parquet, cut into buckets by listing)::

    sightings/batch_id=N   what load N saw of its listings, one row per listing and moment
    versions/batch_id=N    all versions of the listings in load N, as they stand after it

A load reads the earlier sightings of its own listings only. Readers take each listing's versions
from the last load that held it, so the order of loads doesn't matter. Repeating a load replaces
its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.records import LISTING_KEY, clean_listings
from estatelens.operators.versions import VERSION_COLUMNS, listing_versions, sightings
from estatelens.streaming.common import read_batches

N_BUCKETS = 16
_TRACKED_DDL = "price double, property_type string, bedrooms int, bathrooms int, property_area_sqm int, condition string, furnishing string"
SIGHTINGS_DDL = f"source string, external_id string, scraped_date timestamp_ntz, record_id bigint, {_TRACKED_DDL}, bucket int"
VERSIONS_DDL = f"source string, external_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, {_TRACKED_DDL}, n_records bigint, bucket int"


def _write(df: DataFrame, folder: str) -> None:
    """Write rows by bucket; a bucket that a single listing fills is split into several files."""
    bucket = F.pmod(F.xxhash64(*LISTING_KEY), F.lit(N_BUCKETS)).cast("int")
    df.withColumn("bucket", bucket).hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(folder)


def load_versions(spark: SparkSession, store: str, records: DataFrame, seq: int) -> None:
    """Merge load ``seq`` (1, 2, ...) of listing records into the store."""
    _write(sightings(clean_listings(records)), f"{store}/sightings/batch_id={seq}")
    seen = read_batches(spark, f"{store}/sightings", SIGHTINGS_DDL, before=seq + 1)
    listings = seen.where(F.col("batch_id") == seq).select(*LISTING_KEY, "bucket").distinct()
    touched = [r[0] for r in listings.select("bucket").distinct().collect()]  # at most N_BUCKETS numbers
    own = seen.where(F.col("bucket").isin(touched)).join(listings, LISTING_KEY, "left_semi")
    _write(listing_versions(own), f"{store}/versions/batch_id={seq}")


def versions(spark: SparkSession, store: str) -> DataFrame:
    """Every listing's versions after all loads."""
    loaded = read_batches(spark, f"{store}/versions", VERSIONS_DDL)
    last = loaded.groupBy(*LISTING_KEY).agg(F.max("batch_id").alias("batch_id"))
    return loaded.join(last, [*LISTING_KEY, "batch_id"], "left_semi").select(*VERSION_COLUMNS)
