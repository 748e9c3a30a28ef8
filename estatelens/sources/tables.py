"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables, for batch and streaming readers alike.
SCHEMAS: dict[str, str] = {
    "crawl_requests": "run_id string, request_no int, city string, max_pages int, "
    "max_listings int, requested_at timestamp_ntz",
    "page_captures": "capture_id bigint, run_id string, url string, kind string, "
    "fetched_at timestamp_ntz, ok boolean, status_code int, html string",
    "listing_records": "record_id bigint, batch_id string, ingested_at timestamp_ntz, "
    "source string, reference_number string, external_id string, url string, title string, "
    "price double, city string, district string, area string, bedrooms int, bathrooms int, "
    "property_area_sqm int, plot_area_sqm int, property_type string, parking string, "
    "condition string, furnishing string, included string, postal_code string, "
    "construction_year int, online_viewing string, air_conditioning string, "
    "energy_efficiency string, price_per_sqm string, scraped_date timestamp_ntz",
    "portal_listings": "ad_code string, captured_at timestamp_ntz, headline string, "
    "asking_price string, town string, locality string, rooms int, baths int, "
    "covered_m2 double, plot_m2 double, category string, amenities array<string>",
    "saved_searches": "search_id bigint, created_at timestamp_ntz, city string, "
    "max_price double, min_bedrooms int, property_type string",
    "city_slugs": "city string, slug string",
    "feature_labels": "label string, key string, value_kind string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema; tables without one keep their own."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
