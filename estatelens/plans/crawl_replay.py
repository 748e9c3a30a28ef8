"""Crawl replay: captured index and detail pages to 25-field listing records.

Plan, for all requests at once::

    requests + index captures -> choose pages -> parse -> cut off -> cards -> valid -> cap
    detail captures -> parse (once per run and url) -> locations, features, unit price
    capped cards LEFT JOIN detail columns ON (run_id, url) -> listing records

Requests are not processed one by one: the union over requests is a single
plan, so the result does not depend on how requests are batched.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.config import DEFAULT_PROFILE, DETAIL_KEYS, RECORD_COLUMNS, SiteProfile
from estatelens.functions.text import blank_to_null, canonical_city, fold_greek
from estatelens.operators import crawl, details
from estatelens.session import materialize

CARD_KEY = crawl.CARD_KEY


@dataclass
class CrawlReplay:
    """The intermediate tables of a crawl replay, each built once on demand."""

    requests: DataFrame
    captures: DataFrame
    slugs: DataFrame
    labels: DataFrame | None = None
    profile: SiteProfile = DEFAULT_PROFILE

    @cached_property
    def latest(self) -> DataFrame:
        # One row per page address, read by both the index and the detail side.
        return materialize(crawl.latest_captures(self.captures.drop("html")), "latest_captures")

    @cached_property
    def chosen(self) -> DataFrame:
        return crawl.without_replaced(self.captures, self.latest)

    @cached_property
    def parsed_index(self) -> DataFrame:
        # Stored once: several branches of the plan read the parse result, and
        # the Python parse should run once, with lineage cut for recovery.
        return materialize(crawl.parsed_index_pages(self.chosen, self.profile), "parsed_index_pages")

    @cached_property
    def selected(self) -> DataFrame:
        return crawl.select_index_pages(self.requests, self.slugs, self.latest, self.profile)

    @cached_property
    def cards(self) -> DataFrame:
        return crawl.extract_cards(self.selected, self.parsed_index)

    @cached_property
    def kept_pages(self) -> DataFrame:
        return crawl.page_cutoff(self.selected, self.parsed_index)

    @cached_property
    def valid(self) -> DataFrame:
        return crawl.valid_cards(self.cards, self.profile)

    @cached_property
    def capped(self) -> DataFrame:
        return crawl.cap_listings(self.valid, self.kept_pages, self.requests)

    @cached_property
    def parsed_details(self) -> DataFrame:
        return materialize(details.parsed_detail_pages(self.chosen, self.profile), "parsed_detail_pages")

    @cached_property
    def details(self) -> DataFrame:
        return details.extract_details(self.latest, self.parsed_details)

    @cached_property
    def locations(self) -> DataFrame:
        return details.detail_locations(self.details, self.profile)

    @cached_property
    def features(self) -> DataFrame:
        if self.labels is None:
            raise ValueError("feature labels are needed to type detail features")
        return details.match_features(self.details, self.labels, self.profile)

    @cached_property
    def pivot(self) -> DataFrame:
        return details.pivot_features(self.details, self.features)

    @cached_property
    def unit_prices(self) -> DataFrame:
        return details.unit_prices(self.details, self.pivot)

    def detail_columns(self) -> DataFrame:
        """Per (run_id, url): location, typed features, unit price and capture time.

        Parses each detail page once and derives every detail column from that
        one pass (the header price is read from the page text before the text
        is dropped).
        """
        d = self.details
        header = F.replace(
            F.nullif(F.regexp_extract("page_text", r"€([0-9,.]+)/m²", 1), F.lit("")), F.lit(","), F.lit("")
        )
        base = d.select("run_id", "url", F.col("fetched_at").alias("detail_fetched_at"), header.alias("_header"))
        cols = (
            base.join(self.locations, ["run_id", "url"], "left")
            .join(self.pivot.withColumnRenamed("price_per_sqm", "_feature_ppsqm"), ["run_id", "url"], "left")
            .withColumn("price_per_sqm", F.coalesce("_feature_ppsqm", "_header"))
            .drop("_feature_ppsqm", "_header")
        )
        return cols

    def card_columns(self) -> DataFrame:
        """Kept cards with id, address, price and the card's own fallbacks."""
        c = self.capped
        external_id, url = crawl.listing_identity(F.col("href"), self.profile)
        return c.select(
            *CARD_KEY, "title", "fetched_at",
            external_id.alias("external_id"),
            url.alias("url"),
            crawl.price_from_text(F.col("price_text")).alias("price"),
            crawl.card_bedrooms(F.col("card_text")).alias("card_bedrooms"),
            crawl.card_area(F.col("card_text")).alias("card_area"),
        )

    def assembled(self) -> DataFrame:
        """Cards enriched with their detail page, with the crawler's precedence and defaults.

        A fallback applies only when the detail value is null; '' is a value.
        """
        joined = self.card_columns().join(self.detail_columns(), ["run_id", "url"], "left")
        default_city = F.lit(self.profile.default_city).cast("string")
        out = {
            "source": F.lit(self.profile.source_name),
            "reference_number": F.coalesce("reference_number", "external_id"),
            "city": F.coalesce(F.col("city"), default_city),
            "district": F.coalesce(F.col("district"), F.lit("")),
            "area": F.coalesce(F.col("area"), F.col("card_area"), F.lit("")),
            "bedrooms": F.coalesce(F.col("bedrooms"), F.col("card_bedrooms")),
            "scraped_date": F.coalesce(F.col("detail_fetched_at"), F.col("fetched_at")),
        }
        return joined.withColumns(out)

    def listings(self) -> DataFrame:
        """25-field listing records, one per kept card, with the card key."""
        return self.assembled().select(*CARD_KEY, *[F.col(n).cast(t).alias(n) for n, t in RECORD_COLUMNS])


#: The site's pages read without the crawler's faults: absolute links, sizes with thousands marks, unknown cities.
CORRECTED_PROFILE = replace(
    DEFAULT_PROFILE, default_city=None, keep_absolute_links=True, grouped_digit_keys=("property_area_sqm", "plot_area_sqm")
)


def listing_catalog(listings: DataFrame) -> DataFrame:
    """One row per home (external_id) from replayed listings: its latest values, cleaned, and when it was seen."""
    order = F.struct("scraped_date", *[F.col(c) for c in CARD_KEY])
    values = [
        "url", "title", F.when(F.col("price") > 0, F.col("price")).alias("price"), canonical_city(F.col("city")).alias("city"),
        blank_to_null(F.col("district")).alias("district"), blank_to_null(F.col("area")).alias("area"),
        fold_greek(blank_to_null(F.col("property_type"))).alias("property_type"),
        "bedrooms", "bathrooms", "property_area_sqm", "plot_area_sqm",
    ]
    return listings.groupBy("external_id").agg(
        F.max_by(F.struct(*values), order).alias("_l"),
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_seen"),
    ).select("external_id", "_l.*", "first_seen", "last_seen", "n_seen")


ASSEMBLED_COLUMNS = [
    "run_id", "request_no", "page_no", "card_pos", "reference_number", "external_id", "city",
    "district", "area", "bedrooms", "price", "price_per_sqm",
]

DETAIL_KEY_NAMES = [k for k, _ in DETAIL_KEYS]


def ingest_log(requests: DataFrame, captures: DataFrame, listings: DataFrame) -> DataFrame:
    """Per crawl run: capture time span, pages by kind, failures, requests and listings."""
    req = crawl.unique_requests(requests).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_requests"))
    cap = captures.groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count_if(F.col("kind") == "index").alias("n_index"),
        F.count_if(F.col("kind") == "detail").alias("n_detail"),
        F.count_if(~F.col("ok")).alias("n_failed"),
    )
    lst = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n_listings"))
    zero = F.lit(0).cast("bigint")
    return req.join(cap, "run_id", "left").join(lst, "run_id", "left").select(
        "run_id", "started_at", "ended_at",
        F.coalesce("n_index", zero).alias("n_index"),
        F.coalesce("n_detail", zero).alias("n_detail"),
        F.coalesce("n_failed", zero).alias("n_failed"),
        "n_requests",
        F.coalesce("_n_listings", zero).alias("n_listings"),
    )
