"""Jobs wired to a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables (``listing_records.parquet``, ``page_captures.parquet``, ...) and
returns the job's result as a DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.config import DEFAULT_PROFILE, SiteProfile
from estatelens.functions.prices import price_from_text
from estatelens.operators import (
    comparisons, crawl, crawl_activity, details, feeds, market, place_names, portal, price_models, records, search_digest, synthetic,
    valuation,
)
from estatelens.plans import exports
from estatelens.session import materialize, new_output_dir
from estatelens.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_records")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return records.clean_listings(_records(spark, folder))


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return records.listing_state(_clean(spark, folder))


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per delivered listing record."""
    return _clean(spark, folder)


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing key with first and last sighting."""
    return records.current_listings(_clean(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per price change of a listing."""
    return records.price_changes(_clean(spark, folder))


def text_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Bedrooms, bathrooms and size read from each record's title."""
    return records.text_attributes(_records(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once and the batches that repeated them."""
    return records.duplicate_deliveries(_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per day, with late and out-of-order counts."""
    return records.late_arrivals(_records(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality checks per source."""
    return records.quality_report(_records(spark, folder))


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean price over all stored records."""
    return market.price_summary(_records(spark, folder))


def city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per stored city value, ranked."""
    return market.value_counts(_records(spark, folder), "city")


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per stored property type, ranked."""
    return market.value_counts(_records(spark, folder), "property_type")


def preview_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten records in arrival order."""
    return market.preview(_records(spark, folder))


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count and price range overall, per city and per property type."""
    return market.market_overview(_records(spark, folder))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly median unit price per city with month-on-month change."""
    return market.price_trends(_clean(spark, folder))


def market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price quartiles by city, type and bedrooms with subtotals."""
    return market.market_profile(_state(spark, folder))


def approx_market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The market profile with approximate quartiles for very large inputs."""
    return market.approx_market_profile(_state(spark, folder))


def approx_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records and approximate distinct listings per city and month."""
    return market.approx_distinct_listings(_clean(spark, folder))


def days_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """Time on market per city and property type."""
    return market.days_on_market(_state(spark, folder))


def amenity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings offering each amenity, per city."""
    return market.amenity_counts(_state(spark, folder))


def district_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price median and range per city and district."""
    return market.district_unit_prices(_state(spark, folder))


def new_listings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Listings first and last seen per month and city."""
    return market.new_listings_per_month(_state(spark, folder))


def price_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price drops and rises per city."""
    clean = _clean(spark, folder)
    return market.price_change_summary(records.price_changes(clean), records.current_listings(clean))


def top_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the twenty largest falls from first to current price."""
    clean = _clean(spark, folder)
    return market.top_price_drops(clean, records.current_listings(clean))


def stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings unseen for over thirty days before the latest record."""
    raw = _records(spark, folder)
    return market.stale_listings(records.current_listings(records.clean_listings(raw)), raw)


def portal_current_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Latest capture of each ad on the second site."""
    return portal.portal_current_ads(read_table(spark, folder, "portal_listings"))


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both sites' listings in one schema."""
    return portal.merge_sources(_clean(spark, folder), read_table(spark, folder, "portal_listings"))


def source_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per square metre per city, type and source."""
    return portal.source_price_comparison(merge_sources(spark, folder))


# ---------------------------------------------------------------------------
# Crawl replay over captured pages


def _replay(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> "CrawlReplay":
    from estatelens.plans.crawl_replay import CrawlReplay

    return CrawlReplay(
        requests=read_table(spark, folder, "crawl_requests"),
        captures=read_table(spark, folder, "page_captures"),
        slugs=read_table(spark, folder, "city_slugs"),
        labels=read_table(spark, folder, "feature_labels"),
        profile=profile,
    )


def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One chosen capture per run, page address and kind."""
    return _replay(spark, folder).latest


def select_index_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawl request's captured index pages."""
    return _replay(spark, folder).selected


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Listing cards of the selected index pages."""
    return _replay(spark, folder).cards.drop("fetched_at")


def valid_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with a title element and a listing link."""
    return _replay(spark, folder).valid.select(*crawl.CARD_KEY, "title", "href")


def identify_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing id and address of each valid card."""
    return crawl.identify_listings(_replay(spark, folder).valid)


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Card price text read as a number."""
    return crawl.normalize_prices(_replay(spark, folder).cards)


def card_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback bedrooms and neighbourhood from card text."""
    return crawl.card_fallbacks(_replay(spark, folder).cards)


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Index pages read before each request's first failed, missing or empty page."""
    return _replay(spark, folder).kept_pages


def cap_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The first max_listings valid cards of each request."""
    return _replay(spark, folder).capped.select(*crawl.CARD_KEY, "rank")


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates and kept listings per page, request and run."""
    r = _replay(spark, folder)
    return crawl.run_counts(r.requests, r.kept_pages, r.capped)


def requested_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Kept cards and their card price range per crawl request."""
    r = _replay(spark, folder)
    priced = r.capped.withColumn("price", price_from_text(F.col("price_text")))
    return crawl.requested_city_prices(r.requests, priced)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found in crawl requests."""
    return crawl.validate_requests(read_table(spark, folder, "crawl_requests"), read_table(spark, folder, "city_slugs"))


def capture_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed fetches per run, page kind and status code."""
    return crawl.capture_failures(read_table(spark, folder, "page_captures"))


def extract_details(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, feature items and text of each chosen successful detail page."""
    return _replay(spark, folder).details


def detail_locations(spark: SparkSession, folder: str) -> DataFrame:
    """City, district and area of each detail page."""
    return _replay(spark, folder).locations


def match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Detail feature items matched to labels, with typed values."""
    return _replay(spark, folder).features.select("run_id", "url", "item_pos", "key", "raw_value", "value")


def pivot_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row of feature columns per detail page."""
    return _replay(spark, folder).pivot


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price per square metre text of each detail page."""
    return _replay(spark, folder).unit_prices


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of detail pages carrying each feature, per run."""
    r = _replay(spark, folder)
    return details.feature_coverage(r.details, r.pivot)


def assemble_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept cards enriched with their detail page."""
    from estatelens.plans.crawl_replay import ASSEMBLED_COLUMNS

    return _replay(spark, folder).assembled().select(*ASSEMBLED_COLUMNS)


# ---------------------------------------------------------------------------
# Valuation


def baseline_fair_value(spark: SparkSession, folder: str) -> DataFrame:
    """Median unit price of city and type times size, per current listing."""
    return valuation.baseline_fair_value(current_listings(spark, folder))


def value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline value score and band per current listing."""
    return valuation.value_scores(baseline_fair_value(spark, folder))


def best_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-value fitting listings per saved search."""
    current = materialize(current_listings(spark, folder), "current_listings")
    scored = materialize(valuation.value_scores(valuation.baseline_fair_value(current)), "value_scores")
    return valuation.best_value(scored, current, read_table(spark, folder, "saved_searches"))


def fair_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tree-ensemble fair-value model, save it, and predict every current listing."""
    rows = valuation.model_rows(_state(spark, folder))
    model = valuation.fit_fair_value(rows)
    valuation.save_fair_value(spark, model)
    scored = valuation.predict_fair_value(model, rows.where(F.col("city").isNotNull()))
    return scored.select("source", "external_id", "price", "predicted_price")


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated MAE and R squared of the fair-value model."""
    rows = valuation.model_rows(_state(spark, folder))
    return valuation.fold_metrics(valuation.out_of_fold_predictions(rows)).drop("model")


def _sized_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.model_rows(_state(spark, folder)).where((F.col("price") > 0) & (F.col("_property_area_sqm") > 0))


def select_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate random forest and gradient boosting; fit the better one on all rows and save it."""
    rows = materialize(_sized_model_rows(spark, folder), "model_rows")
    estimators = (valuation.RANDOM_FOREST, valuation.GRADIENT_BOOSTING)
    metrics = materialize(valuation.fold_metrics(valuation.out_of_fold_predictions(rows, estimators=estimators)), "metrics")
    chosen = valuation.choose_estimator(metrics)
    valuation.save_fair_value(spark, valuation.fit_fair_value(rows, chosen, store=False))
    return metrics.withColumn("chosen", F.col("model") == chosen)


#: Listings seen before this time are known to the deployed fair-value model; later ones are priced by it.
MODEL_CUTOFF = "2025-09-01"


def _deployed_name(folder: str) -> str:
    return f"{folder} before {MODEL_CUTOFF}"


def _deploy_model(spark: SparkSession, folder: str) -> None:
    valuation.save_fair_value(spark, valuation.fit_before(_clean(spark, folder), MODEL_CUTOFF), _deployed_name(folder))


def score_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy a model of the listings before the cutoff, then load it to price those that appeared later."""
    _deploy_model(spark, folder)
    model = valuation.latest_fair_value(spark, _deployed_name(folder))
    return materialize(valuation.score_listings_since(model, _clean(spark, folder), MODEL_CUTOFF), "scored_listings")


def monitor_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly error, bias and drift of the deployed model (deployed first if it is not yet)."""
    model = valuation.latest_fair_value(spark, _deployed_name(folder))
    if model is None:
        _deploy_model(spark, folder)
        model = valuation.latest_fair_value(spark, _deployed_name(folder))
    return materialize(valuation.monitor_fair_value(model, _clean(spark, folder), MODEL_CUTOFF), "model_monitoring")


def find_undervalued_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold fair value, score and band per current listing; writes the scored table."""
    out_dir = new_output_dir(spark, "find_undervalued_listings")
    rows = _sized_model_rows(spark, folder)
    oof = valuation.out_of_fold_predictions(rows)
    score = valuation.value_score(F.col("predicted_price"), F.col("price"))
    scored = oof.select(
        "source", "external_id", "price", "predicted_price", score.alias("value_score"),
        valuation.value_band(score).alias("value_band"), "fold",
    )
    scored.write.parquet(out_dir + "/scored")
    valuation.fit_fair_value(rows).write().save(out_dir + "/model")
    return spark.read.parquet(out_dir + "/scored")


def market_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five K-Means market segments of current listings."""
    return valuation.market_segments(current_listings(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size, price and unit price profile of each market segment."""
    current = current_listings(spark, folder)
    return valuation.segment_profiles(valuation.market_segments(current), current)


# ---------------------------------------------------------------------------
# Synthetic data and exports


def generate_synthetic_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic 25-column listings keyed by the distinct record ids; writes the full table."""
    keys = _records(spark, folder).select(F.col("record_id").alias("k")).distinct()
    table = synthetic.synthetic_listings(keys)
    out = new_output_dir(spark, "generate_synthetic_listings") + "/listings"
    table.write.parquet(out)
    return spark.read.parquet(out).select(
        "k", "source", "external_id", "city", "property_type", "bedrooms", "property_area_sqm", "price", "scraped_date"
    )


def export_listings_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export every listing record as JSON and read the export back."""
    target = new_output_dir(spark, "export_listings_json")
    exports.export_listings_json(_records(spark, folder), target)
    return exports.read_listings_json(spark, target)


def collect_listings(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end crawl replay: writes the listings table and its JSON export, returns the table."""
    out = new_output_dir(spark, "collect_listings")
    listings = _replay(spark, folder).listings()
    listings.write.parquet(out + "/listings")
    table = spark.read.parquet(out + "/listings")
    exports.export_listings_json(table, out + "/export")
    return table


def build_listing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One current, corrected row per advertised home of the crawl archive; writes the catalog table."""
    from estatelens.plans.crawl_replay import CORRECTED_PROFILE, listing_catalog

    return materialize(listing_catalog(_replay(spark, folder, CORRECTED_PROFILE).listings()), "listing_catalog")


def ingest_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run log: time span, pages, failures, requests and listings; writes the log table."""
    from estatelens.plans.crawl_replay import ingest_log as build_log

    r = _replay(spark, folder)
    out = new_output_dir(spark, "ingest_log")
    r.capped.select("run_id").write.parquet(out + "/listings_runs")  # one listing per kept card; no detail page is parsed
    log = build_log(r.requests, r.captures.drop("html"), spark.read.parquet(out + "/listings_runs"))
    log.write.parquet(out + "/scraping_log")
    return spark.read.parquet(out + "/scraping_log")


def refresh_property_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load all listing records into a fresh property store in three arrival-ordered loads.

    Returns the final properties table.
    """
    from estatelens.plans import property_store

    store = new_output_dir(spark, "refresh_property_store")
    return property_store.refresh_in_loads(spark, store, _records(spark, folder), 3)


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings priced far above or below their district per square metre."""
    return market.unit_price_outliers(_state(spark, folder))


def listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly repeat-sightings price index per city (base 100)."""
    return market.price_index(_clean(spark, folder))


def comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five current listings most comparable to each one, with their prices."""
    return comparisons.comparable_listings(current_listings(spark, folder))


def monthly_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Homes on the market at the start of each month per city, and their median price."""
    return comparisons.monthly_inventory(_clean(spark, folder))


def amenity_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """How much more per square metre homes with an amenity ask than like homes without it."""
    return comparisons.amenity_premiums(_state(spark, folder))


def match_across_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The first site's listing that most likely shows the same home as each of the second site's ads."""
    return comparisons.match_across_sites(current_listings(spark, folder), merge_sources(spark, folder))


def build_home_register(spark: SparkSession, folder: str) -> DataFrame:
    """One register of the homes on both sites with all their offers; writes the register."""
    return materialize(comparisons.home_register(current_listings(spark, folder), merge_sources(spark, folder)), "home_register")


def merge_mapped_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The archive, the second site's feed and the replayed crawl in one schema, by stored field mappings; writes both tables."""
    sources = {
        "archive": _clean(spark, folder),
        "portal": read_table(spark, folder, "portal_listings"),
        "crawl": records.clean_records(_replay(spark, folder).listings()),
    }
    mappings = materialize(feeds.known_mappings(spark), "field_mappings")
    return materialize(feeds.merge_feeds(sources, mappings), "merged_feeds")


def maintain_price_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load unit prices in three arrival-ordered parts into monthly summaries; returns yearly quartiles per city and month."""
    from estatelens.plans import price_summaries, property_store

    store = new_output_dir(spark, "price_summaries")
    for seq, part in enumerate(property_store.in_arrival_order(_records(spark, folder), 3), 1):
        price_summaries.load_prices(spark, store, part, seq)
    return price_summaries.yearly_quartiles(spark, store)


def crawl_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """When each crawl run was active, and how long it had stalled before."""
    return crawl_activity.crawl_stalls(read_table(spark, folder, "page_captures"))


def check_crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run and field, the share of listings with a value, with an alarm when it collapses; writes the table."""
    r = _replay(spark, folder)
    return materialize(crawl_activity.crawl_health(r.listings(), r.captures.drop("html")), "crawl_health")


def plan_next_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages that are new, always failed, or changed price since they were fetched; writes the fetch list."""
    from estatelens.plans.crawl_replay import CORRECTED_PROFILE

    r = _replay(spark, folder, CORRECTED_PROFILE)
    pages = r.selected.select(*crawl.PAGE_KEY, "capture_id", F.col("fetched_at").alias("seen_at"))
    cards = r.valid.join(pages, crawl.PAGE_KEY).select(
        crawl.listing_identity(F.col("href"), CORRECTED_PROFILE)[1].alias("url"), price_from_text(F.col("price_text")).alias("price"),
        "seen_at", "capture_id", "card_pos",
    )
    return materialize(crawl_activity.plan_next_crawl(cards, r.captures.where("kind = 'detail'").drop("html")), "fetch_list")


def suggest_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt cities and districts in all tables, with the known name that each most likely means."""
    columns = {"listing_records": "city", "crawl_requests": "city", "saved_searches": "city", "portal_listings": "town"}
    named = [read_table(spark, folder, table).select(F.col(column).alias("name")) for table, column in columns.items()]
    districts = _clean(spark, folder).select("city", F.col("district").alias("name"))
    return place_names.suggest_place_names(reduce(DataFrame.unionByName, named), districts)


def tune_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of settings of the more accurate kind of model; fits the best one on all rows and saves it."""
    rows = materialize(_sized_model_rows(spark, folder), "model_rows")
    kinds = (valuation.RANDOM_FOREST, valuation.GRADIENT_BOOSTING)
    kind = valuation.choose_estimator(valuation.fold_metrics(valuation.out_of_fold_predictions(rows, estimators=kinds)))
    metrics, model = price_models.tune(rows, kind)
    valuation.save_fair_value(spark, model)
    return metrics


def estimate_price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The range in which four of five homes like each listing are priced; writes the table."""
    return materialize(price_models.price_ranges(_sized_model_rows(spark, folder)), "price_ranges")


def saved_search_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Fitting listings of each saved search that are new or cheaper than a week ago; writes the digest."""
    return materialize(search_digest.saved_search_digest(_clean(spark, folder), read_table(spark, folder, "saved_searches")), "digest")


def build_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing's dated versions, from a stored table that three arrival-ordered loads are merged into."""
    from estatelens.plans import property_store, version_store

    store = new_output_dir(spark, "listing_versions")
    for seq, part in enumerate(property_store.in_arrival_order(_records(spark, folder), 3), 1):
        version_store.load_versions(spark, store, part, seq)
    return version_store.versions(spark, store)
