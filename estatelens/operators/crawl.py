"""Crawl replay over captured pages: page choice, cards, cut-offs and caps.

Pages are parsed right after the scan, before any shuffle, so raw HTML does not
cross the network: only the compact parse result is joined to the chosen
capture of each (run, url). Captures that a later one replaced are dropped
before the parse by the short list of their ids.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.config import DEFAULT_PROFILE, SiteProfile
from estatelens.functions import html_parse
from estatelens.functions.prices import price_from_text
from estatelens.functions.text import first_int, strip_ws
from estatelens.session import checked_broadcast, materialize

# Ship the parser to Python workers with the task instead of requiring the
# package to be installed on every executor.
cloudpickle.register_pickle_by_value(html_parse)

REQUEST_KEY = ["run_id", "request_no"]
PAGE_KEY = ["run_id", "request_no", "page_no"]
CARD_KEY = ["run_id", "request_no", "page_no", "card_pos"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """Crawl requests, one row per (run_id, request_no)."""
    return requests.dropDuplicates(REQUEST_KEY)


def latest_captures(captures: DataFrame) -> DataFrame:
    """One capture per (run_id, url, kind): the latest successful one, else the latest failed one.

    Ties on fetched_at go to the greater capture_id. A hash aggregate with
    partial aggregation; the html column is never read.
    """
    order = F.struct("ok", "fetched_at", "capture_id")
    agg = captures.groupBy("run_id", "url", "kind").agg(
        F.max_by(F.struct("capture_id", "fetched_at", "ok"), order).alias("_c"),
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(~F.col("ok")).alias("n_failed"),
    )
    return agg.select("run_id", "url", "kind", "_c.*", "n_captures", "n_failed")


def without_replaced(captures: DataFrame, latest: DataFrame) -> DataFrame:
    """``captures`` without successful ones that :func:`latest_captures` did not choose.

    Few captures are replaced. Their ids are stored first, so that Spark knows
    the size of the list and can broadcast it instead of moving the pages.
    """
    replaced = captures.where("ok").select("capture_id").join(latest.select("capture_id"), "capture_id", "left_anti")
    return captures.join(materialize(replaced, "replaced_captures"), "capture_id", "left_anti")


def parsed_index_pages(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cards of every successful index capture: (capture_id, n_candidates, cards)."""
    fn = functools.partial(
        html_parse.parse_index_batches,
        card_classes=profile.card_classes,
        title_class=profile.title_class,
        price_class=profile.price_class,
    )
    pages = captures.where((F.col("kind") == "index") & F.col("ok") & F.col("html").isNotNull())
    return pages.select("capture_id", "html").mapInArrow(fn, html_parse.INDEX_PARSE_DDL)


def select_index_pages(
    requests: DataFrame, slugs: DataFrame, latest: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Each request's index pages 1..max_pages that were captured in its run.

    The page address is built from the request's city: its slug, else the
    lower-cased city itself; no city segment when the city is null or ''.
    """
    lookup = checked_broadcast(slugs.select(F.col("city").alias("_slug_city"), "slug"), 100_000)
    req = unique_requests(requests)
    r = req.join(lookup, F.lower(req["city"]) == lookup["_slug_city"], "left")
    no_city = F.col("city").isNull() | (F.col("city") == "")
    segment = F.when(no_city, F.lit("")).otherwise(F.concat(F.coalesce("slug", F.lower("city")), F.lit("/")))
    base = F.concat(F.lit(profile.base_url + profile.index_path), segment)
    limit = F.coalesce(F.col("max_pages"), F.lit(profile.max_pages_default))
    pages = r.where(limit >= 1).select(
        "run_id", "request_no", base.alias("_base"), F.explode(F.sequence(F.lit(1), limit)).alias("page_no")
    )
    url = F.when(F.col("page_no") == 1, F.col("_base")).otherwise(
        F.concat(F.col("_base"), F.lit("?page="), F.col("page_no").cast("string"))
    )
    pages = pages.select("run_id", "request_no", "page_no", url.alias("url"))
    index = latest.where(F.col("kind") == "index").select("run_id", "url", "capture_id", "fetched_at", "ok")
    return pages.join(index, ["run_id", "url"]).select(
        "run_id", "request_no", "page_no", "url", "capture_id", "fetched_at", "ok"
    )


def extract_cards(selected: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per candidate card of each selected, successfully captured page.

    Keeps the index page's ``fetched_at`` for later use as a capture time.
    """
    pages = selected.where(F.col("ok")).join(parsed, "capture_id")
    return pages.select(
        *PAGE_KEY, "fetched_at", F.posexplode("cards").alias("_pos", "_card")
    ).select(
        *PAGE_KEY,
        (F.col("_pos") + 1).cast("int").alias("card_pos"),
        "_card.title", "_card.hrefs", "_card.price_text", "_card.card_text",
        "fetched_at",
    )


def page_cutoff(selected: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per request, the pages read before the first failed, missing or empty page.

    Page N is kept when pages 1..N are all present, successfully captured and
    non-empty, i.e. when the running count of such pages equals N.
    """
    counts = parsed.select("capture_id", "n_candidates")
    pages = selected.join(counts, "capture_id", "left")
    good = F.col("ok") & (F.coalesce(F.col("n_candidates"), F.lit(0)) > 0)
    upto = Window.partitionBy(*REQUEST_KEY).orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = pages.withColumn("_good_so_far", F.sum(good.cast("int")).over(upto))
    return marked.where(F.col("_good_so_far") == F.col("page_no")).select(
        *PAGE_KEY, F.col("n_candidates").cast("bigint").alias("n_candidates")
    )


def valid_cards(cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cards with a title element and a listing link; ``href`` is the first such link."""
    marker = profile.listing_link_marker
    href = F.get(F.filter("hrefs", lambda h: F.contains(h, F.lit(marker))), 0)
    return cards.withColumn("href", href).where(F.col("title").isNotNull() & F.col("href").isNotNull())


def cap_listings(valid: DataFrame, kept_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The first max_listings valid cards of each request across its kept pages.

    Null or 0 means no cap; a negative cap keeps nothing. The window is per
    request, whose size is bounded by its page limit.
    """
    caps = unique_requests(requests).select(*REQUEST_KEY, "max_listings")
    rows = valid.join(kept_pages.select(*PAGE_KEY), PAGE_KEY, "left_semi").join(caps, REQUEST_KEY, "left")
    rank = F.row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("page_no", "card_pos"))
    ranked = rows.withColumn("rank", rank.cast("int"))
    cap = F.col("max_listings")
    keep = cap.isNull() | (cap == 0) | (F.col("rank") <= cap)
    return ranked.where(keep).drop("max_listings")


def listing_identity(href, profile: SiteProfile = DEFAULT_PROFILE) -> tuple:
    """(external_id, url) expressions for a listing link.

    The id is the digits right after the first link marker, else an all-digit
    last path segment (query ignored), else the link itself. The url is the
    site's base url followed by the link, even when the link is absolute
    (unless the profile keeps such links).
    """
    marker = profile.listing_link_marker.replace("/", r"\/")
    after_marker = F.nullif(F.regexp_extract(href, rf"^.*?{marker}([0-9]*)", 1), F.lit(""))
    path = F.regexp_replace(href, r"\?.*$", "")
    last_segment = F.nullif(F.regexp_extract(path, r"/([0-9]+)/*$", 1), F.lit(""))
    external_id = F.coalesce(after_marker, last_segment, href)
    url = F.concat(F.lit(profile.base_url), href)
    if profile.keep_absolute_links:
        url = F.when(href.rlike("(?i)^https?://"), href).otherwise(url)
    return external_id, url


def identify_listings(valid: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    external_id, url = listing_identity(F.col("href"), profile)
    return valid.select(*CARD_KEY, external_id.alias("external_id"), url.alias("url"))


def normalize_prices(cards: DataFrame) -> DataFrame:
    return cards.select(*CARD_KEY, "price_text", price_from_text(F.col("price_text")).alias("price"))


def card_bedrooms(text):
    """Digits before an optional '-' and 'bedroom' (any case) in card text."""
    return first_int(text, r"(?i)([0-9]+)-?bedroom")


def card_area(text):
    """Text after the last em dash, stripped; '' without an em dash."""
    return F.when(F.instr(text, "—") > 0, strip_ws(F.substring_index(text, "—", -1))).otherwise(F.lit(""))


def card_fallbacks(cards: DataFrame) -> DataFrame:
    return cards.select(
        *CARD_KEY,
        card_bedrooms(F.col("card_text")).alias("card_bedrooms"),
        card_area(F.col("card_text")).alias("card_area"),
    )


def run_counts(requests: DataFrame, kept_pages: DataFrame, capped: DataFrame) -> DataFrame:
    """Candidates and kept listings per page, per request and per run, zeros included."""
    per_page_kept = capped.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_kept"))
    pages = kept_pages.join(per_page_kept, PAGE_KEY, "left").select(
        *PAGE_KEY, "n_candidates", F.coalesce("_kept", F.lit(0)).cast("bigint").alias("n_listings")
    )
    per_request = pages.groupBy(*REQUEST_KEY).agg(
        F.sum("n_candidates").alias("_cand"), F.sum("n_listings").alias("_list")
    )
    reqs = unique_requests(requests).select(*REQUEST_KEY).join(per_request, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        F.coalesce("_cand", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.coalesce("_list", F.lit(0)).cast("bigint").alias("n_listings"),
    )
    runs = reqs.groupBy("run_id").agg(
        F.sum("n_candidates").cast("bigint").alias("n_candidates"),
        F.sum("n_listings").cast("bigint").alias("n_listings"),
    )
    null_int = F.lit(None).cast("int")
    return (
        pages.select(F.lit("page").alias("level"), *PAGE_KEY, "n_candidates", "n_listings")
        .unionByName(reqs.select(F.lit("request").alias("level"), *REQUEST_KEY, null_int.alias("page_no"),
                                 "n_candidates", "n_listings"))
        .unionByName(runs.select(F.lit("run").alias("level"), "run_id", null_int.alias("request_no"),
                                 null_int.alias("page_no"), "n_candidates", "n_listings"))
    )


def requested_city_prices(requests: DataFrame, capped_priced: DataFrame) -> DataFrame:
    """Per request: kept cards, priced cards and their min / mean / max card price."""
    agg = capped_priced.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )
    return unique_requests(requests).select(*REQUEST_KEY, "city").join(agg, REQUEST_KEY, "left").select(
        *REQUEST_KEY, "city",
        F.coalesce("_n", F.lit(0)).alias("n_listings"),
        F.coalesce("n_priced", F.lit(0)).alias("n_priced"),
        "min_price", "mean_price", "max_price",
    )


def validate_requests(requests: DataFrame, slugs: DataFrame) -> DataFrame:
    """Every problem found in each crawl request, one row per request and problem."""
    lookup = checked_broadcast(slugs.select(F.col("city").alias("_known")), 100_000)
    req = unique_requests(requests).withColumn("_norm", F.lower(strip_ws(F.col("city"))))
    r = req.join(lookup, req["_norm"] == lookup["_known"], "left").withColumn(
        "_first", F.min("request_no").over(Window.partitionBy("run_id", "_norm"))
    )
    first = F.col("_first")
    problems = F.array(
        F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit("no_city")),
        F.when(F.col("city") != strip_ws(F.col("city")), F.lit("padded_city")),
        F.when((F.col("_norm") != "") & F.col("_known").isNull(), F.lit("unknown_city")),
        F.when(F.col("max_pages") < 1, F.lit("no_pages")),
        F.when(F.col("max_listings") < 0, F.lit("negative_cap")),
        F.when(F.col("_norm").isNotNull() & (first < F.col("request_no")), F.lit("repeated_city")),
    )
    out = r.select(*REQUEST_KEY, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return out


def capture_failures(captures: DataFrame) -> DataFrame:
    """Failed fetches per run, kind and status code, with addresses that never succeeded."""
    addr = ["run_id", "url", "kind"]
    ever_ok = captures.groupBy(*addr).agg(F.bool_or("ok").alias("_ever_ok"))
    failed = captures.where(~F.col("ok")).select(*addr, "status_code").join(ever_ok, addr, "left")
    return failed.groupBy("run_id", "kind", "status_code").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct(F.when(~F.col("_ever_ok"), F.col("url"))).alias("n_never_ok"),
    )
