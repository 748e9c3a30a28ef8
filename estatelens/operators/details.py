"""Detail pages: blocks, locations, typed features and unit prices."""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.config import DEFAULT_PROFILE, DETAIL_KEYS, SiteProfile
from estatelens.functions import html_parse
from estatelens.functions.text import strip_ws
from estatelens.session import checked_broadcast

cloudpickle.register_pickle_by_value(html_parse)

PAGE = ["run_id", "url"]


def parsed_detail_pages(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Blocks, feature items and text of every successful detail capture."""
    fn = functools.partial(
        html_parse.parse_detail_batches,
        block_class=profile.detail_block_class,
        item_class=profile.feature_item_class,
        item_exclude=profile.feature_item_exclude,
    )
    pages = captures.where((F.col("kind") == "detail") & F.col("ok") & F.col("html").isNotNull())
    return pages.select("capture_id", "html").mapInArrow(fn, html_parse.DETAIL_PARSE_DDL)


def extract_details(latest: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per (run_id, url) whose chosen detail capture succeeded."""
    chosen = latest.where((F.col("kind") == "detail") & F.col("ok")).select(*PAGE, "capture_id", "fetched_at")
    return chosen.join(parsed, "capture_id").select(*PAGE, "capture_id", "fetched_at", "blocks", "items", "page_text")


def detail_locations(details: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """City, district and area from the first location block (pages without one give no row).

    Format ``Location: City — District - ... - Area``; without an em dash
    district and area are null, with a single district piece the area is ''.
    """
    prefix = profile.location_prefix
    block = F.get(F.filter("blocks", lambda b: F.startswith(b, F.lit(prefix))), 0)
    rows = details.select(*PAGE, block.alias("_loc")).where(F.col("_loc").isNotNull())
    parts = F.split(F.replace(F.col("_loc"), F.lit(prefix), F.lit("")), "—", -1)
    sub = F.split(strip_ws(F.get(parts, 1)), " - ", -1)
    has_second = F.size(parts) >= 2
    return rows.select(
        *PAGE,
        strip_ws(F.get(parts, 0)).alias("city"),
        F.when(has_second, strip_ws(F.get(sub, 0))).alias("district"),
        F.when(has_second, F.when(F.size(sub) > 1, strip_ws(F.element_at(sub, -1))).otherwise(F.lit(""))).alias("area"),
    )


def typed_value(raw, kind):
    """A feature's value by kind: int, year, decimal_text or text."""
    digits = F.nullif(F.regexp_extract(raw, r"([0-9]+)", 1), F.lit(""))
    year = F.nullif(F.regexp_extract(raw, r"([0-9]{4})", 1), F.lit(""))
    dec = F.nullif(F.regexp_extract(raw, r"([0-9,.]+)", 1), F.lit(""))
    return (
        F.when(kind == "int", digits.try_cast("int").cast("string"))
        .when(kind == "year", year.try_cast("int").cast("string"))
        .when(kind == "decimal_text", F.replace(dec, F.lit(","), F.lit("")))
        .when(kind == "text", raw)
    )


def grouped_number(raw):
    """The first whole number of a text, read over its thousands marks ('1,246 m²' is 1246, '85.5 m²' is 85)."""
    grouped = F.regexp_extract(raw, r"^[^0-9]*([0-9]{1,3}(?:(?:\.[0-9]{3}(?![0-9]))+|(?:,[0-9]{3}(?![0-9]))+))", 1)
    plain = F.regexp_extract(raw, r"([0-9]+)", 1)
    return F.when(grouped != "", F.regexp_replace(grouped, "[.,]", "")).otherwise(plain).try_cast("int").cast("string")


def match_features(details: DataFrame, labels: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Feature items matched to a label by case-sensitive prefix, with typed values.

    The label table is a fixed-size lookup (size checked before it is
    broadcast); since no label is a prefix of another, each item matches at
    most one label. Unmatched items give no row.
    """
    lookup = checked_broadcast(labels.select("label", "key", "value_kind"), 10_000)
    items = details.select(*PAGE, F.posexplode("items").alias("_pos", "item")).withColumn(
        "item_pos", (F.col("_pos") + 1).cast("int")
    )
    matched = items.join(lookup, F.startswith(items["item"], lookup["label"]))
    raw = strip_ws(F.substr(F.col("item"), F.length("label") + 1))
    grouped = F.col("key").isin(*profile.grouped_digit_keys) & (F.col("value_kind") == "int")
    value = F.when(grouped, grouped_number(F.col("raw_value"))).otherwise(typed_value(F.col("raw_value"), F.col("value_kind")))
    return matched.select(*PAGE, "item_pos", "key", raw.alias("raw_value"), "value_kind").select(
        *PAGE, "item_pos", "key", "raw_value", value.alias("value")
    )


def pivot_features(details: DataFrame, features: DataFrame) -> DataFrame:
    """One row per detail page, a column per feature key; the last parsed value wins."""
    parsed = features.where(F.col("value").isNotNull())
    aggs = []
    for key, typ in DETAIL_KEYS:
        pick = F.max_by(F.when(F.col("key") == key, F.col("value")), F.when(F.col("key") == key, F.col("item_pos")))
        aggs.append((pick.try_cast(typ) if typ != "string" else pick).alias(key))
    wide = parsed.groupBy(*PAGE).agg(*aggs)
    return details.select(*PAGE).join(wide, PAGE, "left")


def unit_prices(details: DataFrame, pivot: DataFrame) -> DataFrame:
    """Price per square metre text: the feature value, else the page header."""
    header = F.replace(F.nullif(F.regexp_extract("page_text", r"€([0-9,.]+)/m²", 1), F.lit("")), F.lit(","), F.lit(""))
    heads = details.select(*PAGE, header.alias("_header"))
    return heads.join(pivot.select(*PAGE, F.col("price_per_sqm").alias("_feature")), PAGE, "left").select(
        *PAGE, F.coalesce("_feature", "_header").alias("price_per_sqm")
    )


def feature_coverage(details: DataFrame, pivot: DataFrame) -> DataFrame:
    """Per run and feature key: parsed detail pages and the share carrying the feature."""
    keys = [k for k, _ in DETAIL_KEYS]
    flags = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).isNotNull().alias("_has")) for k in keys])
    rows = details.select(*PAGE).join(pivot, PAGE, "left").select("run_id", F.inline(flags))
    return rows.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if("_has").alias("n_with")
    ).withColumn("share", F.col("n_with") / F.col("n_pages"))


def comma_locations(df: DataFrame, column: str) -> DataFrame:
    """Add city, district and area from a comma-separated location text.

    The first three parts, each stripped of white space; a missing part is
    ''. Further parts are ignored. Rows with a null text get nulls.
    """
    parts = F.split(F.col(column), ",", -1)

    def part(i):
        return F.when(F.col(column).isNotNull(), F.coalesce(strip_ws(F.get(parts, i)), F.lit("")))

    return df.withColumns({"city": part(0), "district": part(1), "area": part(2)})
