"""Jobs over archived listing records: cleaning, listing state and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.config import FOLDED_FIELDS
from estatelens.functions.ordering import with_prior_max
from estatelens.functions.prices import price_from_text
from estatelens.functions.text import WS, blank_to_null, canonical_city, first_int, fold_greek, strip_ws
from estatelens.functions.timeutil import hours_between

LISTING_KEY = ["source", "external_id"]

CLEAN_TEXT_FIELDS = ("district", "area", "reference_number", "url", "title", "postal_code", "air_conditioning")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record_id; re-delivered copies are identical, so any copy will do."""
    return records.dropDuplicates(["record_id"])


def clean_records(records: DataFrame) -> DataFrame:
    """Clean every row of ``records`` (all columns kept, plus derived ones).

    Text is trimmed of Unicode white space and '' / N/A become null; Greek
    look-alike letters are folded in categorical fields; city spellings are
    unified; non-positive prices become null. Derived: ``unit_price`` (the
    price-per-sqm text read with the price rule), ``amenities`` (sorted list
    from ``included``) and ``has_online_viewing``.
    """
    cols = {}
    for name in CLEAN_TEXT_FIELDS:
        cols[name] = blank_to_null(F.col(name))
    for name in FOLDED_FIELDS:
        cols[name] = fold_greek(blank_to_null(F.col(name)))
    cols["city"] = canonical_city(F.col("city"))
    cols["price"] = F.when(F.col("price") > 0, F.col("price"))
    df = records.withColumns(cols)
    parts = F.transform(F.split(F.col("included"), ","), lambda x: strip_ws(x))
    return df.withColumns(
        {
            "unit_price": price_from_text(F.col("price_per_sqm")),
            "amenities": F.when(
                F.col("included").isNotNull(), F.array_sort(F.filter(parts, lambda x: x != ""))
            ),
            "has_online_viewing": F.when(F.lower("online_viewing") == "yes", F.lit(True)).when(
                F.lower("online_viewing") == "no", F.lit(False)
            ),
        }
    )


CLEAN_COLUMNS = [
    "record_id", "source", "external_id", "scraped_date", "price", "city", "district", "area",
    "property_type", "bedrooms", "bathrooms", "property_area_sqm", "parking", "condition",
    "furnishing", "energy_efficiency", "unit_price", "amenities", "has_online_viewing",
]


def clean_listings(records: DataFrame) -> DataFrame:
    """One cleaned row per delivered record (see :func:`clean_records`)."""
    return clean_records(distinct_records(records)).select(*CLEAN_COLUMNS)


LATEST_FIELDS = [
    "price", "city", "district", "area", "property_type", "bedrooms", "bathrooms",
    "property_area_sqm", "unit_price", "amenities", "record_id",
]


def listing_state(clean: DataFrame) -> DataFrame:
    """Per listing key: first/last seen, records seen and the latest record's values.

    A plain hash aggregate: partial aggregation on the map side keeps a hot
    listing (one key holding a large share of the rows) from landing in one
    task; ``max_by`` over (scraped_date, record_id) picks the latest record.
    """
    latest = F.max_by(
        F.struct(*[F.col(c) for c in LATEST_FIELDS]), F.struct("scraped_date", "record_id")
    ).alias("_latest")
    agg = clean.groupBy(*LISTING_KEY).agg(
        F.min("scraped_date").alias("first_seen"),
        F.max("scraped_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_seen"),
        latest,
    )
    return agg.select(*LISTING_KEY, "first_seen", "last_seen", "n_seen", "_latest.*")


CURRENT_COLUMNS = [
    "source", "external_id", "first_seen", "last_seen", "n_seen", "price", "city",
    "property_type", "bedrooms", "property_area_sqm", "unit_price",
]


def current_listings(clean: DataFrame) -> DataFrame:
    """One current row per listing key, from cleaned records."""
    return listing_state(clean).select(*CURRENT_COLUMNS)


def price_changes(clean: DataFrame, bucket_seconds: int = 3600, dealt_once: bool = False) -> DataFrame:
    """One row per price change of a listing, in (scraped_date, record_id) order.

    Each record is compared with the previous priced record of its key. To
    keep a hot key from forming one huge window partition, records are cut
    into (key, time bucket) partitions: the previous price inside a bucket
    comes from ``lag``; the first record of a bucket takes the last price of
    the key's latest earlier bucket, found from a small per-bucket summary.
    With ``dealt_once``, records are dealt by bucket before the summary, and
    ``lag`` uses the same shuffle: ``clean`` is then computed once instead of
    twice, if it holds no missing listing keys.
    """
    priced = clean.where(F.col("price").isNotNull()).select(
        *LISTING_KEY, "record_id", "scraped_date", "price",
        F.floor(F.unix_micros(F.col("scraped_date").cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket"),
    )
    if dealt_once:
        priced = priced.repartition(*LISTING_KEY, "_bucket")
    order = ["scraped_date", "record_id"]
    summary = priced.groupBy(*LISTING_KEY, "_bucket").agg(
        F.max_by("price", F.struct(*order)).alias("_last_price")
    )
    by_key = Window.partitionBy(*LISTING_KEY).orderBy("_bucket")
    carry = summary.select(
        *LISTING_KEY, "_bucket", F.lag("_last_price").over(by_key).alias("_carry_price")
    )
    in_bucket = Window.partitionBy(*LISTING_KEY, "_bucket").orderBy(*order)
    with_prev = priced.withColumn("_prev", F.lag("price").over(in_bucket))
    joined = with_prev.join(carry, [*LISTING_KEY, "_bucket"], "left")
    old = F.coalesce(F.col("_prev"), F.col("_carry_price"))
    return joined.where(old.isNotNull() & (old != F.col("price"))).select(
        *LISTING_KEY,
        "record_id",
        F.col("scraped_date").alias("changed_at"),
        old.alias("old_price"),
        F.col("price").alias("new_price"),
        (F.col("price") - old).alias("change"),
    )


def text_attributes(records: DataFrame, text_col: str = "title") -> DataFrame:
    """Bedrooms, bathrooms and size read from free text (every row kept)."""
    t = F.col(text_col)
    return records.select(
        "record_id",
        t.alias("title") if text_col != "title" else t,
        first_int(t, rf"(?i)([0-9]+){WS}*bed").alias("bedrooms"),
        first_int(t, rf"(?i)([0-9]+){WS}*bath").alias("bathrooms"),
        first_int(t, rf"([0-9]+){WS}*m²").alias("size_sqm"),
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with the batches that repeated them."""
    return (
        records.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("batch_id")).alias("batches"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Arrivals per day: late records (over 24 h after scraping) and out-of-order ones.

    A record is out of order when an earlier arrival (by ingested_at, then
    record_id) was scraped later. The running maximum of scraped_date over
    the arrival order is computed per arrival minute and carried across
    minutes through a small per-minute summary, so no single task sees the
    whole table.
    """
    recs = distinct_records(records).select("record_id", "ingested_at", "scraped_date")
    flagged = with_prior_max(recs, "scraped_date", "_prior_max").withColumn(
        "_lag_h", hours_between(F.col("scraped_date"), F.col("ingested_at"))
    )
    return flagged.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_lag_h") > 24).alias("n_late"),
        F.max("_lag_h").alias("max_lag_hours"),
        F.count_if(F.col("scraped_date") < F.col("_prior_max")).alias("n_out_of_order"),
    )


QUALITY_MISSING = [
    "price", "city", "district", "area", "property_type", "bedrooms", "bathrooms",
    "property_area_sqm", "price_per_sqm",
]


def quality_report(records: DataFrame) -> DataFrame:
    """Per source and check: rows failing it, out of the source's distinct records."""
    raw = distinct_records(records).withColumns(
        {"_stored_price": F.col("price"), "_ppsqm": blank_to_null(F.col("price_per_sqm"))}
    )
    clean = clean_records(raw)
    checks = {f"missing_{c}": F.col(c).isNull() for c in QUALITY_MISSING if c != "price_per_sqm"}
    checks["missing_price_per_sqm"] = F.col("_ppsqm").isNull()
    checks["price_not_positive"] = F.col("_stored_price") <= 0
    checks["size_not_positive"] = F.col("property_area_sqm") <= 0
    checks["unit_price_mismatch"] = (
        F.col("unit_price").isNotNull()
        & (F.col("_stored_price") > 0)
        & (F.col("property_area_sqm") > 0)
        & (F.abs(F.col("unit_price") - F.col("_stored_price") / F.col("property_area_sqm")) > 1)
    )
    agg = clean.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()],
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("n_failed")) for n in checks])
    return agg.select("source", F.inline(pairs), "n_rows")
