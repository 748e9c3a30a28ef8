"""Market summaries over listing records and current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.stats import exact_quantiles
from estatelens.functions.timeutil import month_start, whole_days_between
from estatelens.operators.records import LISTING_KEY


def price_summary(records: DataFrame) -> DataFrame:
    """Row count and min / max / mean price over all rows as stored."""
    return records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def value_counts(records: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value of ``column``, most frequent first.

    The rank is taken over the aggregated values only (one row per distinct
    value), ties broken by the value in code-point order.
    """
    counts = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(column).asc()))
    return counts.withColumn("rank", rank.cast("int"))


def preview(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in arrival order (ingested_at, then record_id)."""
    first = records.orderBy("ingested_at", "record_id").limit(n)
    pos = F.row_number().over(Window.orderBy("ingested_at", "record_id")).cast("int")
    return first.select(
        pos.alias("position"), "record_id", "ingested_at", "source", "external_id", "title", "price", "city"
    )


def market_overview(records: DataFrame) -> DataFrame:
    """Count and price range overall, per stored city and per stored property type.

    One grouping-sets aggregate: a single Expand and one shuffle for all
    three levels.
    """
    agg = records.groupingSets([[], ["city"], ["property_type"]], "city", "property_type").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )
    level = F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, "city").otherwise("type")
    out = agg.withColumn("level", level)
    out = out.where(
        (F.col("level") == "all")
        | ((F.col("level") == "city") & F.col("city").isNotNull())
        | ((F.col("level") == "type") & F.col("property_type").isNotNull())
    )
    return out.select("level", "city", "property_type", "n", "n_priced", "min_price", "max_price", "mean_price")


def price_trends(clean: DataFrame) -> DataFrame:
    """Monthly count and median unit price per city, with change from the previous month present."""
    rows = clean.where(F.col("city").isNotNull() & F.col("unit_price").isNotNull()).withColumn(
        "period", month_start(F.col("scraped_date"))
    )
    med = exact_quantiles(rows, ["city", "period"], "unit_price", {"median_unit_price": 0.5},
                          extra_aggs=[F.sum("_c").alias("n")])
    prev = F.lag("median_unit_price").over(Window.partitionBy("city").orderBy("period"))
    out = med.withColumn("prev_median", prev)
    pct = F.when(
        F.col("prev_median").isNotNull() & (F.col("prev_median") != 0),
        (F.col("median_unit_price") - F.col("prev_median")) / F.col("prev_median"),
    )
    return out.select("city", "period", "n", "median_unit_price", "prev_median", pct.alias("pct_change"))


PROFILE_LEVELS = {
    "city_type_bedrooms": ("city", "property_type", "bedrooms"),
    "city_type": ("city", "property_type"),
    "city": ("city",),
    "all": (),
}


def _profile_rows(current: DataFrame) -> DataFrame:
    """Each priced listing once per rollup level, rolled-up columns set to null."""
    rows = current.where(F.col("price").isNotNull())
    levels = []
    for name, cols in PROFILE_LEVELS.items():
        levels.append(
            F.struct(
                F.lit(name).alias("level"),
                *[(F.col(c) if c in cols else F.lit(None).cast(t)).alias(c)
                  for c, t in (("city", "string"), ("property_type", "string"), ("bedrooms", "int"))],
            )
        )
    return rows.select(F.inline(F.array(*levels)), "price", "property_area_sqm")


PROFILE_KEYS = ["level", "city", "property_type", "bedrooms"]


def market_profile(current: DataFrame) -> DataFrame:
    """Count, exact price quartiles and mean size over a city / type / bedrooms rollup."""
    rows = _profile_rows(current)
    q = exact_quantiles(
        rows, PROFILE_KEYS, "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        pre_aggs=[F.sum("property_area_sqm").alias("_size_sum"), F.count("property_area_sqm").alias("_size_n")],
        extra_aggs=[F.sum("_c").alias("n"), F.try_divide(F.sum("_size_sum"), F.sum("_size_n")).alias("mean_size")],
    )
    return q.select(*PROFILE_KEYS, "n", "p25", "p50", "p75", "mean_size")


def approx_market_profile(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`market_profile`, with quartiles from ``percentile_approx``.

    One aggregate with bounded memory per group: the rank error is at most
    1/accuracy of the group size, well inside 1%.
    """
    rows = _profile_rows(current)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.avg("property_area_sqm").alias("mean_size")
    )
    return agg.select(
        *PROFILE_KEYS, "n",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "mean_size",
    )


def approx_distinct_listings(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct records (exact) and listings (HyperLogLog++) per city and month."""
    rows = clean.where(F.col("city").isNotNull())
    return rows.groupBy("city", month_start(F.col("scraped_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct(F.struct(*LISTING_KEY), rsd).alias("n_listings"),
    )


def days_on_market(current: DataFrame) -> DataFrame:
    """Listings, mean and max whole days between first and last sighting, per city and type."""
    days = whole_days_between(F.col("first_seen"), F.col("last_seen"))
    return current.withColumn("_days", days).groupBy("city", "property_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_days").alias("mean_days"),
        F.max("_days").alias("max_days"),
        F.count_if(F.col("n_seen") == 1).alias("n_single"),
    )


def amenity_counts(state: DataFrame) -> DataFrame:
    """Current listings offering each amenity, per city, and their share of the city."""
    rows = state.where(F.col("city").isNotNull())
    denom = rows.where(F.col("amenities").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_d"))
    per = rows.select("city", F.explode(F.array_distinct("amenities")).alias("amenity"))
    counts = per.groupBy("city", "amenity").agg(F.count(F.lit(1)).alias("n_listings"))
    return counts.join(denom, "city").select(
        "city", "amenity", "n_listings", (F.col("n_listings") / F.col("_d")).alias("share")
    )


def district_unit_prices(state: DataFrame) -> DataFrame:
    """Median, min and max unit price per city and district over current listings."""
    rows = state.where(F.col("city").isNotNull() & F.col("district").isNotNull() & F.col("unit_price").isNotNull())
    return exact_quantiles(
        rows, ["city", "district"], "unit_price", {"median_unit_price": 0.5},
        extra_aggs=[F.sum("_c").alias("n"), F.min("unit_price").alias("min_unit_price"),
                    F.max("unit_price").alias("max_unit_price")],
    ).select("city", "district", "n", "median_unit_price", "min_unit_price", "max_unit_price")


def new_listings_per_month(current: DataFrame) -> DataFrame:
    """Listings first seen and last seen per month and city."""
    events = current.select(
        "city",
        F.inline(F.array(
            F.struct(month_start(F.col("first_seen")).alias("period"), F.lit(1).alias("_new"), F.lit(0).alias("_last")),
            F.struct(month_start(F.col("last_seen")).alias("period"), F.lit(0).alias("_new"), F.lit(1).alias("_last")),
        )),
    )
    return events.groupBy("city", "period").agg(
        F.sum("_new").cast("bigint").alias("n_new"), F.sum("_last").cast("bigint").alias("n_last")
    )


def price_change_summary(changes: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly drops and rises per city with the mean relative change."""
    rows = changes.join(current.select(*LISTING_KEY, "city"), LISTING_KEY, "left")
    rel = F.when(F.col("old_price") > 0, F.col("change") / F.col("old_price"))
    return rows.groupBy("city", month_start(F.col("changed_at")).alias("period")).agg(
        F.count_if(F.col("change") < 0).alias("n_drops"),
        F.count_if(F.col("change") > 0).alias("n_rises"),
        F.avg(rel).alias("mean_change_pct"),
    )


def top_price_drops(clean: DataFrame, current: DataFrame, k: int = 20) -> DataFrame:
    """Per city, the ``k`` listings whose price fell most from their first recorded price."""
    order = F.struct("scraped_date", "record_id")
    ends = clean.where(F.col("price").isNotNull()).groupBy(*LISTING_KEY).agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price")
    )
    drops = ends.withColumn("drop_pct", (F.col("first_price") - F.col("last_price")) / F.col("first_price")).where(
        F.col("drop_pct") > 0
    )
    rows = drops.join(current.select(*LISTING_KEY, "city"), LISTING_KEY).where(F.col("city").isNotNull())
    w = Window.partitionBy("city").orderBy(F.col("drop_pct").desc(), "source", "external_id")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("city", "rank", *LISTING_KEY, "first_price", "last_price", "drop_pct")


def stale_listings(current: DataFrame, records: DataFrame, days: int = 30) -> DataFrame:
    """Listings not seen in the ``days`` before the latest record."""
    as_of = records.select(F.max("scraped_date")).scalar()
    return current.where(F.col("last_seen") < as_of - F.expr(f"INTERVAL {days} DAYS")).select(
        *LISTING_KEY, "last_seen",
        whole_days_between(F.col("last_seen"), as_of).alias("days_unseen"),
        "price",
    )


def unit_price_outliers(state: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Current listings whose unit price is far from their district's typical one.

    Robust z-score per (city, district): (unit_price - median) / (1.4826 x MAD),
    MAD being the median absolute deviation from the median. Listings with
    |z| above ``threshold`` are returned (a MAD of 0 flags nothing). Both
    medians are exact and computed without gathering a district in one task.
    """
    keys = ["city", "district"]
    rows = state.where(F.col("city").isNotNull() & F.col("district").isNotNull() & F.col("unit_price").isNotNull())
    med = exact_quantiles(rows, keys, "unit_price", {"median_unit_price": 0.5}).drop("_n_values")
    dev = rows.join(med, keys).withColumn("_absdev", F.abs(F.col("unit_price") - F.col("median_unit_price")))
    mad = exact_quantiles(dev, keys, "_absdev", {"mad": 0.5}).drop("_n_values")
    scored = dev.join(mad, keys).withColumn(
        "robust_z", F.when(F.col("mad") > 0, (F.col("unit_price") - F.col("median_unit_price")) / (F.lit(1.4826) * F.col("mad")))
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        *LISTING_KEY, "city", "district", "unit_price", "median_unit_price", "mad", "robust_z"
    )


def price_index(clean: DataFrame, base: float = 100.0) -> DataFrame:
    """Monthly repeat-sightings price index per city.

    A listing's price in a month is its last priced record of that month, by
    (scraped_date, record_id). Each listing priced in two consecutive
    calendar months gives one pair, counted under the later month's city.
    A city's monthly change is the mean log price ratio of its pairs, and the
    index chains those changes from ``base`` in the month before the city's
    first pair month. Comparing a listing with itself holds location, size
    and type fixed, so the index follows price moves rather than changes in
    the mix of what is on offer.

    The month prices are one partial aggregate per (listing, month), so a
    listing with very many records does not form one large group; the pair
    join is on that aggregate, and the chaining window only sees one row per
    (city, month).
    """
    monthly = (
        clean.where(F.col("price").isNotNull())
        .withColumn("month", month_start(F.col("scraped_date")))
        .groupBy(*LISTING_KEY, "month")
        .agg(F.max_by(F.struct("price", "city"), F.struct("scraped_date", "record_id")).alias("_last"))
        .select(*LISTING_KEY, "month", "_last.price", "_last.city")
    )
    earlier = monthly.select(*LISTING_KEY, F.add_months("month", 1).alias("month"), F.col("price").alias("_prev"))
    pairs = monthly.where(F.col("city").isNotNull()).join(earlier, [*LISTING_KEY, "month"])
    per_month = pairs.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.log(F.col("price") / F.col("_prev"))).alias("mean_log_change"),
    )
    chain = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "city", "month", "n_pairs", "mean_log_change",
        (F.lit(base) * F.exp(F.sum("mean_log_change").over(chain))).alias("index_value"),
    )
