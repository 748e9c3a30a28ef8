"""Comparing homes: similar listings, the same home on both sites, amenity premiums, monthly stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.stats import exact_quantiles
from estatelens.functions.timeutil import micros_between, month_start
from estatelens.operators.records import LISTING_KEY

KIND = ["city", "property_type", "bedrooms"]


def comparable_listings(current: DataFrame, k: int = 5) -> DataFrame:
    """For each listing, the ``k`` others of its city, type and bedrooms that are nearest in size.

    Ties go to the later ``last_seen``, then source, then external_id. All
    listings of one size share their candidates: the best ``k + 1`` of each of
    the ``k + 1`` nearest sizes on both sides. These are gathered once per
    distinct size, so a kind that holds many listings is never paired with itself.
    """
    rows = current.where(
        F.col("city").isNotNull() & F.col("property_type").isNotNull() & F.col("bedrooms").isNotNull()
        & F.col("price").isNotNull() & (F.col("property_area_sqm") > 0)
    ).select(*LISTING_KEY, *KIND, "price", F.col("property_area_sqm").alias("_size"), "last_seen")
    of_size = Window.partitionBy(*KIND, "_size").orderBy(F.col("last_seen").desc(), *LISTING_KEY)
    age = micros_between(F.col("last_seen"), F.lit("2100-01-01").cast("timestamp_ntz"))
    best = rows.withColumn("_place", F.row_number().over(of_size)).where(F.col("_place") <= k + 1)
    sizes = best.groupBy(*KIND, "_size").agg(
        F.collect_list(F.struct(age.alias("age"), *LISTING_KEY, "price", F.col("_size").alias("size"))).alias("_best")
    )
    near = Window.partitionBy(*KIND).orderBy("_size").rowsBetween(-(k + 1), k + 1)
    around = F.flatten(F.collect_list("_best").over(near))
    by_gap = F.transform(around, lambda c: F.struct(
        F.abs(c["size"] - F.col("_size")).alias("gap"), c["age"].alias("age"), c["source"].alias("source"),
        c["external_id"].alias("external_id"), c["price"].alias("price"), c["size"].alias("size"),
    ))
    candidates = sizes.select(*KIND, "_size", F.slice(F.array_sort(by_gap), 1, k + 1).alias("_near"))
    others = F.filter("_near", lambda c: (c["source"] != F.col("source")) | (c["external_id"] != F.col("external_id")))
    found = rows.join(candidates, [*KIND, "_size"]).select(
        *LISTING_KEY, "price", "_size", F.posexplode(F.slice(others, 1, k)).alias("_pos", "_c")
    )
    return found.select(
        *LISTING_KEY, (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.source").alias("comp_source"), F.col("_c.external_id").alias("comp_external_id"),
        F.col("_c.price").alias("comp_price"), (F.col("_c.size") - F.col("_size")).alias("size_gap"),
        (F.col("_c.price") - F.col("price")).alias("price_gap"),
    )


def monthly_inventory(clean: DataFrame) -> DataFrame:
    """Per city and month start: listings on the market, and the median price they asked then.

    A listing is on the market at a moment between two of its records; its
    city and price are those of its latest record before that moment. Records
    are first reduced to the last one per listing and month, which stands for
    every month start up to the listing's next month with records.
    """
    monthly = clean.groupBy(*LISTING_KEY, month_start(F.col("scraped_date")).alias("_month")).agg(
        F.max_by(F.struct("city", "price"), F.struct("scraped_date", "record_id")).alias("_last")
    )
    following = F.lead("_month").over(Window.partitionBy(*LISTING_KEY).orderBy("_month"))
    spans = monthly.withColumn("_next", following).where(F.col("_next").isNotNull())
    starts = F.sequence(F.add_months("_month", 1), F.col("_next"), F.expr("INTERVAL 1 MONTH"))
    stock = spans.select(F.explode(starts).alias("as_of"), "_last.city", "_last.price")
    counts = stock.groupBy("city", "as_of").agg(F.count(F.lit(1)).alias("n_active"), F.count("price").alias("n_priced"))
    medians = exact_quantiles(stock, ["city", "as_of"], "price", {"median_price": 0.5}).select(
        F.col("city").alias("_city"), F.col("as_of").alias("_as_of"), "median_price"
    )
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.col("as_of") == F.col("_as_of"))
    return counts.join(medians, same, "left").select("city", "as_of", "n_active", "n_priced", "median_price")


def amenity_premiums(state: DataFrame) -> DataFrame:
    """How much more per square metre listings with an amenity ask than others of their kind.

    Per kind (city, type, bedrooms) that has listings with and without the
    amenity, the gap is the difference of their median unit prices; the premium
    is the mean gap, weighted by the listings with the amenity. Listings are
    counted per unit price first, and those without an amenity are the rest of
    their kind, so no listing is repeated for the amenities that it lacks.
    """
    rows = state.where(
        F.col("city").isNotNull() & F.col("property_type").isNotNull() & F.col("bedrooms").isNotNull()
        & F.col("unit_price").isNotNull() & F.col("amenities").isNotNull()
    ).select(*KIND, "unit_price", "amenities")
    total = rows.groupBy(*KIND, "unit_price").agg(F.count(F.lit(1)).alias("_all"))
    having = rows.select(*KIND, "unit_price", F.explode(F.array_distinct("amenities")).alias("amenity")).groupBy(
        *KIND, "amenity", "unit_price").agg(F.count(F.lit(1)).alias("_with"))
    offered = having.select(*KIND, "amenity").distinct()
    split = total.join(offered, KIND).join(having, [*KIND, "amenity", "unit_price"], "left").select(
        *KIND, "amenity", "unit_price", F.inline(F.array(
            F.struct(F.lit(True).alias("_has"), F.coalesce("_with", F.lit(0)).alias("_count")),
            F.struct(F.lit(False).alias("_has"), (F.col("_all") - F.coalesce("_with", F.lit(0))).alias("_count")),
        ))
    ).where(F.col("_count") > 0)
    medians = exact_quantiles(split, [*KIND, "amenity", "_has"], "unit_price", {"_median": 0.5}, weight="_count")
    kinds = medians.groupBy(*KIND, "amenity").agg(*[
        F.max(F.when(F.col("_has") == has, F.col(column))).alias(name)
        for has, column, name in (
            (True, "_median", "_m1"), (False, "_median", "_m0"), (True, "_n_values", "_n1"), (False, "_n_values", "_n0")
        )
    ]).where(F.col("_m1").isNotNull() & F.col("_m0").isNotNull())
    return kinds.groupBy("amenity").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("_n1").alias("n_with"), F.sum("_n0").alias("n_without"),
        (F.sum((F.col("_m1") - F.col("_m0")) * F.col("_n1")) / F.sum("_n1")).alias("premium"),
    )


#: Prices are cut into bands of this ratio. It is more than the widest price range an ad accepts
#: (1.1 / 0.9), so an ad looks into two neighbouring bands at most.
BAND_RATIO = 1.25


def latest_ads(merged: DataFrame, portal: str = "portal") -> DataFrame:
    """The latest capture of each of the second site's ads, and when it was first and last seen."""
    latest = F.max_by(
        F.struct("city", "bedrooms", "price", "property_area_sqm"),
        F.struct("scraped_date", "price", "property_area_sqm", "bedrooms", "city"),  # nulls are least
    )
    return merged.where(F.col("source") == portal).groupBy(F.col("external_id").alias("ad_code")).agg(
        latest.alias("_ad"), F.min("scraped_date").alias("first_seen"), F.max("scraped_date").alias("last_seen")
    ).select("ad_code", "_ad.*", "first_seen", "last_seen")


def home_register(current: DataFrame, merged: DataFrame, site: str = "adboard", portal: str = "portal") -> DataFrame:
    """One row per home on either site, with all its offers.

    An ad that matches a listing is an offer of that listing's home; any other ad is a home of its own. The
    home's features are its listing's. The cheapest offer is the listing at equal prices, then the first ad by code.
    """
    matched = match_across_sites(current, merged, site, portal).select("ad_code", F.col("external_id").alias("listing"))
    features = ["city", "bedrooms", F.col("property_area_sqm").cast("double").alias("property_area_sqm")]
    seen = ["price", "first_seen", "last_seen"]
    listings = current.where(F.col("source") == site).select(
        *LISTING_KEY, F.lit(0).alias("rank"), F.lit(site).alias("offer_source"), F.col("external_id").alias("offer_id"), *features, *seen
    )
    ads = latest_ads(merged, portal).join(matched, "ad_code", "left").select(
        F.when(F.col("listing").isNull(), portal).otherwise(site).alias("source"),
        F.coalesce("listing", "ad_code").alias("external_id"),
        F.lit(1).alias("rank"), F.lit(portal).alias("offer_source"), F.col("ad_code").alias("offer_id"), *features, *seen,
    )
    priced = F.col("price") > 0
    offer = F.struct(F.col("offer_source").alias("source"), F.col("offer_id").alias("id"))
    homes = listings.unionByName(ads).groupBy(*LISTING_KEY).agg(
        F.min_by(F.struct("city", "bedrooms", "property_area_sqm"), F.struct("rank", "offer_id")).alias("_home"),
        F.count(F.lit(1)).alias("n_offers"),
        F.min(F.when(priced, F.col("price"))).alias("lowest_price"), F.max(F.when(priced, F.col("price"))).alias("highest_price"),
        F.min_by(F.when(priced, offer), F.when(priced, F.struct("price", "rank", "offer_id"))).alias("_cheapest"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    return homes.select(
        *LISTING_KEY, "_home.*", "n_offers", "lowest_price", "highest_price", F.col("_cheapest.source").alias("cheapest_source"),
        F.col("_cheapest.id").alias("cheapest_id"), "first_seen", "last_seen",
    )


def match_across_sites(current: DataFrame, merged: DataFrame, site: str = "adboard", portal: str = "portal") -> DataFrame:
    """For each ad of the second site, the first site's listing that most likely shows the same home.

    Both must agree in city and bedrooms, differ by less than a square metre
    and by at most a tenth of the ad's price; the smallest price difference
    wins, then the smaller size difference, then external_id. Ads and listings
    are sorted together by price within (city, bedrooms, whole metres, price
    band), where the best listing is the ad's neighbour above or below, so they
    are never paired up.
    """
    ads = latest_ads(merged, portal).where(F.col("price") > 0)

    def band(price):
        return F.floor(F.log(price) / F.log(F.lit(BAND_RATIO)))

    size = F.col("property_area_sqm")
    place = ["city", "bedrooms", "_metres", "_band"]
    wanted = ads.withColumn("_metres", F.explode(F.array_distinct(F.array(F.floor(size), F.ceil(size))))).withColumn(
        "_band", F.explode(F.array_distinct(F.array(band(F.col("price") * 0.89), band(F.col("price") * 1.11))))
    )
    offers = current.where((F.col("source") == site) & (F.col("price") > 0)).groupBy(
        "city", "bedrooms", size.cast("bigint").alias("_metres"), band(F.col("price")).alias("_band"), "price"
    ).agg(F.min("external_id").alias("external_id"))
    none = F.lit(None)
    both = wanted.select(*place, "price", "ad_code", size.alias("_size"), none.cast("string").alias("external_id")).unionByName(
        offers.select(*place, "price", none.cast("string").alias("ad_code"), none.cast("double").alias("_size"), "external_id")
    ).where(F.col("city").isNotNull() & F.col("bedrooms").isNotNull() & F.col("_metres").isNotNull())
    offer = F.when(F.col("external_id").isNotNull(), F.struct("external_id", F.col("price").alias("price")))

    def neighbour(price_order):
        return F.last(offer, ignorenulls=True).over(Window.partitionBy(*place).orderBy(price_order))  # equal prices included

    sides = both.withColumn("_below", neighbour(F.col("price").asc())).withColumn("_above", neighbour(F.col("price").desc()))
    pairs = sides.where(F.col("ad_code").isNotNull()).select(
        "ad_code", "city", "bedrooms", F.col("price").alias("ad_price"), "_size", "_metres",
        F.explode(F.array("_below", "_above")).alias("_o"),
    ).where(F.col("_o").isNotNull()).withColumn("_gap", F.abs(F.col("_o.price") - F.col("ad_price")))
    pairs = pairs.where(F.col("_gap") * 10 <= F.col("ad_price"))
    best = pairs.groupBy("ad_code").agg(F.min(F.struct(
        "_gap", F.abs(F.col("_metres") - F.col("_size")).alias("_off"), F.col("_o.external_id").alias("external_id"),
        "city", "bedrooms", "ad_price", F.col("_o.price").alias("listing_price"),
    )).alias("_b")).select("ad_code", "_b.*")
    return best.select(
        "ad_code", "external_id", "city", "bedrooms", "ad_price", "listing_price",
        (F.col("listing_price") - F.col("ad_price")).alias("price_gap"),
    )
