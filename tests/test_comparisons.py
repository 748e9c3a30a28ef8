"""Comparisons of homes on made-up listings with many ties, against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from estatelens.operators import comparisons

T0 = dt.datetime(2025, 6, 1)


def _listings(spark, n=200):
    rnd = random.Random(4)
    rows = [
        ("adboard", f"{i}", rnd.choice(["Paphos", "Paphos", None]), "Villa", rnd.choice([2, None, 3, 3]), rnd.choice([None, 100000.0, 101000.0, 99000.0, 250000.0]),
         rnd.choice([90, 90, 90, 91, 92, 120, None]), T0 + dt.timedelta(days=rnd.randint(0, 2)))
        for i in range(n)
    ]
    return rows, spark.createDataFrame(
        rows, "source string, external_id string, city string, property_type string, bedrooms int, price double, "
              "property_area_sqm int, last_seen timestamp_ntz")


def test_comparables_of_tied_listings(spark):
    rows, listings = _listings(spark)
    full = [r for r in rows if None not in r]
    expected = set()
    for a in full:
        others = [b for b in full if b[2:5] == a[2:5] and b[1] != a[1]]
        others.sort(key=lambda b: (abs(b[6] - a[6]), T0 - b[7], b[1]))
        expected |= {(a[1], i + 1, b[1], b[6] - a[6], b[5] - a[5]) for i, b in enumerate(others[:5])}
    found = comparisons.comparable_listings(listings)
    got = [tuple(r) for r in found.select("external_id", "rank", "comp_external_id", "size_gap", "price_gap").collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_ads_find_the_nearest_listing_of_the_other_site(spark):
    rows, listings = _listings(spark)
    rnd = random.Random(5)
    ads = [
        (f"A{i}", T0, rnd.choice(["Paphos", None]), rnd.choice([2, 3]), rnd.choice([None, 0.0, 90000.0, 100500.0, 110000.0, 111111.2, 230000.0]),
         rnd.choice([90.0, 90.5, 91.0, 119.2, 121.0, None]))
        for i in range(150)
    ]
    portal = spark.createDataFrame(
        ads + [(a[0], T0 - dt.timedelta(days=1), "Paphos", 3, 100000.0, 90.0) for a in ads],  # earlier captures
        "external_id string, scraped_date timestamp_ntz, city string, bedrooms int, price double, property_area_sqm double",
    ).withColumn("source", F.lit("portal"))
    expected = {}
    for code, _, city, rooms, price, size in ads:
        fits = [
            (abs(r[5] - price), abs(r[6] - size), r[1]) for r in rows
            if None not in (city, price, size, r[4], r[5], r[6]) and r[2] == city and r[4] == rooms
            and abs(r[6] - size) < 1 and 10 * abs(r[5] - price) <= price
        ]
        if fits:
            expected[code] = min(fits)[2]
    found = comparisons.match_across_sites(listings, portal).collect()
    assert len(found) == len(expected) > 20
    assert {r.ad_code: r.external_id for r in found} == expected
