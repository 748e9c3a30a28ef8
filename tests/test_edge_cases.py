"""Small hand-made cases: time zones, unfinished loads, odd markup, many districts, quarantined exports."""

import json

import pytest
from pyspark.sql import functions as F

from estatelens.functions.html_parse import index_cards
from estatelens.operators import crawl, details, portal, valuation
from estatelens.plans import property_store
from estatelens.sources.tables import SCHEMAS


def test_a_load_waits_for_the_one_before_it(spark, scratch):
    none = spark.createDataFrame([], SCHEMAS["listing_records"])
    property_store.load_records(spark, f"{scratch}/store", none, 1)
    none.drop("batch_id").write.parquet(f"{scratch}/store/records/batch_id=2")  # load 2 stopped after its ledger write
    with pytest.raises(RuntimeError, match="load 2 is not finished"):
        property_store.load_records(spark, f"{scratch}/store", none, 3)


def test_fair_value_with_many_districts_is_saved_for_scoring(spark):
    rows = spark.range(3000).select(
        F.lit("s").alias("source"), F.col("id").cast("string").alias("external_id"),
        F.lit("c").alias("city"), F.concat(F.lit("d"), F.col("id") % 500).alias("district"), F.lit("Flat").alias("property_type"),
        (50 + F.col("id") % 7).cast("int").alias("property_area_sqm"), F.lit(2).alias("bedrooms"), F.lit(1).alias("bathrooms"),
        (1000.0 * (100 + F.col("id") % 500)).alias("price"), F.array(F.lit("pool")).alias("amenities"),
    )
    train = valuation.model_rows(rows)
    valuation.save_fair_value(spark, valuation.fit_fair_value(train))
    found = valuation.predict_fair_value(valuation.latest_fair_value(spark), train)
    off = found.select(F.avg(F.abs(F.col("predicted_price") / F.col("price") - 1))).first()[0]
    assert off < 0.3  # the same price for every district would be off by more than half


def test_best_value_keeps_each_budgets_best(spark):
    listings = spark.range(400).select(
        F.lit("s").alias("source"), F.col("id").cast("string").alias("external_id"), F.lit("Paphos").alias("city"), F.lit(2).alias("bedrooms"),
        F.lit("Flat").alias("property_type"), (F.col("id") * 1.0).alias("price"), (F.col("id") * 37 % 101 / 10.0).alias("value_score"),
    )
    searches = spark.createDataFrame([(1, 50.0), (2, 250.0), (3, None)], "search_id long, max_price double").select(
        "*", F.lit("Paphos").alias("city"), F.lit(None).cast("int").alias("min_bedrooms"), F.lit(" flat").alias("property_type")
    )
    scored = listings.select("source", "external_id", "price", "value_score")
    current = listings.select("source", "external_id", "city", "bedrooms", "property_type")
    found = valuation.best_value(scored, current, searches, 3).collect()
    for search, limit in ((1, 50), (2, 250), (3, 400)):
        best = sorted(((-(i * 37 % 101) / 10, i, str(i)) for i in range(400) if i <= limit))[:3]
        assert [r.external_id for r in sorted(found, key=lambda r: r["rank"]) if r.search_id == search] == [b[2] for b in best]


def test_searches_meet_a_list_per_city_not_every_candidate(spark):
    homes = [("s", str(i), city, i % 4, "Flat", float(i), float(i * 37 % 101)) for i in range(300) for city in (("Paphos", "Larnaca")[i % 2],)]
    names = ["source", "external_id", "city", "bedrooms", "property_type", "price", "value_score"]
    listings = spark.createDataFrame(homes, names)
    searches = spark.createDataFrame(
        [(1, None, 80.0, 2, None), (2, "Paphos", None, None, "flat"), (3, "Nicosia", None, None, None)],
        "search_id long, city string, max_price double, min_bedrooms int, property_type string",
    )
    found = valuation.best_value(listings.select("source", "external_id", "price", "value_score"), listings.drop("price", "value_score"), searches, 4)
    assert {file.split("/")[-2] for file in found.inputFiles()} == {"best_by_city"}
    fitting = {1: [h for h in homes if h[5] <= 80 and h[3] >= 2], 2: [h for h in homes if h[2] == "Paphos"]}
    best = [(k, n, h[1]) for k, of in fitting.items() for n, h in enumerate(sorted(of, key=lambda h: (-h[6], h[5]))[:4], 1)]
    assert sorted((r.search_id, r["rank"], r.external_id) for r in found.collect()) == best


def test_odd_markup_links_and_towns(spark):
    page = '<div class="card"><![foo[bar]]><a href="/adv/1_x/">x</a></div>'
    assert [c["hrefs"] for c in index_cards(page, ["card"], "t", "p")] == [["/adv/1_x/"]]
    links = spark.createDataFrame([("/x/456//",), ("/x/456?a=1",), ("/adv/12_y/9/",)], "href string")
    assert [r[0] for r in links.select(crawl.listing_identity(F.col("href"))[0]).collect()] == ["456", "456", "12"]
    ads = spark.createDataFrame([(" N/A ",), ("",), (None,)], "town string")
    for column in ("ad_code", "captured_at", "asking_price", "category", "rooms", "baths", "covered_m2", "amenities"):
        ads = ads.withColumn(column, F.lit(None).cast("string"))
    assert [r.city for r in portal.portal_as_listings(ads).collect()] == ["N/A", "", None]
    texts = spark.createDataFrame([("A,,C",), ("",), ("A, B , C, D",)], "location string")
    assert [tuple(r)[1:] for r in details.comma_locations(texts, "location").collect()] == [("A", "", "C"), ("", "", ""), ("A", "B", "C")]
