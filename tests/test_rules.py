"""Column rules on small hand-made inputs: prices, ids, card text, locations, features."""

import pytest
from pyspark.sql import functions as F

from estatelens.functions.prices import price_from_text
from estatelens.operators import crawl, details
from estatelens.operators.records import text_attributes

PRICE_CASES = [
    ("€365.000", 365000.0), ("€ 1.250.000", 1250000.0), ("1,250.00", 1250.0), ("1.250,00", 1250.0),
    ("365,000", 365000.0), ("365,50", 365.5), ("365.50", 365.5), ("1234.567", 1234.567), ("0.500", 500.0),
    ("€ 365 000", 365000.0), ("€1.2M", 1.2), ("-500", 500.0), ("€365.000€380.000", None),
    ("12,34,567", None), ("On request", None), ("P.O.A.", None), (None, None), ("", None), (".", None),
]


def test_price_rule(spark):
    df = spark.createDataFrame(PRICE_CASES, "t string, want double")
    got = df.select("want", price_from_text(F.col("t")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_listing_identity(spark):
    df = spark.createDataFrame(
        [("/adv/123_villa/",), ("/adv/x/456/",), ("/adv/MOCK10000",), ("/adv/x/789/?ref=2",), ("https://other/adv/55_a/",)],
        "href string",
    )
    ext, url = crawl.listing_identity(F.col("href"))
    rows = df.select(ext.alias("e"), url.alias("u")).collect()
    assert [r.e for r in rows] == ["123", "456", "/adv/MOCK10000", "789", "55"]
    assert rows[4].u == "https://listings.examplehttps://other/adv/55_a/"


def test_card_fallbacks(spark):
    df = spark.createDataFrame(
        [("3-Bedroom flatPaphos — Universal",), ("3 bedroom flat",), ("€365.5004-bedroom",),
         ("99999999999-bedroom",), ("A — B —  C ",)], "t string")
    rows = df.select(crawl.card_bedrooms(F.col("t")).alias("b"), crawl.card_area(F.col("t")).alias("a")).collect()
    assert [(r.b, r.a) for r in rows] == [(3, "Universal"), (None, ""), (5004, ""), (None, ""), (None, "C")]


def test_text_attributes(spark):
    df = spark.createDataFrame(
        [(1, "3 Beds 2bath 120 m²"), (2, "85.5 m²"), (3, None), (4, "4-bedroom")], "record_id bigint, title string")
    rows = text_attributes(df).orderBy("record_id").collect()
    assert [(r.bedrooms, r.bathrooms, r.size_sqm) for r in rows] == [
        (3, 2, 120), (None, None, 5), (None, None, None), (None, None, None)]


def test_detail_locations(spark):
    df = spark.createDataFrame(
        [("r", "u1", ["Posted", "Location:A — B - C"]), ("r", "u2", ["Location:A — B - X - C"]),
         ("r", "u3", ["Location:A — B-C"]), ("r", "u4", ["Location:A"]), ("r", "u5", ["Other"])],
        "run_id string, url string, blocks array<string>")
    rows = details.detail_locations(df).orderBy("url").collect()
    assert [(r.city, r.district, r.area) for r in rows] == [
        ("A", "B", "C"), ("A", "B", "C"), ("A", "B-C", ""), ("A", None, None)]


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [("Plot area", "plot_area_sqm", "int"), ("Construction year", "construction_year", "year"),
         ("Type", "property_type", "text"), ("Bedrooms", "bedrooms", "int"),
         ("Square meter price", "price_per_sqm", "decimal_text")],
        "label string, key string, value_kind string")


def test_match_and_pivot_features(spark, labels):
    items = ["Plot area1,200 m²", "Construction yearOlder", "Type: Villa", "PoolYes", "Bedrooms2", "Bedrooms3",
             "BedroomsStudio", "Square meter price€1,881.5"]
    d = spark.createDataFrame([("r", "u", items)], "run_id string, url string, items array<string>")
    feats = details.match_features(d, labels).orderBy("item_pos").collect()
    assert [(f.item_pos, f.key, f.value) for f in feats] == [
        (1, "plot_area_sqm", "1"), (2, "construction_year", None), (3, "property_type", ": Villa"),
        (5, "bedrooms", "2"), (6, "bedrooms", "3"), (7, "bedrooms", None), (8, "price_per_sqm", "1881.5")]
    wide = details.pivot_features(d, details.match_features(d, labels)).collect()[0]
    assert wide.bedrooms == 3 and wide.plot_area_sqm == 1 and wide.construction_year is None
    assert wide.property_type == ": Villa" and wide.price_per_sqm == "1881.5"


def test_unit_price_header(spark):
    d = spark.createDataFrame(
        [("r", "a", "x €1.881/m² y"), ("r", "b", "€1,881/m²"), ("r", "c", "€ 1.881/m²")],
        "run_id string, url string, page_text string")
    pivot = spark.createDataFrame([("r", "a", None)], "run_id string, url string, price_per_sqm string")
    rows = details.unit_prices(d, pivot).orderBy("url").collect()
    assert [r.price_per_sqm for r in rows] == ["1.881", "1881", None]


def test_best_value_pruning_keeps_every_answer(spark):
    """Pruned candidates give the same top lists as matching every listing (many ties, made-up rows)."""
    import random

    from estatelens.operators import valuation

    rnd = random.Random(1)
    rows = []
    for i in range(400):
        price = float(rnd.choice([100, 120, 150, 150, 200, 260]))
        rows.append(("s", str(i), price, rnd.choice([0.8, 1.0, 1.0, 1.2, 1.5]), rnd.choice(["A", "B"]),
                     rnd.choice([1, 2, 3, None]), rnd.choice(["flat", "villa", None])))
    ddl = "source string, external_id string, price double, value_score double, city string, bedrooms int, _type string"
    listings = spark.createDataFrame(rows, ddl)
    budgets = F.array(*[F.lit(float(b)) for b in [100, 130, 150, 199, 1000]])
    kept = valuation.best_value_candidates(listings, budgets, k=3).collect()
    all_rows = listings.collect()

    def top(rows_, city, budget, beds, typ):
        fit = [r for r in rows_ if r.city == city and r.price <= budget
               and (beds is None or (r.bedrooms is not None and r.bedrooms >= beds)) and (typ is None or r._type == typ)]
        fit.sort(key=lambda r: (-r.value_score, r.price, r.source, r.external_id))
        return [r.external_id for r in fit[:3]]

    for city in ["A", "B"]:
        for budget in [100, 130, 150, 199, 1000]:
            for beds in [None, 1, 2, 3]:
                for typ in [None, "flat", "villa"]:
                    assert top(kept, city, budget, beds, typ) == top(all_rows, city, budget, beds, typ)


def test_comma_locations(spark):
    df = spark.createDataFrame([("A, B, C, D",), ("A",), (" A ,B",), (None,)], "loc string")
    rows = details.comma_locations(df, "loc").collect()
    assert [(r.city, r.district, r.area) for r in rows] == [
        ("A", "B", "C"), ("A", "", ""), ("A", "B", ""), (None, None, None)]
