"""Place names, mapped feeds, price summaries and price models against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.operators import feeds, place_names
from estatelens.operators.records import clean_listings
from estatelens.plans import price_summaries
from tests.test_stores_and_streams import _records


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_suggested_names_equal_plain_edit_distances(spark):
    rng = random.Random(2)
    cities = ["larnaka", "Pafos ", "Lefkosia", "NICOSIA", "limasol", "", None, "n", "Λάρνακα", "larnaka"]
    names = ["".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(120)]
    districts = [(rng.choice(["Paphos", "Larnaca", None]), name) for name in names] + [("Paphos", None)]
    got = place_names.suggest_place_names(
        spark.createDataFrame([(c,) for c in cities], "name string"), spark.createDataFrame(districts, "city string, name string")
    )
    assert got.columns == ["kind", "city", "spelling", "n", "suggestion", "edits"]
    expected = {("city", None, "larnaka", 2, "larnaca", 1), ("city", None, "pafos", 1, "paphos", 2), ("city", None, "limasol", 1, "limassol", 1)}
    for city in ("Paphos", "Larnaca"):
        counts = {name: sum(d == (city, name) for d in districts) for c, name in districts if c == city and name}
        for name, n in counts.items():
            known = [(edits(name, other), -m, other) for other, m in counts.items() if m > n and edits(name, other) <= 2]
            if known:
                expected.add(("district", city, name, n, min(known)[2], min(known)[0]))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_mapped_feeds_equal_the_merged_sources(spark, data_root):
    folder = f"{data_root}/odd"
    merged = jobs.merge_mapped_feeds(spark, folder)
    known = merged.where("feed != 'crawl'").drop("feed")
    expected = jobs.merge_sources(spark, folder)
    assert known.columns == expected.columns and known.dtypes == expected.dtypes
    assert sorted(map(repr, known.collect())) == sorted(map(repr, expected.collect()))
    assert merged.where("feed = 'crawl'").count() == jobs.collect_listings(spark, folder).count()


def test_a_further_feed_needs_only_mappings(spark):
    old, new = spark.createDataFrame([("1", 5)], "code string, rooms int"), spark.createDataFrame([("2", "7,000")], "ref string, cost string")
    rows = [("old", "external_id", "code", None, "as_is"), ("old", "bedrooms", "rooms", None, "as_is")]
    more = [("new", "external_id", "ref", None, "as_is"), ("new", "price", "cost", None, "price_text"), ("new", "source", None, "third", "as_is")]
    mappings = spark.createDataFrame(more[::-1] + rows, feeds.MAPPING_DDL)
    got = {r.feed: r for r in feeds.merge_feeds({"new": new, "old": old}, mappings).collect()}
    assert (got["new"].external_id, got["new"].price, got["new"].source, got["new"].city) == ("2", 7000.0, "third", None)
    assert (got["old"].external_id, got["old"].bedrooms, got["old"].source) == ("1", 5, None)
    wrong = [("old", "bedrooms", "none", None, "as_is"), ("lost", "price", "cost", None, "as_is"), ("new", "colour", "ref", None, "as_is")]
    with pytest.raises(ValueError) as problem:
        feeds.merge_feeds({"new": new, "old": old}, spark.createDataFrame([*rows, *wrong], feeds.MAPPING_DDL))
    assert [line.split(":")[0] for line in str(problem.value).splitlines()[1:]] == ["lost.price", "new.colour", "old.bedrooms", "old.bedrooms"]


def test_price_summaries_do_not_depend_on_loads(spark, scratch):
    recs = _records(spark, n=400, seed=21).withColumn("price_per_sqm", (F.lit(500) + F.col("record_id") * 7 % 3000).cast("string"))
    for seq, part in enumerate([recs.where("record_id % 3 = 1"), recs.where("record_id < 90"), recs, recs], 1):
        price_summaries.load_prices(spark, f"{scratch}/store", part, seq)
    price_summaries.load_prices(spark, f"{scratch}/store", recs.where("record_id < 90"), 2)  # repeated after a stop
    got = price_summaries.yearly_quartiles(spark, f"{scratch}/store").collect()
    prices = {}
    for r in clean_listings(recs).where("city is not null and unit_price is not null").collect():
        prices.setdefault(r.city, {}).setdefault(r.scraped_date.year * 12 + r.scraped_date.month - 1, []).append(r.unit_price)
    assert len(got) == sum(map(len, prices.values()))
    for r in got:
        month = r.period.year * 12 + r.period.month - 1
        values = np.sort([p for m, own in prices[r.city].items() if month - 11 <= m <= month for p in own])
        assert r.n == len(values)
        for q, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low, high = np.searchsorted(values, p), np.searchsorted(values, p, side="right")
            assert low < high and low <= q * r.n + max(1, r.n / 100) and high >= q * r.n - max(1, r.n / 100)


def test_tuned_model_is_better_than_the_median(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.tune_price_model(spark, folder).collect()
    assert len(rows) == len({r.setting for r in rows}) == 6 and len({r.n for r in rows}) == 1
    assert [r.setting for r in rows if r.chosen] == [min(rows, key=lambda r: (r.mae, r.setting)).setting]


def test_price_ranges_hold_four_of_five_prices(spark, data_root):
    got = jobs.estimate_price_ranges(spark, f"{data_root}/sf0.1")
    assert got.where("not (0 < low_price and low_price <= predicted_price and predicted_price <= high_price)").count() == 0
    n, within, width, low, high = got.select(
        F.count("*"), F.avg((F.col("position") == "within").cast("int")), F.avg(F.col("high_price") - F.col("low_price")),
        F.percentile("price", 0.1), F.percentile("price", 0.9),
    ).first()
    assert n > 1000 and 0.75 < within < 0.85 and width <= 0.8 * (high - low)


def test_neighbours_are_found_without_reading_the_records_again(spark, scratch):
    rows = [("Paphos", "Center")] * 2 + [("Paphos", "Centre")] + [("Limasol", None)]
    spark.createDataFrame(rows, "city string, name string").write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    got = place_names.suggest_place_names(records.select(F.col("city").alias("name")), records)
    assert got.inputFiles() and not [file for file in got.inputFiles() if scratch in file]
    assert {(r.spelling, r.suggestion) for r in got.collect()} == {("limasol", "limassol"), ("centre", "center")}
