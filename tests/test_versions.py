"""Listing versions: hand-written rows, and loads in any order."""

import datetime as dt

import pytest

from estatelens.operators import versions
from estatelens.operators.records import clean_listings
from estatelens.operators.versions import TRACKED, VERSION_COLUMNS, listing_versions, sightings
from estatelens.plans import version_store
from estatelens.sources.tables import read_table

DDL = "source string, external_id string, scraped_date timestamp_ntz, record_id long, price double, property_type string, " \
      "bedrooms int, bathrooms int, property_area_sqm int, condition string, furnishing string"


@pytest.mark.parametrize("most_in_a_piece", [10_000, 1])
def test_versions_of_hand_written_sightings(spark, monkeypatch, most_in_a_piece):
    monkeypatch.setattr(versions, "MOST_IN_A_PIECE", most_in_a_piece)

    def at(minute):
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)

    prices = [(0, 1, None), (5, 2, 10.0), (70, 3, None), (80, 4, 12.0), (80, 5, 10.0), (200, 6, 11.0), (210, 7, 10.0), (900, 8, 10.0)]
    rows = [("s", "a", at(minute), record, price, *[None] * 6) for minute, record, price in prices] + [("s", "b", at(3), 9, *[None] * 7)]
    rows += [("s", None, at(3), 10, 5.0, *[None] * 6), ("s", "c", None, 11, 7.0, *[None] * 6), ("s", "c", at(1), 12, 8.0, *[None] * 6)]
    got = listing_versions(sightings(spark.createDataFrame(rows, DDL)))
    assert got.columns == VERSION_COLUMNS
    found = sorted(((r.external_id, r.valid_from, r.valid_to, r.price, r.n_records) for r in got.collect()), key=repr)
    assert found == sorted([
        ("a", at(0), at(5), None, 1), ("a", at(5), at(200), 10.0, 3), ("a", at(200), at(210), 11.0, 1), ("a", at(210), None, 10.0, 2),
        ("b", at(3), None, None, 1), ("c", None, at(1), 7.0, 1), ("c", at(1), None, 8.0, 1),  # a listing without an id has no versions
    ], key=repr)
    assert listing_versions(sightings(spark.createDataFrame([], DDL))).count() == 0


def test_only_busy_listings_are_cut_into_hours(spark, monkeypatch):
    monkeypatch.setattr(versions, "MOST_IN_A_PIECE", 4)
    times = [("quiet", hour) for hour in range(4)] + [("busy", hour // 2) for hour in range(10)]
    rows = [("s", key, dt.datetime(2024, 1, 1, hour, i), i, *[None] * 7) for i, (key, hour) in enumerate(times)]
    pieces = versions._in_pieces(spark.createDataFrame(rows, DDL)).select("external_id", "_piece").distinct().collect()
    assert sorted(r.external_id for r in pieces) == ["busy"] * 5 + ["quiet"]


def test_loads_in_any_order_give_the_same_versions(spark, data_root, tmp_path):
    records = read_table(spark, f"{data_root}/odd", "listing_records")
    store = str(tmp_path)
    for seq, rest in enumerate([2, 0, 1, 0], 1):  # the last load repeats an earlier one
        version_store.load_versions(spark, store, records.where(f"pmod(record_id, 3) = {rest}"), seq)
    whole = listing_versions(sightings(clean_listings(records)))
    assert sorted(map(repr, version_store.versions(spark, store).collect())) == sorted(map(repr, whole.collect()))
    assert len(TRACKED) == 7 and whole.agg({"n_records": "sum"}).first()[0] == sightings(clean_listings(records)).count()
