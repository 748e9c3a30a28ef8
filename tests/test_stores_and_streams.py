"""Streams, the property store and exports on small made-up record sets, with restarts."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from estatelens.operators.records import clean_listings, current_listings, price_changes
from estatelens.plans import property_store
from estatelens.sources.tables import SCHEMAS
from estatelens.streaming.stateful import DAY_MICROS, OneAlertADay

COLS = [c.split(" ")[0] for c in SCHEMAS["listing_records"].split(", ")]


def _records(spark, n=300, seed=3):
    """Made-up listing records: a few listings seen repeatedly, copies, late and null-price rows."""
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2025, 3, 1)
    for i in range(n):
        sd = t0 + dt.timedelta(hours=rnd.randint(0, 2000), microseconds=rnd.randint(0, 999999))
        late = rnd.random() < 0.1
        ing = sd + dt.timedelta(hours=rnd.randint(30, 400) if late else rnd.randint(0, 5))
        key = rnd.choice(["1", "2", "3", "4", "5", "6", "7", "8"] + ["1"] * 6)
        price = None if rnd.random() < 0.1 else float(rnd.choice([100000, 95000, 110000, 90000]))
        city = rnd.choice(["Nicosia", " limassol ", "Larnaka", None, ""])
        rows.append(dict(record_id=i, batch_id=f"b{i % 4}", ingested_at=ing, source="adboard", reference_number=key,
                         external_id=key, url="u", title="t", price=price, city=city, district="D", area="",
                         bedrooms=rnd.choice([1, 2, None]), bathrooms=1, property_area_sqm=100, plot_area_sqm=None,
                         property_type="Apartment", parking=None, condition=None, furnishing=None,
                         included="Garden, Alarm", postal_code=None, construction_year=None, online_viewing="Νο",
                         air_conditioning=None, energy_efficiency="N/A", price_per_sqm="1.000", scraped_date=sd))
    rows += [dict(r) for r in rows[:20]]  # re-delivered copies
    return spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMAS["listing_records"])


def _stage(df, folder, parts):
    us = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    lo, hi = df.select(F.min(us), F.max(us)).first()
    edges = [lo + (hi - lo) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        cond = (us >= edges[i]) & ((us < edges[i + 1]) if i < parts - 1 else F.lit(True))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return edges


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _src(recs, folder, parts):
    _stage(recs, folder, parts)
    return folder


def test_property_store_reruns_are_idempotent(spark, scratch):
    recs = _records(spark, seed=9)
    store = f"{scratch}/store"
    props = _sorted(property_store.refresh_in_loads(spark, store, recs, 3))
    property_store.load_records(spark, store, recs, 3)  # the whole input again as a rerun of load 3
    again = property_store.properties(spark, store, 3)
    clean = clean_listings(recs)
    assert props == _sorted(current_listings(clean)) == _sorted(again)
    assert _sorted(property_store.history(spark, store, 3)) == _sorted(price_changes(clean))


def test_small_loads_read_only_their_buckets(spark, scratch):
    recs, store = _records(spark, seed=10), f"{scratch}/store"
    property_store.load_records(spark, store, recs.where("record_id < 200"), 1)
    buckets = {path.split("bucket=")[1].split("/")[0] for path in property_store.read_store(spark, store, "records", 2).inputFiles()}
    assert len(buckets) > 2
    one = property_store.read_store(spark, store, "records", 2, [int(min(buckets))])
    scanned = one._jdf.queryExecution().executedPlan().toString()
    assert one.count() > 0 and "PartitionFilters" in scanned and "bucket" in scanned.split("PartitionFilters")[1].split("]")[0]


def test_price_changes_compute_their_records_once(spark):
    """Made-up sightings in two hours, of a listing with an id and of one without."""
    times = [dt.datetime(2025, 3, 1, 8, 0), dt.datetime(2025, 3, 1, 8, 30), dt.datetime(2025, 3, 1, 11, 0)]
    rows = [("s", key, i, time, price) for key in ("a", None) for i, (time, price) in enumerate(zip(times, [9.0, 8.0, 7.0]))]
    rows += [("s", "a", 3, times[2], 7.0), ("s", "a", 4, times[2], None), ("s", "b", 5, None, 6.0), ("s", "b", 6, times[0], 5.0)]
    seen = spark.createDataFrame(rows, "source string, external_id string, record_id long, scraped_date timestamp_ntz, price double")
    for dealt_once in (False, True):
        found = price_changes(seen, dealt_once=dealt_once).collect()
        got = sorted(((r.external_id, r.record_id, r.old_price, r.new_price) for r in found), key=repr)
        assert got == [("a", 1, 9.0, 8.0), ("a", 2, 8.0, 7.0), ("b", 6, 6.0, 5.0), (None, 1, 9.0, 8.0)]
    found = price_changes(seen.where("source is not null and external_id is not null"), dealt_once=True)
    assert len(found.collect()) == 3
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_a_load_scans_its_records_twice(spark, scratch):
    """Once to count them per bucket and once to store them."""
    scans = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scans.add(batch.num_rows)
            yield batch

    recs = _records(spark, n=40)
    log = property_store.load_records(spark, f"{scratch}/store", recs.mapInArrow(counted, recs.schema), 1).first()
    assert (log.n_input, log.n_new, scans.value) == (60, 40, 120)


def test_compaction_changes_no_result(spark, scratch):
    recs, store = _records(spark, seed=12), f"{scratch}/store"
    parts = [recs.where(F.col("record_id") % 4 == i) for i in (2, 0, 3, 1)]
    for seq, part in enumerate(parts[:2], 1):
        property_store.load_records(spark, store, part, seq)

    def tables(seq):
        return _sorted(property_store.properties(spark, store, seq)), _sorted(property_store.history(spark, store, seq))

    before, first = tables(2), tables(1)
    property_store.compact(spark, store, 2)
    assert (tables(2), tables(1)) == (before, first)
    with pytest.raises(RuntimeError):
        property_store.load_records(spark, store, parts[1], 2)
    property_store.load_records(spark, store, parts[2], 3)
    property_store.compact(spark, store, 3)
    log = property_store.load_records(spark, store, recs, 4).first()
    clean = clean_listings(recs)
    assert tables(4) == (_sorted(current_listings(clean)), _sorted(price_changes(clean)))
    last = parts[3].dropDuplicates(["record_id"])
    assert (log.n_input, log.n_new) == (recs.count(), last.count())
    assert log.n_without_price == last.where("price is null").count() and log.n_without_city == last.where("city is null").count()
    assert log.max_ingested_at == last.agg(F.max("ingested_at")).first()[0]


class _Group:
    """The state and the watermark of one group of listings."""

    def __init__(self):
        self.rows, self.watermark = [], 0

    def getListState(self, name, schema):
        return self

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = rows

    def clear(self):
        self.rows = []

    def getCurrentWatermarkInMs(self):
        return self.watermark


def test_listings_of_a_group_have_alerts_of_their_own():
    group, processor = _Group(), OneAlertADay(["external_id", "micros"])
    processor.init(group)

    def passed(batch, *candidates):
        rows = [("adboard", key, int(day * DAY_MICROS), batch, i, i) for i, (key, day) in enumerate(candidates)]
        frame = pd.DataFrame(rows, columns=["source", "external_id", "micros", "batch_id", "ingested_at", "record_id"])
        out = pd.concat(processor.handleInputRows((7,), iter([frame[::-1]]), group))
        return [(key, micros / DAY_MICROS) for key, micros in out.itertuples(index=False)]

    assert passed(0, ("a", 5), ("b", 5.5), ("a", 6), ("a", 6.5), ("b", 4.25)) == [("a", 5), ("b", 5.5), ("a", 6.5), ("b", 4.25)]
    group.watermark = 6 * DAY_MICROS // 1000
    assert passed(1, ("a", 7), ("b", 7)) == [("b", 7)]
    assert sorted(group.rows) == [("adboard", "a", 6.5 * DAY_MICROS), ("adboard", "b", 7 * DAY_MICROS)]
