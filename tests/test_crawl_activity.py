"""Crawl periods, health and fetch lists on hand-written rows."""

import datetime as dt

from estatelens.operators import crawl, crawl_activity
from estatelens.plans.crawl_replay import ingest_log

T0 = dt.datetime(2025, 5, 1, 12)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_a_longer_pause_starts_a_new_period(spark):
    rows = [("a", at(0), True), ("a", at(30), False), ("a", at(60.000001), True), ("b", at(1), False), ("a", at(60.000001), True), ("b", at(99.5), True)]
    got = crawl_activity.crawl_stalls(spark.createDataFrame(rows, "run_id string, fetched_at timestamp_ntz, ok boolean")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        ("a", at(0), at(30), 2, 1, None), ("a", at(60.000001), at(60.000001), 2, 0, 30.000001),
        ("b", at(1), at(1), 1, 1, None), ("b", at(99.5), at(99.5), 1, 0, 98.5),
    ]


def test_an_alarm_is_raised_when_a_field_empties(spark):
    fields = crawl_activity.WATCHED_FIELDS
    filled = {1: ["x", "y"], 2: ["z", " "], 3: [None, "", " ", None]}  # run 3 lost the field
    rows = [(f"r{run}", *(value if f == "district" else "v" for f in fields)) for run, values in filled.items() for value in values]
    listings = spark.createDataFrame(rows, "run_id string, " + ", ".join(f"{f} string" for f in fields))
    captures = spark.createDataFrame([(f"r{run}", at(run)) for run in filled], "run_id string, fetched_at timestamp_ntz")
    got = {(r.run_id, r.field): tuple(r)[2:] for r in crawl_activity.crawl_health(listings, captures).collect()}
    assert len(got) == 3 * len(fields)
    assert got["r1", "district"] == (2, 2, 1.0, None, False) and got["r2", "district"] == (2, 1, 0.5, 1.0, False)
    assert got["r3", "district"] == (4, 0, 0.0, 0.75, True) and got["r3", "title"] == (4, 4, 1.0, 1.0, False)


def test_fetch_list(spark):
    cards = [
        ("new", 5.0, 1, 1, 0), ("failed", 5.0, 1, 1, 1), ("changed", 5.0, 1, 1, 2), ("changed", 4.0, 9, 2, 0), ("changed", None, 10, 3, 0),
        ("same", 5.0, 1, 1, 3), ("same", 5.0, 9, 2, 1), ("unpriced", None, 1, 1, 4), ("unpriced", 5.0, 9, 2, 2), ("new", 6.0, 2, 1, 0),
    ]
    captures = [("failed", 2, False), ("failed", 3, False), ("same", 3, True), ("unpriced", 3, True), ("changed", 2, False), ("changed", 3, True), ("changed", 4, False), ("gone", 1, False)]
    got = crawl_activity.plan_next_crawl(
        spark.createDataFrame([(u, p, at(s), c, n) for u, p, s, c, n in cards], "url string, price double, seen_at timestamp_ntz, capture_id long, card_pos int"),
        spark.createDataFrame([(u, at(s), ok) for u, s, ok in captures], "url string, fetched_at timestamp_ntz, ok boolean"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("changed", "changed", at(10), at(3), 1), ("failed", "failed", at(1), None, 2), ("new", "new", at(2), None, 0),
    ]


REQUESTS = "run_id string, request_no int, city string, max_pages int, max_listings int, requested_at timestamp_ntz"


def test_run_counts_hold_zeros(spark):
    requests = spark.createDataFrame([("r", 1, "a", None, None, T0), ("r", 2, "b", None, None, T0), ("s", 1, "c", None, None, T0)], REQUESTS)
    pages = spark.createDataFrame([("r", 1, 1, 9), ("r", 1, 2, 4)], "run_id string, request_no int, page_no int, n_candidates int")
    kept = spark.createDataFrame([("r", 1, 1, 0), ("r", 1, 1, 3)], "run_id string, request_no int, page_no int, card_pos int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in crawl.run_counts(requests, pages, kept).collect()}
    assert got == {
        ("page", "r", 1, 1): (9, 2), ("page", "r", 1, 2): (4, 0), ("request", "r", 1, None): (13, 2), ("request", "r", 2, None): (0, 0),
        ("request", "s", 1, None): (0, 0), ("run", "r", None, None): (13, 2), ("run", "s", None, None): (0, 0),
    }


def test_ingest_log_holds_runs_without_captures(spark):
    requests = spark.createDataFrame([("r", 1, "a", None, None, T0), ("r", 1, "a", None, None, T0), ("s", 1, "c", None, None, T0)], REQUESTS)
    captures = spark.createDataFrame(
        [("r", at(1), "index", True), ("r", at(4), "detail", False), ("r", at(2), "detail", True)], "run_id string, fetched_at timestamp_ntz, kind string, ok boolean")
    got = ingest_log(requests, captures, spark.createDataFrame([("r",), ("r",)], "run_id string")).collect()
    assert sorted(map(tuple, got)) == [("r", at(1), at(4), 1, 2, 1, 1, 2), ("s", None, None, 0, 0, 0, 1, 0)]
