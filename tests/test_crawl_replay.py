"""Crawl replay on a small made-up crawl: page choice, cut-off, cap and record assembly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.operators.details import grouped_number
from estatelens.plans.crawl_replay import CORRECTED_PROFILE, CrawlReplay, listing_catalog

BASE = "https://listings.example/real-estate-for-sale/"
T0 = dt.datetime(2025, 5, 1, 10, 0, 0)


def _card(i, title=True, link=True, price="€450.000"):
    t = f'<a class="CardGrid_title__b" href="/adv/{i}_home/">{i % 5 + 1}-bedroom home</a>' if title else ""
    a = f'<a href="/adv/{i}_x/"></a>' if link and not title else ""
    return f'<div class="CardGrid_container__a">{t}{a}<span class="CardGrid_price__c">{price}</span><span>X — Q{i}</span></div>'


def _page(cards):
    return "<html><body>" + "".join(cards) + "</body></html>"


@pytest.fixture
def replay(spark):
    requests = spark.createDataFrame(
        [("r1", 1, "Paphos", 4, 2), ("r1", 2, "Nowhere", None, 0), ("r1", 3, None, 0, None)],
        "run_id string, request_no int, city string, max_pages int, max_listings int",
    )
    slugs = spark.createDataFrame([("paphos", "paphos-metro")], "city string, slug string")
    labels = spark.createDataFrame(
        [("Type", "property_type", "text"), ("Property area", "property_area_sqm", "int"),
         ("Bedrooms", "bedrooms", "int")], "label string, key string, value_kind string")
    p = BASE + "paphos-metro/"
    n = BASE + "nowhere/"
    detail = ('<div class="Detail_block__d"><b>Location:</b> Paphos — Universal</div>'
              '<div class="Features_item__e"><b>Property area</b> <i>200 m²</i></div>'
              '<div class="Features_item__e"><b>Type</b> <i>Villa</i></div>')
    caps = [
        # Paphos: page 1 has valid, invalid (no title), valid; page 2 all invalid; page 3 empty; page 4 valid
        (1, "r1", p, "index", T0, True, 200, _page([_card(1), _card(2, title=False), _card(3)])),
        (2, "r1", p + "?page=2", "index", T0, True, 200, _page([_card(4, title=False, link=True)])),
        (3, "r1", p + "?page=3", "index", T0, True, 200, _page([])),
        (4, "r1", p + "?page=4", "index", T0, True, 200, _page([_card(5)])),
        # a failed retry of page 1 that is older than the good capture
        (5, "r1", p, "index", T0 - dt.timedelta(minutes=1), False, 503, None),
        (6, "r1", "https://listings.example/adv/1_home/", "detail", T0 + dt.timedelta(minutes=5), True, 200, detail),
        (7, "r1", n, "index", T0, True, 200, _page([_card(8), _card(9)])),
        (8, "r1", n + "?page=2", "index", T0, False, 500, "<html>error</html>"),
    ]
    captures = spark.createDataFrame(
        caps, "capture_id bigint, run_id string, url string, kind string, fetched_at timestamp_ntz, ok boolean, "
              "status_code int, html string")
    return CrawlReplay(requests=requests, captures=captures, slugs=slugs, labels=labels)


def test_page_choice_and_cutoff(replay):
    sel = {(r.request_no, r.page_no): r.capture_id for r in replay.selected.collect()}
    assert sel == {(1, 1): 1, (1, 2): 2, (1, 3): 3, (1, 4): 4, (2, 1): 7, (2, 2): 8}
    kept = sorted((r.request_no, r.page_no, r.n_candidates) for r in replay.kept_pages.collect())
    assert kept == [(1, 1, 3), (1, 2, 1), (2, 1, 2)]


def test_cap_listings(replay):
    capped = sorted((r.request_no, r.page_no, r.card_pos, r.rank) for r in replay.capped.collect())
    # request 1 caps at 2 valid cards; request 2 has cap 0 (no cap); request 3 asks for no pages
    assert capped == [(1, 1, 1, 1), (1, 1, 3, 2), (2, 1, 1, 1), (2, 1, 2, 2)]


def test_assembled_records(replay):
    rows = {(r.request_no, r.card_pos): r for r in replay.listings().collect()}
    first = rows[(1, 1)]
    assert first.external_id == "1" and first.reference_number == "1"
    assert (first.city, first.district, first.area) == ("Paphos", "Universal", "")
    assert first.property_area_sqm == 200 and first.property_type == "Villa" and first.bedrooms == 2
    assert first.price == 450000.0 and first.scraped_date == T0 + dt.timedelta(minutes=5)
    plain = rows[(1, 3)]
    assert (plain.city, plain.district, plain.area, plain.bedrooms) == ("Nicosia", "", "Q3", 4)
    assert plain.scraped_date == T0


def test_replaced_captures_are_not_parsed(replay):
    again = replay.captures.where("capture_id = 6").withColumns({"capture_id": F.lit(16), "fetched_at": F.lit(T0)})
    replay.captures = replay.captures.unionByName(again)  # an earlier capture of the same detail page
    assert [r.capture_id for r in replay.parsed_details.collect()] == [6]


def test_catalog_mends_links_sizes_and_cities(replay):
    address = "https://listings.example/adv/1_home/"
    replay.profile = CORRECTED_PROFILE
    replay.captures = replay.captures.withColumn(
        "html", F.replace(F.replace("html", F.lit('href="/adv/1_home/'), F.lit(f'href="{address}')), F.lit("200 m²"), F.lit("1.246 m²"))
    )
    rows = {r.external_id: r for r in listing_catalog(replay.listings()).collect()}
    assert sorted(rows) == ["1", "3", "8", "9"]
    home = rows["1"]
    assert (home.url, home.city, home.property_area_sqm, home.area, home.n_seen) == (address, "Paphos", 1246, None, 1)
    assert rows["3"].city is None and rows["3"].first_seen == T0


def test_thousands_marks(spark):
    sizes = {"1.246 m²": "1246", "1,246 m²": "1246", "85.5 m²": "85", "1.2465": "1", "1234.567": "1234", "2.000.000": "2000000", "none": None}
    texts = spark.createDataFrame([(s,) for s in sizes], "raw string")
    assert dict(map(tuple, texts.select("raw", grouped_number(F.col("raw"))).collect())) == sizes
