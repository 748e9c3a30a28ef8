"""The HTML walker on hand-written markup, including broken markup."""

import gc

import pyarrow as pa

from estatelens.functions.html_parse import detail_parts, index_cards, parse_detail_batches

CLASSES = ("CardGrid_container", "Features_item", "advert-grid__item")

CARD = """<div class="CardGrid_container__a">
  <a href="/seller/9/"></a>
  <a class="CardGrid_title__b" href="/adv/123_home/">3-bedroom villa for sale</a>
  <span class="CardGrid_price__c">&euro;450.000</span>
  <span>Paphos — Universal</span>
</div>"""


def test_card_fields():
    [card] = index_cards(CARD, CLASSES, "CardGrid_title", "CardGrid_price")
    assert card["title"] == "3-bedroom villa for sale"
    assert card["hrefs"] == ["/seller/9/", "/adv/123_home/"]
    assert card["price_text"] == "€450.000"
    assert card["card_text"] == "3-bedroom villa for sale€450.000Paphos — Universal"


def test_selector_cascade_and_nesting():
    html = '<div class="advert-grid__item"><div class="advert-grid__item x"><a href="/adv/1/">t</a></div></div>'
    cards = index_cards(html, CLASSES, "CardGrid_title", "CardGrid_price")
    assert len(cards) == 2 and cards[0]["hrefs"] == ["/adv/1/"] and cards[1]["title"] is None
    # a card that is itself the link has no link of its own
    cards = index_cards('<a class="CardGrid_container" href="/adv/2/">x</a>', CLASSES, "CardGrid_title", "p")
    assert cards[0]["hrefs"] == []


def test_broken_markup_and_hidden_text():
    html = ('<html><head><script>var s="</p>";</script><style>.a{}</style></head><body>'
            '<div class="CardGrid_container"><p>A &amp; <b>B</p> <!-- gone --> C</div></span><div>')
    [card] = index_cards(html, CLASSES, "CardGrid_title", "CardGrid_price")
    assert card["card_text"] == "A &BC"


def test_detail_parts():
    html = ('<p>€2.250/m²</p><div class="Detail_block__d"><b>Location:</b> Paphos — Universal</div>'
            '<div class="Features_item__e"><b>Type</b> <i>Villa</i></div>'
            '<div class="Features_item__e show-more">More</div><div class="Features_item-show-more">No</div>')
    parts = detail_parts(html, "Detail_block", "Features_item", "show-more")
    assert parts["blocks"] == ["Location:Paphos — Universal"]
    assert parts["items"] == ["TypeVilla", "More"]
    assert parts["page_text"].startswith("€2.250/m²Location: Paphos — Universal")


def test_parsed_pages_leave_a_worker_some_at_a_time():
    pages = pa.RecordBatch.from_pydict({"capture_id": list(range(200)), "html": [f"<p class='Block'>{i}</p>" for i in range(200)]})
    parsed = list(parse_detail_batches([pages], "Block", "Item", "Group"))
    assert len(parsed) > 1 and max(b.num_rows for b in parsed) <= 64
    assert [r for b in parsed for r in b["page_text"].to_pylist()] == [str(i) for i in range(200)]


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        index_cards(CARD, CLASSES, "CardGrid_title", "CardGrid_price")
        assert not gc.collect()
    finally:
        gc.enable()
