"""Tolerant HTML walking for captured pages (runs inside Arrow-batched tasks).

The standard library's event parser is turned into a small element tree with
the same recovery rules a forgiving HTML tree builder uses: an end tag closes
the most recent open element of that name (and everything opened after it),
an end tag with no open element of that name is ignored, void elements never
hold children, and whatever is still open at the end is closed.

Text rules:

* stripped text of an element: every descendant text node stripped of white
  space, empty ones dropped, joined with no separator;
* page text: every text node unstripped, joined;
* comments, CDATA, doctype and the contents of script, style and template
  elements are never text.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
HIDDEN_TEXT_TAGS = frozenset(("script", "style", "template"))


class Element:
    """A node without a link to its parent, so that a tree is freed as soon as its page is done."""

    __slots__ = ("tag", "classes", "href", "children")

    def __init__(self, tag: str, classes: list[str], href: str | None):
        self.tag = tag
        self.classes = classes
        self.href = href
        self.children: list = []


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", [], None)
        self.stack = [self.root]
        self.elements: list[Element] = []

    def parse_marked_section(self, i, report=1):
        """Sections of unknown kinds, such as ``<![name[...]]>``, are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        attr = {}
        for k, v in attrs:
            attr[k] = "" if v is None else v
        el = Element(tag, attr.get("class", "").split(), attr.get("href"))
        self.stack[-1].children.append(el)
        self.elements.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in HIDDEN_TEXT_TAGS:
            return
        kids = parent.children
        if kids and isinstance(kids[-1], str):
            kids[-1] = kids[-1] + data
        else:
            kids.append(data)


def parse(html: str) -> tuple[Element, list[Element]]:
    """The document root and all elements in document order."""
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root, b.elements


def _texts(el: Element):
    stack = [iter(el.children)]
    while stack:
        for node in stack[-1]:
            if isinstance(node, str):
                yield node
            else:
                stack.append(iter(node.children))
                break
        else:
            stack.pop()


def stripped_text(el: Element) -> str:
    return "".join(t for t in (s.strip() for s in _texts(el)) if t)


def page_text(root: Element) -> str:
    return "".join(_texts(root))


def _descendants(el: Element):
    stack = [iter(el.children)]
    while stack:
        for node in stack[-1]:
            if not isinstance(node, str):
                yield node
                stack.append(iter(node.children))
                break
        else:
            stack.pop()


def has_class(el: Element, needle: str, exclude: str | None = None) -> bool:
    """Some class token contains ``needle`` (and, if given, not ``exclude``)."""
    for tok in el.classes:
        if needle in tok and (exclude is None or exclude not in tok):
            return True
    return False


def first_with_class(el: Element, needle: str) -> Element | None:
    for d in _descendants(el):
        if has_class(d, needle):
            return d
    return None


def index_cards(html: str, card_classes, title_class: str, price_class: str) -> list[dict]:
    """Listing cards of an index page in document order.

    The first card class with any match on the page selects the cards;
    nested matches are all cards. Each card gives the stripped text of its
    first title and price descendants (or None), the href of every
    descendant link and its own stripped text.
    """
    _, elements = parse(html)
    cards: list[Element] = []
    for cls in card_classes:
        cards = [e for e in elements if has_class(e, cls)]
        if cards:
            break
    out = []
    for card in cards:
        title = first_with_class(card, title_class)
        price = first_with_class(card, price_class)
        out.append(
            {
                "title": None if title is None else stripped_text(title),
                "hrefs": [d.href for d in _descendants(card) if d.tag == "a" and d.href is not None],
                "price_text": None if price is None else stripped_text(price),
                "card_text": stripped_text(card),
            }
        )
    return out


def detail_parts(html: str, block_class: str, item_class: str, item_exclude: str) -> dict:
    """Detail blocks, feature items and full text of a detail page."""
    root, elements = parse(html)
    return {
        "blocks": [stripped_text(e) for e in elements if has_class(e, block_class)],
        "items": [stripped_text(e) for e in elements if has_class(e, item_class, item_exclude)],
        "page_text": page_text(root),
    }


CARD_TYPE_DDL = "struct<title:string,hrefs:array<string>,price_text:string,card_text:string>"
INDEX_PARSE_DDL = f"capture_id bigint, n_candidates int, cards array<{CARD_TYPE_DDL}>"
DETAIL_PARSE_DDL = "capture_id bigint, blocks array<string>, items array<string>, page_text string"


PAGES_AT_ONCE = 64


def portions(batches):
    """The rows of Arrow batches, some pages at a time, so that a worker never holds the parsed pages of a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_index_batches(batches, card_classes, title_class, price_class):
    """Arrow batches of (capture_id, html) to (capture_id, n_candidates, cards).

    A page that cannot be parsed at all gives no cards rather than failing
    the task.
    """
    import pyarrow as pa

    card_type = pa.struct(
        [("title", pa.string()), ("hrefs", pa.list_(pa.string())), ("price_text", pa.string()), ("card_text", pa.string())]
    )
    for batch in portions(batches):
        ids = batch.column("capture_id").to_pylist()
        pages = batch.column("html").to_pylist()
        counts, cards = [], []
        for html in pages:
            try:
                found = index_cards(html or "", card_classes, title_class, price_class)
            except Exception:
                found = []
            counts.append(len(found))
            cards.append(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int32()), pa.array(cards, pa.list_(card_type))],
            names=["capture_id", "n_candidates", "cards"],
        )


def parse_detail_batches(batches, block_class, item_class, item_exclude):
    """Arrow batches of (capture_id, html) to (capture_id, blocks, items, page_text)."""
    import pyarrow as pa

    for batch in portions(batches):
        ids = batch.column("capture_id").to_pylist()
        pages = batch.column("html").to_pylist()
        blocks, items, texts = [], [], []
        for html in pages:
            try:
                parts = detail_parts(html or "", block_class, item_class, item_exclude)
            except Exception:
                parts = {"blocks": [], "items": [], "page_text": ""}
            blocks.append(parts["blocks"])
            items.append(parts["items"])
            texts.append(parts["page_text"])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(blocks, pa.list_(pa.string())),
                pa.array(items, pa.list_(pa.string())),
                pa.array(texts, pa.string()),
            ],
            names=["capture_id", "blocks", "items", "page_text"],
        )
