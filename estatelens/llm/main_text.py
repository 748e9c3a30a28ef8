"""Main text of web pages by scoring the element tree.

Every block of text gives points to the elements around it: one for being there, one per
comma and one per hundred characters up to three. The parent gets all, the element above
half, and those further up less. An element's sum is discounted by the share of its text
that lies in links. The best element is kept with all of the article, main or other content
element around it, but for lists and groups of links. Without such an element, its siblings are
kept with it, but for what is mostly links and scores low. Menus, headers, footers, sidebars, notices, adverts,
forms and reader comments are left out wherever they stand. An element that only its class, id or role
names so is kept if it wraps the page's article or most of its text. A name such as "social-housing", in which
another word changes the meaning, counts only for an element that is mostly links.

Null, empty and text-free pages give an empty text; repeated pages give the same text each. Unclosed
and stray tags are tolerated, an unclosed quote ends with its tag, and deep nesting takes no more time than flat text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is not markup.
RAW = ["script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"]
VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
INLINE = [
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
]
#: Elements that never hold main text, and words in class, id or role that say the same.
ASIDE = ["nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"]
ASIDE_WORDS = [
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
]
#: Of these words, those for what readers add, which can be longer than the main text.
READER_WORDS = ["comment", "comments", "disqus", "replies"]
#: Words that say only where such an element stands or what shape it has.
SHAPE_WORDS = [
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "footer", "form", "global", "header",
    "icons", "inner", "left", "links", "list", "main", "media", "outer", "page", "panel", "posts", "right", "section", "site",
    "slot", "stories", "thread", "top", "unit", "wrap", "wrapper",
]
#: Elements that end an open one of the same group.
ENDS = {"p": ["p"], "li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr", "td", "th"], "td": ["td", "th"], "th": ["td", "th"]}
#: Words in class, id or role of elements that hold the content of a page.
CONTENT_WORDS = ["article", "content", "entry", "main", "post", "story"]
#: Blocks of an article that may be one link, as a title often is.
PLAIN = ["p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"]
#: Siblings that are mostly links need this share of the best element's score.
SIBLING_SHARE = 0.2
#: Elements above a block that get points from it.
LEVELS = 8

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))*+|[^>]*)>|<[!?/][^>]*>", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in RAW}
_IN_LINE, _VOID, _ASIDE, _WORDS, _READERS = set(INLINE), set(VOID), set(ASIDE), set(ASIDE_WORDS), set(READER_WORDS)
_CONTENT, _PLAIN, _SHAPES = set(CONTENT_WORDS), set(PLAIN), set(SHAPE_WORDS)


class Names(NamedTuple):
    """What class, id and role say of an element: words that call it an aside, whether others might, and if it holds content."""

    aside: set[str]
    perhaps: bool
    content: bool


class Element:
    """An element with its points, its own text, and the characters of text and of linked text in and below it.

    `names` come from its attributes, `depth` counts the elements around it that are called an aside, and
    `holds` tells whether an article or main element is below it. `content` tells whether it is one itself or is named so.
    """

    __slots__ = ("aside", "content", "depth", "holds", "linked", "names", "own", "parent", "points", "size", "tag")

    def __init__(self, tag: str, parent: Element | None, aside: bool, names: Names) -> None:
        self.tag, self.parent, self.aside, self.names = tag, parent, aside, names
        self.content = tag in ("article", "main") or tag in ("div", "section") and names.content
        self.depth = parent.depth + bool(parent.names.aside) if parent else 0
        self.points, self.own, self.size, self.linked, self.holds = 0.0, (0, 0), 0, 0, False

    def above(self) -> Iterator[Element]:
        node: Element | None = self
        while node is not None:
            yield node
            node = node.parent

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.size, 1))


def _is_aside(tag: str, parent: Element) -> bool:
    if parent.aside or tag in _ASIDE:
        return True
    return tag == "header" and not any(e.tag in ("article", "main") for e in parent.above())


def _named(tag: str, attributes: str) -> Names:
    if not attributes or tag in ("html", "body", "article", "main", "header"):
        return Names(set(), False, False)
    names = [set(filter(None, re.split(r"[^a-z]+", name))) for value in _NAMED.findall(attributes) for name in value.lower().split()]
    aside = set().union(*(name & _WORDS for name in names if name <= _WORDS | _SHAPES))
    return Names(aside, any(name & _WORDS for name in names), any(name & _CONTENT for name in names))


def _add_up(elements: list[Element]) -> None:
    """Count every element's text with that of the elements below it, which come later in the list."""
    for e in elements:
        e.size, e.linked = (0, 0) if e.aside else e.own
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.linked += e.linked
        e.parent.holds |= e.holds or e.tag in ("article", "main") and not e.aside


def _leave_out_named(elements: list[Element], unlinked_at: Counter[int]) -> None:
    """Mark elements as aside by their words, but for those around the page's article or most of its unlinked text.

    `unlinked_at` has the characters of unlinked text by the number of elements with such words around it. An element
    with an article is still an aside if another article, or more text than its own, stands in fewer or as many as itself.
    """
    articles = {id(e): e.depth for e in elements if not e.aside and (e.tag == "article" or e.tag == "main" and not e.holds)}
    articles_at, outermost = Counter(articles.values()), min(articles.values(), default=0)
    whole = elements[0].size - elements[0].linked
    for e in elements[1:]:
        if e.names.aside and not e.aside:
            unlinked = e.size - e.linked
            most = unlinked == whole > 0 if e.names.aside & _READERS else 2 * unlinked > whole
            if most:  # an advert can be longer than the article beside it
                around = sum(id(outer) in articles for outer in e.above())
                most = around == sum(n for depth, n in articles_at.items() if depth <= e.depth)
            beside = sum(n for depth, n in unlinked_at.items() if depth <= e.depth)
            e.aside = not (most or e.holds and e.depth < outermost and beside <= unlinked)
        elif e.names.perhaps and not e.holds:
            e.aside = e.aside or 2 * e.linked > e.size
        e.aside = e.aside or e.parent.aside


def blocks(html: str) -> tuple[list[Element], list[tuple[Element, str, bool]]]:
    """All elements with their points, and the text blocks outside of what is left out: element, text, and if mostly links."""
    root = Element("", None, False, Names(set(), False, False))
    elements = [root]
    node, at, link = root, 0, 0
    parts: list[str] = []
    found: list[tuple[Element, str, bool]] = []
    unlinked_at: Counter[int] = Counter()
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text and not node.aside:
            found.append((node, text, 2 * linked > len(text)))
            unlinked_at[node.depth + bool(node.names.aside)] += len(text) - min(linked, len(text))
            node.own = node.own[0] + len(text), node.own[1] + min(linked, len(text))
        linked = 0

    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if link else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "a":
            link = 0 if tag[1] else 1
        if name == "br":
            parts.append(" ")
        if not name or name in _IN_LINE or name in _VOID and name != "hr":
            continue
        close_block()
        if tag[1]:
            for element in node.above():
                if element.tag == name:
                    node = element.parent or root
                    break
            continue
        if name in ("svg", "math") and tag[3].endswith("/"):
            continue
        if name in _RAW_END:
            end = _RAW_END[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if node.tag in ENDS.get(name, ()) or node.tag == "p":
            node = node.parent or root
        if name not in _VOID and not tag[3].endswith("/"):
            node = Element(name, node, _is_aside(name, node), _named(name, tag[3]))
            elements.append(node)
    close_block()
    _add_up(elements)
    _leave_out_named(elements, unlinked_at)
    _add_up(elements)
    found = [block for block in found if not block[0].aside]
    for node, text, _ in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container = node if node.tag in ("", "body", "article", "main", "section", "div", "td") else node.parent or node
        for level, element in enumerate(islice(container.above(), LEVELS)):
            element.points += points / (1 if not level else 2 if level == 1 else 3 * level)
    return elements, found


def main_text(html: str) -> str:
    """The text of the best element and of what belongs to it, its blocks joined by spaces."""
    elements, found = blocks(html)
    if not found:
        return ""
    best = max((e for e in elements if e.size and e.tag not in ("p", "li", "b")), key=lambda e: e.score)
    around = [e for e in best.above() if e.content]
    whole = next((e for e in reversed(around) if e.tag in ("article", "main")), around[-1] if around else None)
    kept, inside = {id(best)}, {id(whole or best)}  # kept with all links, and without lists or groups of them
    for e in elements[1:]:
        beside = not whole and e.parent is best.parent
        if id(e.parent) in kept or beside and e.score >= SIBLING_SHARE * best.score:
            kept.add(id(e))
        if id(e.parent) in inside or beside:
            inside.add(id(e))
    return " ".join(
        text for node, text, links in found if id(node) in kept or id(node) in inside and (not links or node.tag in _PLAIN)
    )


def extract(html: str | Column) -> Column:
    """Main text of an HTML column."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.fillna("").map(main_text)

    return extracted(html)
