"""Listing feeds brought into one schema by a table of field mappings.

A mapping row says which field of a feed, or which constant, fills an output column, and how it is
read. A further feed needs rows in that table, but no code. Columns that a feed does not map are null.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.config import PORTAL_TOWN_SPELLINGS
from estatelens.functions.prices import price_from_text
from estatelens.functions.text import canonical_city, strip_ws
from estatelens.operators.portal import MERGED_COLUMNS

MAPPING_DDL = "feed string, column string, field string, constant string, reader string"
TYPES = {
    "scraped_date": "timestamp_ntz", "price": "double", "bedrooms": "int", "bathrooms": "int",
    "property_area_sqm": "double", "amenities": "array<string>",
}
#: How a field's value is read before it gets the column's type.
READERS: dict[str, Callable[[Column], Column]] = {
    "as_is": lambda value: value,
    "price_text": price_from_text,
    "town": lambda value: F.coalesce(canonical_city(value, PORTAL_TOWN_SPELLINGS), strip_ws(value)),
}
PORTAL_FIELDS = [
    ("external_id", "ad_code", "as_is"), ("scraped_date", "captured_at", "as_is"), ("price", "asking_price", "price_text"),
    ("city", "town", "town"), ("property_type", "category", "as_is"), ("bedrooms", "rooms", "as_is"),
    ("bathrooms", "baths", "as_is"), ("property_area_sqm", "covered_m2", "as_is"), ("amenities", "amenities", "as_is"),
]


def known_mappings(spark: SparkSession) -> DataFrame:
    """Mappings of the archive, of replayed crawls (both cleaned listing records) and of the second site's feed."""
    rows = [(feed, column, column, None, "as_is") for feed in ("archive", "crawl") for column in MERGED_COLUMNS]
    rows += [("portal", "source", None, "portal", "as_is"), *(("portal", c, field, None, reader) for c, field, reader in PORTAL_FIELDS)]
    return spark.createDataFrame(rows, MAPPING_DDL)


def mapping_problems(mappings: list, feeds: dict[str, DataFrame]) -> list[str]:
    """What is wrong with the mappings, a line each."""
    problems = []
    for m in mappings:
        place = f"{m.feed}.{m.column}"
        if m.feed not in feeds:
            problems.append(f"{place}: there is no feed {m.feed}")
        elif m.field is not None and m.field not in feeds[m.feed].columns:
            problems.append(f"{place}: the feed has no field {m.field}")
        if m.column not in MERGED_COLUMNS:
            problems.append(f"{place}: there is no such output column")
        if m.reader not in READERS:
            problems.append(f"{place}: there is no reader {m.reader}")
        if (m.field is None) == (m.constant is None):
            problems.append(f"{place}: give either a field or a constant")
    filled = Counter((m.feed, m.column) for m in mappings)
    return sorted({*problems, *(f"{feed}.{column}: filled {n} times" for (feed, column), n in filled.items() if n > 1)})


def merge_feeds(feeds: dict[str, DataFrame], mappings: DataFrame) -> DataFrame:
    """All rows of all feeds in one schema, with the feed's name. Raises a ValueError that lists wrong mappings."""
    rules = mappings.collect()  # a row per feed and column
    if problems := mapping_problems(rules, feeds):
        raise ValueError("wrong field mappings:\n" + "\n".join(problems))

    def mapped(name: str) -> DataFrame:
        found = {
            m.column: READERS[m.reader](F.lit(m.constant) if m.field is None else F.col(m.field)) for m in rules if m.feed == name
        }
        columns = [found.get(c, F.lit(None)).cast(TYPES.get(c, "string")).alias(c) for c in MERGED_COLUMNS]
        return feeds[name].select(F.lit(name).alias("feed"), *columns)

    return reduce(DataFrame.unionByName, map(mapped, sorted(feeds)))
