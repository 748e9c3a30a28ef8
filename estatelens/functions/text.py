"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.config import CITY_SPELLINGS, GREEK_LOOKALIKES, LATIN_EQUIVALENTS

# Unicode white space as Python's str.strip() understands it: the White_Space
# property plus the four ASCII information separators.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with '' and 'N/A' in any case turned into null."""
    t = strip_ws(c)
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "n/a"), F.lit(None).cast("string")).otherwise(t)


def fold_greek(c: Column) -> Column:
    """Replace Greek letters that look like Latin ones by the Latin letter."""
    return F.translate(c, GREEK_LOOKALIKES, LATIN_EQUIVALENTS)


def canonical_city(c: Column, spellings: dict[str, str] = CITY_SPELLINGS) -> Column:
    """Trimmed city with '' and N/A as null and known spellings unified."""
    t = blank_to_null(c)
    mapped = F.create_map(*[F.lit(x) for kv in spellings.items() for x in kv])
    return F.coalesce(F.element_at(mapped, F.lower(t)), t)


def first_int(text: Column, pattern: str, group: int = 1) -> Column:
    """The integer captured by ``pattern`` in ``text``; null when absent or out of int range."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast("int")
