"""Reading prices written in European or US notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_from_text(text: Column) -> Column:
    """Turn mixed European/US price text into a double, or null.

    Everything except ASCII digits, ',' and '.' is removed; then the first
    matching rule decides which mark separates thousands:

    1. 1-3 digits then '.ddd' groups ("365.000"): dots are thousands marks.
    2. both marks, first ',' before first '.' ("1,250.00"): commas are thousands.
    3. both marks, '.' first ("1.250,00"): dots are thousands, the comma is decimal.
    4. 1-3 digits then ',ddd' groups ("365,000"): commas are thousands.
    5. any other comma ("365,50"): the comma is decimal.
    6. otherwise the text is read as is.

    A result that is not a number ("365.000380.000") is null.
    """
    s = F.regexp_replace(text, r"[^0-9,.]", "")
    comma = F.instr(s, ",")
    dot = F.instr(s, ".")
    normalized = (
        F.when(s.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+$"), F.replace(s, F.lit("."), F.lit("")))
        .when((comma > 0) & (dot > 0) & (comma < dot), F.replace(s, F.lit(","), F.lit("")))
        .when((comma > 0) & (dot > 0), F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(s.rlike(r"^[0-9]{1,3}(,[0-9]{3})+$"), F.replace(s, F.lit(","), F.lit("")))
        .when(comma > 0, F.replace(s, F.lit(","), F.lit(".")))
        .otherwise(s)
    )
    # A numeric shape check keeps Java-only spellings such as "1d" or "NaN" out.
    return F.when(normalized.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), normalized.try_cast("double"))
