"""Misspelt place names and the known names that they most likely mean.

Names are found by their deletion neighbours: two names at most two edits apart have a string in common
that each gives when up to two of its characters are left out. An equi-join on these strings finds all
candidates without comparing every pair of names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import strip_ws
from estatelens.session import materialize

KNOWN_CITIES = ["nicosia", "limassol", "larnaca", "paphos", "famagusta"]
MOST_EDITS = 2


def spelling(name: Column) -> Column:
    return F.nullif(F.lower(strip_ws(name)), F.lit(""))


def with_neighbours(names: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Every name with each string that it gives when up to ``edits`` characters are left out, as ``key``."""
    rows = names.withColumn("key", F.col("spelling"))
    found = [rows]
    for _ in range(edits):
        at = F.explode(F.sequence(F.lit(1), F.length("key")))
        shorter = F.concat(F.substring("key", 1, F.col("at") - 1), F.substring("key", F.col("at") + 1, F.length("key")))
        rows = rows.where(F.length("key") > 0).withColumn("at", at).withColumn("key", shorter).drop("at").distinct()
        found.append(rows)
    return reduce(DataFrame.unionByName, found).distinct()


def closest_names(names: DataFrame, known: DataFrame, more_rows: bool) -> DataFrame:
    """Per scope and spelling the known name the fewest edits away; ties go to the one with more rows, then by code point.

    Both have scope, spelling and n. With ``more_rows`` a known name must have more rows than the spelling.
    """
    known = with_neighbours(known).select("scope", "key", F.col("spelling").alias("suggestion"), F.col("n").alias("known_n"))
    pairs = with_neighbours(names).join(known, ["scope", "key"]).drop("key").distinct()
    edits = F.levenshtein("spelling", "suggestion", MOST_EDITS)
    fits = (F.col("edits") > 0) & ((F.col("known_n") > F.col("n")) if more_rows else F.lit(True))
    best = F.min(F.struct("edits", (-F.col("known_n")).alias("fewer"), "suggestion")).alias("best")
    return pairs.withColumn("edits", edits).where(fits).groupBy("scope", "spelling", "n").agg(best).select(
        "scope", "spelling", "n", "best.suggestion", "best.edits"
    )


def suggest_place_names(cities: DataFrame, districts: DataFrame) -> DataFrame:
    """Spellings of cities and districts that are up to two edits from a known name.

    ``cities`` has a column ``name``; known are the site's five. ``districts`` has ``city`` and ``name``; known are
    the same city's spellings with more rows. The few counted spellings are stored, since finding neighbours reads them
    many times and would clean all records again each time.
    """
    places = cities.select(F.lit("").alias("scope"), spelling(F.col("name")).alias("spelling")).where("spelling is not null")
    counted = materialize(places.groupBy("scope", "spelling").agg(F.count(F.lit(1)).alias("n")), "city_spellings")
    site = counted.sparkSession.createDataFrame([("", name) for name in KNOWN_CITIES], "scope string, spelling string")
    site = site.join(counted, ["scope", "spelling"], "left").fillna(0, ["n"])
    strange = counted.where(~F.col("spelling").isin(KNOWN_CITIES))
    of_city = districts.select(F.col("city").alias("scope"), spelling(F.col("name")).alias("spelling")).dropna()
    local = materialize(of_city.groupBy("scope", "spelling").agg(F.count(F.lit(1)).alias("n")), "district_spellings")
    found = closest_names(strange, site, more_rows=False).select(F.lit("city").alias("kind"), F.lit(None).cast("string").alias("city"), "*")
    near = closest_names(local, local, more_rows=True).select(F.lit("district").alias("kind"), F.col("scope").alias("city"), "*")
    return found.unionByName(near).drop("scope")
