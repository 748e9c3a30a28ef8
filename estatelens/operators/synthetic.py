"""Repeatable synthetic listings of the 25-column record shape.

Every random draw is a hash of (seed, draw name, row key), so the same keys
give the same rows on any engine and any partitioning:
``h(tag) = first 8 hex digits of md5('<seed>|<tag>|<key>')`` as a bigint.
Categories are picked by ``h % 100`` against cumulative weights and integers
by ``lo + h % (hi - lo + 1)``. Prices stay in integers until the final
rounding so that every engine agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.config import RECORD_COLUMNS

# City: weight (%), price factor in tenths, districts.
CITIES = [
    ("Nicosia", 35, 10, ["Egkomi", "Strovolos", "Lakatameia", "Geri", "Nisou", "GSP Area"]),
    ("Limassol", 30, 14, ["Germasogeia", "Agios Athanasios", "Mesa Geitonia", "Potamos"]),
    ("Larnaca", 15, 9, ["Kamares", "Dhekelia", "Oroklini"]),
    ("Paphos", 15, 12, ["Kato Paphos", "Universal", "Geroskipou"]),
    ("Famagusta", 5, 8, ["Paralimni", "Ayia Napa", "Sotira"]),
]
# Type: weight (%), price factor in tenths, bedrooms lo-hi, size base, size per bedroom,
# size noise lo-hi, has plot.
TYPES = [
    ("Apartment", 40, 10, (1, 3), 50, 30, (-15, 24), False),
    ("Semi-detached", 25, 13, (2, 4), 100, 40, (-25, 39), True),
    ("Detached house", 20, 15, (3, 5), 100, 40, (-25, 39), True),
    ("Villa", 10, 20, (3, 5), 100, 40, (-25, 39), True),
    ("Penthouse", 5, 18, (2, 4), 80, 40, (-20, 29), False),
]
# Other categorical columns: (value, weight %), None for null.
CONDITIONS = [("Resale", 50), ("Under construction", 30), ("New", 20)]
PARKING = [("Covered", 50), ("Uncovered", 20), ("No", 20), (None, 10)]
FURNISHING = [(None, 30), ("Furnished", 20), ("Unfurnished", 20), ("Appliances οnly", 20), ("Semi-furnished", 10)]
INCLUDED = [
    (None, 30), ("Alarm", 10), ("Balcony", 10), ("Garden", 10), ("Storage room", 10),
    ("Alarm, Balcony", 15), ("Garden, Alarm, Balcony", 10), ("Storage room, Balcony", 5),
]
ONLINE_VIEWING = [("Yes", 60), ("Νο", 40)]
AIR_CONDITIONING = [("Full, all rooms", 50), ("Partial", 20), ("No", 20), (None, 10)]
ENERGY = [("A", 20), ("B", 20), ("C", 15), ("In Progress", 25), ("N/A", 20)]


def _h(seed: int, tag: str, key: Column) -> Column:
    text = F.concat(F.lit(f"{seed}|{tag}|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _pick(draw: Column, options) -> Column:
    """Category by cumulative weight; ``options`` are (value, weight) pairs."""
    expr = None
    acc = 0
    for value, weight in options:
        acc += weight
        cond = (draw % 100) < acc
        lit = F.lit(value).cast("string") if not isinstance(value, Column) else value
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr


def _int(draw: Column, lo, hi) -> Column:
    return (F.lit(lo) + draw % (F.lit(hi) - F.lit(lo) + 1)).cast("int")


def synthetic_listings(keys: DataFrame, key_col: str = "k", seed: int = 42,
                       as_of: str = "2026-03-02 00:00:00", base_url: str = "https://listings.example") -> DataFrame:
    """One synthetic 25-column listing per row of ``keys`` (column ``key_col``, bigint)."""
    k = F.col(key_col).cast("bigint")
    h = {t: _h(seed, t, k) for t in (
        "city", "district", "type", "bed", "size", "plot", "bath", "noise", "condition", "year",
        "postal", "postal_code", "parking", "furnishing", "included", "online_viewing",
        "air_conditioning", "energy_efficiency", "days",
    )}
    df = keys.select(k.alias("k"))
    city = _pick(h["city"], [(c, w) for c, w, _, _ in CITIES])
    city_factor = _pick(h["city"], [(F.lit(f), w) for _, w, f, _ in CITIES]).cast("bigint")
    district = None
    for c, _, _, ds in CITIES:
        arr = F.array(*[F.lit(d) for d in ds])
        e = F.element_at(arr, (h["district"] % len(ds) + 1).cast("int"))
        district = F.when(city == c, e) if district is None else district.when(city == c, e)
    ptype = _pick(h["type"], [(t[0], t[1]) for t in TYPES])

    def by_type(fn):
        expr = None
        for t in TYPES:
            v = fn(t)
            expr = F.when(ptype == t[0], v) if expr is None else expr.when(ptype == t[0], v)
        return expr

    type_factor = by_type(lambda t: F.lit(t[2])).cast("bigint")
    beds = by_type(lambda t: _int(h["bed"], *t[3]))
    df = df.withColumns({"city": city, "_cf": city_factor, "district": district, "property_type": ptype,
                         "_tf": type_factor, "bedrooms": beds})
    b = F.col("bedrooms")
    size = by_type(lambda t: F.lit(t[4]) + F.lit(t[5]) * b + _int(h["size"], *t[6])).cast("int")
    plot = by_type(lambda t: (F.col("property_area_sqm") + _int(h["plot"], 50, 149)) if t[7] else F.lit(None)).cast("int")
    df = df.withColumn("property_area_sqm", size).withColumn("plot_area_sqm", plot)
    raw_price = (F.lit(1800) * F.col("_cf") * F.col("_tf") * (F.lit(8500) + h["noise"] % 3000)
                 * F.col("property_area_sqm").cast("bigint")) / F.lit(1_000_000)
    price = F.bround(F.floor(raw_price).cast("double"), -3)
    cond = _pick(h["condition"], CONDITIONS)
    year = F.when(cond == "Resale", _int(h["year"], 1990, 2023)).when(cond == "New", _int(h["year"], 2023, 2026))
    ext = F.concat(F.lit("MOCK"), (F.lit(10000) + k).cast("string"))
    bathrooms = F.greatest(F.lit(1), F.when(h["bath"] % 100 < 70, b).otherwise(b - 1)).cast("int")
    df = df.withColumns({
        "price": price,
        "condition": cond,
        "construction_year": year.cast("int"),
        "source": F.lit("mock_data"),
        "external_id": ext,
        "reference_number": ext,
        "url": F.concat(F.lit(base_url + "/adv/"), ext),
        "title": F.concat(b.cast("string"), F.lit("-bedroom "), F.lower(ptype), F.lit(" for sale")),
        "area": F.col("district"),
        "bathrooms": bathrooms,
        "parking": _pick(h["parking"], PARKING),
        "furnishing": _pick(h["furnishing"], FURNISHING),
        "included": _pick(h["included"], INCLUDED),
        "postal_code": F.when(h["postal"] % 100 < 70, _int(h["postal_code"], 1000, 9998).cast("string")),
        "online_viewing": _pick(h["online_viewing"], ONLINE_VIEWING),
        "air_conditioning": _pick(h["air_conditioning"], AIR_CONDITIONING),
        "energy_efficiency": _pick(h["energy_efficiency"], ENERGY),
        "price_per_sqm": F.bround(F.col("price") / F.col("property_area_sqm"), 3).cast("string"),
        "scraped_date": F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(_int(h["days"], 0, 6)),
    })
    return df.select("k", *[F.col(n).cast(t).alias(n) for n, t in RECORD_COLUMNS])
