"""Dated versions of every listing: what it looked like from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.records import LISTING_KEY
from estatelens.session import checked_broadcast, stored

TRACKED = ["price", "property_type", "bedrooms", "bathrooms", "property_area_sqm", "condition", "furnishing"]
VERSION_COLUMNS = [*LISTING_KEY, "valid_from", "valid_to", *TRACKED, "n_records"]


MOST_IN_A_PIECE = 10_000
MOST_BUSY_LISTINGS = 100_000


def sightings(clean: DataFrame, *within: str) -> DataFrame:
    """One row per listing and moment: the tracked values of its record with the greatest id.

    Columns that follow from listing and moment can be kept by naming them in ``within``.
    """
    latest = F.max_by(F.struct("record_id", *TRACKED), "record_id").alias("_latest")
    key = [*LISTING_KEY, *within, "scraped_date"]
    return clean.groupBy(*key).agg(latest).select(*key, "_latest.*")


def _in_pieces(seen: DataFrame) -> DataFrame:
    """Rows dealt to tasks by listing and ``_piece``: a listing is one piece, unless it has so many rows that it is cut into hours."""
    busy = seen.groupBy(*LISTING_KEY).count().where(F.col("count") > MOST_IN_A_PIECE).select(*LISTING_KEY, F.lit(True).alias("_busy"))
    day, hour = F.when(F.col("_busy"), F.to_date("scraped_date")), F.when(F.col("_busy"), F.hour("scraped_date"))
    cut = seen.join(checked_broadcast(stored(busy), MOST_BUSY_LISTINGS), LISTING_KEY, "left")
    return cut.withColumn("_piece", F.struct(day.alias("day"), hour.alias("hour"))).drop("_busy").repartition(*LISTING_KEY, "_piece")


def listing_versions(seen: DataFrame) -> DataFrame:
    """The longest runs of sightings between which no tracked value changed; a missing value is no change.

    ``seen`` can hold a moment of a listing several times, from several loads. A listing can hold a large
    share of all rows, so the sightings of such listings are cut into pieces. What a piece takes over from
    earlier ones (known values, number of sightings) and from later ones (the next version's start) comes
    from one summary row per piece.
    """
    piece, order = [*LISTING_KEY, "_piece"], "scraped_date"
    rows = sightings(_in_pieces(seen), "_piece")
    in_piece = Window.partitionBy(*piece).orderBy(order)
    pieces = Window.partitionBy(*LISTING_KEY).orderBy("_piece")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)

    known = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in TRACKED]
    carried = rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"), *known).select(
        *piece,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*LISTING_KEY)).alias("_all"),
        F.struct(*(F.last(c, ignorenulls=True).over(earlier).alias(c) for c in TRACKED)).alias("_carried"),
    )
    state = F.struct(*(F.coalesce(F.last(c, ignorenulls=True).over(in_piece), F.col("_carried")[c]).alias(c) for c in TRACKED))
    states = rows.join(carried, piece).select(
        *piece, order, "_all", "_carried", state.alias("_state"), (F.col("_before") + F.row_number().over(in_piece)).alias("_place")
    )
    last_state = F.coalesce(F.lag("_state").over(in_piece), F.col("_carried"))
    starts = states.withColumn("_last", last_state).where((F.col("_place") == 1) | ~F.col("_state").eqNullSafe(F.col("_last")))

    start = F.struct(order, "_place")
    later = starts.groupBy(*piece).agg(F.min(start).alias("_first")).select(*piece, F.lead("_first").over(pieces).alias("_later"))
    following = starts.withColumn("_next", F.lead(start).over(in_piece)).join(later, piece)
    after = F.coalesce("_next", "_later")
    return following.select(
        *LISTING_KEY, F.col(order).alias("valid_from"), after[order].alias("valid_to"), "_state.*",
        (F.coalesce(after["_place"], F.col("_all") + 1) - F.col("_place")).alias("n_records"),
    )
