"""How crawl runs went: when they were active, where they stalled, whether the site still reads as before, and what to fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.text import strip_ws
from estatelens.functions.timeutil import micros_between

#: Fields of collected listings that can come out empty; the others have a default.
WATCHED_FIELDS = [
    "title", "price", "district", "area", "bedrooms", "bathrooms", "property_area_sqm", "plot_area_sqm", "property_type",
    "parking", "condition", "furnishing", "included", "postal_code", "construction_year", "online_viewing",
    "air_conditioning", "energy_efficiency", "price_per_sqm",
]


def crawl_stalls(captures: DataFrame, pause_seconds: int = 30) -> DataFrame:
    """A row per run and period in which no two successive captures lie more than ``pause_seconds`` apart."""
    periods = captures.groupBy("run_id", F.session_window("fetched_at", f"{pause_seconds} seconds")).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_captures"), F.count_if(~F.col("ok")).alias("n_failed"),
    )
    before = F.lag("ended_at").over(Window.partitionBy("run_id").orderBy("started_at"))
    return periods.select(
        "run_id", "started_at", "ended_at", "n_captures", "n_failed",
        (micros_between(before, F.col("started_at")) / 1_000_000).alias("stalled_seconds"),
    )


def crawl_health(listings: DataFrame, captures: DataFrame) -> DataFrame:
    """Per run and field, how many listings have a value, against all earlier runs.

    The alarm is raised when the share falls below half of the usual one. Runs go by their first capture.
    """
    filled = [F.count_if(strip_ws(F.col(f).cast("string")) != "").alias(f) for f in WATCHED_FIELDS]
    pairs = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("n_filled")) for f in WATCHED_FIELDS))
    counts = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), *filled).select("run_id", "n", F.inline(pairs))
    starts = captures.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    earlier = Window.partitionBy("field").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.sum("n_filled").over(earlier) / F.sum("n").over(earlier)
    share = F.col("n_filled") / F.col("n")
    return (
        counts.join(starts, "run_id")
        .withColumns({"share": share, "usual_share": usual})
        .select("run_id", "field", "n", "n_filled", "share", "usual_share",
                F.coalesce(F.col("share") < F.col("usual_share") / 2, F.lit(False)).alias("alarm"))
    )


def plan_next_crawl(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Detail pages still to fetch: never captured ("new"), never with success ("failed"), or since shown at another price ("changed").

    ``cards`` has url, price, seen_at, capture_id and card_pos of all listing cards; ``captures`` are those of detail pages.
    """
    fetched = captures.groupBy("url").agg(F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_fetched"))
    since = F.col("last_fetched").isNull() | (F.col("fetched_at") > F.col("last_fetched"))
    tried = captures.join(fetched, "url").groupBy("url", "last_fetched").agg(F.count_if(~F.col("ok") & since).alias("n_failed"))
    priced, later = F.col("price").isNotNull(), F.col("seen_at") > F.col("last_fetched")
    order = F.struct("seen_at", "capture_id", "card_pos")
    shown = cards.join(tried, "url", "left").groupBy("url", "last_fetched", "n_failed").agg(
        F.max("seen_at").alias("last_seen"),
        F.max_by(F.when(priced & later, F.col("price")), F.when(priced & later, order)).alias("now"),
        F.max_by(F.when(priced & ~later, F.col("price")), F.when(priced & ~later, order)).alias("then"),
    )
    reason = (
        F.when(F.col("n_failed").isNull(), "new").when(F.col("last_fetched").isNull(), "failed")
        .when(F.col("now") != F.col("then"), "changed")
    )
    return shown.withColumn("reason", reason).where("reason is not null").select(
        "url", "reason", "last_seen", "last_fetched", F.coalesce("n_failed", F.lit(0).cast("bigint")).alias("n_failed")
    )
