"""Fair value, value scores, best-value search matches and market segments."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, SQLTransformer, StandardScaler, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.stats import exact_quantiles
from estatelens.functions.text import canonical_city, strip_ws
from estatelens.functions.timeutil import month_start
from estatelens.operators.records import LISTING_KEY, listing_state
from estatelens.session import checked_broadcast, materialize, new_output_dir, shared_dir

UNDERVALUED_ABOVE = 1.1
OVERVALUED_BELOW = 0.9


def value_band(score):
    """'undervalued' above 1.1, 'overvalued' below 0.9, 'fair' between (both bounds fair)."""
    return (
        F.when(score > UNDERVALUED_ABOVE, F.lit("undervalued"))
        .when(score < OVERVALUED_BELOW, F.lit("overvalued"))
        .when(score.isNotNull(), F.lit("fair"))
    )


def value_score(predicted, price):
    """Predicted over asking price; null for a missing or non-positive price."""
    return F.when((price > 0) & predicted.isNotNull(), predicted / price)


# -- baseline -----------------------------------------------------------------

def baseline_fair_value(current: DataFrame) -> DataFrame:
    """Median unit price of the listing's city and type, times its size."""
    typed = current.where(F.col("city").isNotNull() & F.col("property_type").isNotNull())
    medians = exact_quantiles(typed, ["city", "property_type"], "unit_price", {"group_median": 0.5}).drop("_n_values")
    rows = typed.where(F.col("property_area_sqm") > 0).join(medians, ["city", "property_type"], "left")
    return rows.select(
        *LISTING_KEY, "city", "property_type", "property_area_sqm", "price", "group_median",
        (F.col("group_median") * F.col("property_area_sqm")).alias("predicted_price"),
    )


def value_scores(predictions: DataFrame) -> DataFrame:
    score = value_score(F.col("predicted_price"), F.col("price"))
    return predictions.select(
        *LISTING_KEY, "price", "predicted_price", score.alias("value_score"), value_band(score).alias("value_band")
    )


def best_value_candidates(listings: DataFrame, budgets, k: int = 10) -> DataFrame:
    """Listings that can be in some search's top ``k``, per (city, type, bedrooms).

    ``budgets`` is an array column of all searches' price limits. They cut the
    prices into intervals that a search takes whole or not at all, so a listing
    in its top ``k`` is also among the ``k`` best of its own interval.
    """
    interval = F.size(F.filter("_budgets", lambda limit: limit < F.col("price")))
    w = Window.partitionBy("city", "_type", "bedrooms", "_interval").orderBy(
        F.col("value_score").desc(), F.col("price").asc(), F.col("source").asc(), F.col("external_id").asc()
    )
    ranked = listings.withColumn("_budgets", budgets).withColumn("_interval", interval).withColumn("_place", F.row_number().over(w))
    return ranked.where(F.col("_place") <= k).drop("_budgets", "_interval", "_place")


def best_value(scored: DataFrame, current: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """For each saved search, the ``k`` best-scored current listings that fit it.

    Fit: same city (a search without city takes any), price within budget,
    at least the minimum bedrooms, same property type ignoring case and
    padding. Listings are first pruned to the few per (city, type, bedrooms)
    that can be in any search's top ``k`` (see :func:`best_value_candidates`).
    A city's candidates become one list, best first, from which each search
    takes the first ``k`` that fit; pairs of searches and candidates are never
    rows, so none are sorted. Searches without a city are paired with every
    city that has candidates, and the best ``k`` of all cities are kept.
    """
    listings = scored.where(F.col("value_score").isNotNull()).join(
        current.select(*LISTING_KEY, "city", "bedrooms", F.lower(strip_ws(F.col("property_type"))).alias("_type")),
        LISTING_KEY,
    ).where(F.col("city").isNotNull())
    budgets = searches.select(F.coalesce(F.collect_set("max_price"), F.array().cast("array<double>"))).scalar()
    candidates = best_value_candidates(listings, budgets, k)
    s = searches.select(
        "search_id", canonical_city(F.col("city")).alias("_scity"), "max_price", "min_bedrooms",
        F.lower(strip_ws(F.col("property_type"))).alias("_stype"),
    )
    best_first = (F.col("value_score").desc(), F.col("price").asc(), F.col("source").asc(), F.col("external_id").asc())
    place = F.row_number().over(Window.partitionBy("city").orderBy(*best_first)).alias("place")
    candidate = F.struct("place", *LISTING_KEY, "price", "value_score", "bedrooms", "_type")
    by_city = candidates.select("*", place).groupBy("city").agg(F.array_sort(F.collect_list(candidate)).alias("candidates"))
    by_city = materialize(by_city, "best_by_city")
    any_city = s.where(F.col("_scity").isNull()).drop("_scity").crossJoin(by_city.select(F.col("city").alias("_scity")))
    expanded = s.where(F.col("_scity").isNotNull()).unionByName(any_city)

    def fits(c):
        return (
            (F.col("max_price").isNull() | (c["price"] <= F.col("max_price")))
            & (F.col("min_bedrooms").isNull() | (c["bedrooms"] >= F.col("min_bedrooms")))
            & (F.col("_stype").isNull() | (c["_type"] == F.col("_stype")))
        )

    found = expanded.join(checked_broadcast(by_city, 10_000), expanded["_scity"] == by_city["city"])
    firsts = found.select("search_id", F.inline(F.slice(F.filter("candidates", fits), 1, k)))
    w = Window.partitionBy("search_id").orderBy(*best_first)
    ranked = firsts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("search_id", "rank", *LISTING_KEY, "price", "value_score")


# -- learned fair value ---------------------------------------------------------

CATEGORICAL = ["city", "district", "property_type"]
NUMERIC = ["property_area_sqm", "bedrooms", "bathrooms"]
RANDOM_FOREST, GRADIENT_BOOSTING = "random_forest", "gradient_boosting"


def model_rows(state: DataFrame, keep: tuple = ()) -> DataFrame:
    """Listings (or records) with the model's features; never the price-derived unit price."""
    return state.select(
        *LISTING_KEY, "price", *keep,
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"_{c}") for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_{c}") for c in NUMERIC],
        F.coalesce(F.col("amenities"), F.array().cast("array<string>")).alias("_amenities"),
        "city",
    )


def fold_of(n_folds: int):
    """Fold number from a hash of the listing key, so a listing never straddles folds."""
    return F.pmod(F.xxhash64(*LISTING_KEY), F.lit(n_folds)).cast("int")


def fair_value_pipeline(estimator: str = RANDOM_FOREST, seed: int = 7) -> Pipeline:
    """Encode categories by their mean log price, count amenities, assemble, then a tree ensemble on log price.

    A category becomes one number however many values it has; values that the
    training rows lack get the overall mean.
    """
    stages = [
        StringIndexer(inputCols=[f"_{c}" for c in CATEGORICAL], outputCols=[f"_{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep"),
        TargetEncoder(inputCols=[f"_{c}_ix" for c in CATEGORICAL], outputCols=[f"_{c}_mean" for c in CATEGORICAL],
                      labelCol="_label", targetType="continuous", smoothing=5.0, handleInvalid="keep"),
        # the sums are plain numbers, without the categories that the encoder's columns still name
        SQLTransformer(statement="SELECT *, " + ", ".join(f"_{c}_mean + 0 AS _{c}_level" for c in CATEGORICAL) + " FROM __THIS__"),
        CountVectorizer(inputCol="_amenities", outputCol="_amen_vec", minDF=1.0),
        VectorAssembler(
            inputCols=[f"_{c}_level" for c in CATEGORICAL] + [f"_{c}" for c in NUMERIC] + ["_amen_vec"],
            outputCol="_features", handleInvalid="keep",
        ),
    ]
    if estimator == RANDOM_FOREST:
        reg = RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                    numTrees=40, maxDepth=10, maxBins=64, subsamplingRate=0.8, seed=seed)
    else:
        reg = GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           maxIter=30, maxDepth=5, maxBins=64, stepSize=0.2, seed=seed)
    return Pipeline(stages=stages + [reg])


def fit_fair_value(train: DataFrame, estimator: str = RANDOM_FOREST, store: bool = True) -> PipelineModel:
    """Fit on rows with a positive price; the label is log(price).

    The training rows are stored first (``store``) so the many passes of the
    tree learner read a table instead of recomputing the listing state.
    """
    rows = train.where(F.col("price") > 0).withColumn("_label", F.log(F.col("price")))
    if store:
        rows = materialize(rows, "training_rows")
    return fair_value_pipeline(estimator).fit(rows)


def save_fair_value(spark: SparkSession, model: PipelineModel, name: str = "fair_value") -> str:
    """Save a fitted model in a new folder, list it under ``name`` and return its path."""
    path = new_output_dir(spark, "fair_value_model") + "/model"
    model.write().save(path)
    listed = spark.range(1).select(F.lit(name).alias("name"), F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    listed.write.mode("append").parquet(f"{shared_dir(spark)}/estatelens/fair_value_models")
    return path


def latest_fair_value(spark: SparkSession, name: str = "fair_value") -> PipelineModel | None:
    """The model saved last under ``name``, for scoring jobs; None if there is none."""
    try:
        listed = spark.read.schema("name string, path string, saved_at timestamp").parquet(
            f"{shared_dir(spark)}/estatelens/fair_value_models")
    except AnalysisException:  # nothing saved yet
        return None
    path = listed.where(F.col("name") == name).agg(F.max_by("path", "saved_at")).first()[0]
    return PipelineModel.load(path) if path else None


def predict_fair_value(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("predicted_price", F.exp(F.col("_pred")))


def out_of_fold_predictions(rows: DataFrame, n_folds: int = 5, estimators: tuple[str, ...] = (RANDOM_FOREST,)) -> DataFrame:
    """Each priced row predicted, per estimator (``model``), by a model trained on the other folds.

    Each fit and prediction is a distributed Spark ML job; the fits run side by
    side, since a small table leaves executors idle during one. The rows are
    stored first so that no fit recomputes the listing state.
    """
    data = materialize(rows.where(F.col("price") > 0).withColumn("fold", fold_of(n_folds)), "model_rows")

    def predicted(task: tuple[str, int]) -> DataFrame:
        estimator, fold = task
        model = fit_fair_value(data.where(F.col("fold") != fold), estimator, store=False)
        return predict_fair_value(model, data.where(F.col("fold") == fold)).select(
            F.lit(estimator).alias("model"), *LISTING_KEY, "price", "predicted_price", "fold"
        )

    with ThreadPoolExecutor(n_folds) as pool:
        parts = pool.map(inheritable_thread_target(rows.sparkSession)(predicted), product(estimators, range(n_folds)))
        return reduce(DataFrame.unionByName, parts)


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """MAE and R squared per model and fold, and over all of a model's predictions (fold null)."""
    error = F.col("predicted_price") - F.col("price")
    sums = predictions.rollup("model", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sum(error ** 2).alias("_sse"),
        F.sum("price").alias("_s"), F.sum(F.col("price") ** 2).alias("_ss"),
    ).where(F.col("model").isNotNull())
    sst = F.col("_ss") - F.col("_s") * F.col("_s") / F.col("n")
    return sums.select("model", "fold", "n", "mae", (F.lit(1.0) - F.try_divide(F.col("_sse"), sst)).alias("r2"))


def choose_estimator(metrics: DataFrame) -> str:
    """The estimator with the least overall error in :func:`fold_metrics`; at a tie the random forest."""
    overall = metrics.where(F.col("fold").isNull()).orderBy("mae", F.col("model").desc())
    return overall.first()["model"]


# -- scoring with a saved model ---------------------------------------------------

def fit_before(clean: DataFrame, cutoff: str) -> PipelineModel:
    """A fair-value model of the listings as they stood at ``cutoff``."""
    return fit_fair_value(model_rows(listing_state(clean.where(F.col("scraped_date") < F.lit(cutoff).cast("timestamp_ntz")))))


def score_listings_since(model: PipelineModel, clean: DataFrame, cutoff: str) -> DataFrame:
    """Price, fair value and value band of each listing that was first seen at or after ``cutoff``."""
    new = listing_state(clean).where(F.col("first_seen") >= F.lit(cutoff).cast("timestamp_ntz"))
    scored = predict_fair_value(model, model_rows(new, keep=("first_seen",)))
    score = value_score(F.col("predicted_price"), F.col("price"))
    return scored.select(
        *LISTING_KEY, "first_seen", "price", "predicted_price", score.alias("value_score"), value_band(score).alias("value_band")
    )


def monitor_fair_value(model: PipelineModel, clean: DataFrame, cutoff: str) -> DataFrame:
    """Monthly error, bias and drift of ``model`` on listings first seen at or after ``cutoff``.

    Per listing and month its last priced record counts. ``naive_mae`` is the
    error of always predicting the median price at the cutoff; ``drift`` is the
    error relative to the first month's.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    priced = F.col("price").isNotNull()
    features = F.struct("price", *CATEGORICAL, *NUMERIC, "amenities")
    monthly = clean.groupBy(*LISTING_KEY, month_start(F.col("scraped_date")).alias("period")).agg(
        F.min("scraped_date").alias("_first"),
        F.max_by(F.when(priced, features), F.when(priced, F.struct("scraped_date", "record_id"))).alias("_last"),
    ).withColumn("_first", F.min("_first").over(Window.partitionBy(*LISTING_KEY)))
    watched = monthly.where((F.col("_first") >= start) & F.col("_last").isNotNull()).select(*LISTING_KEY, "period", "_last.*")
    known = listing_state(clean.where(F.col("scraped_date") < start)).select(F.median("price")).scalar()
    error = F.col("predicted_price") - F.col("price")
    months = predict_fair_value(model, model_rows(watched, keep=("period",))).withColumn("_median", known).groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("_median") - F.col("price"))).alias("naive_mae"),
    )
    first = F.first("mae").over(Window.orderBy("period"))  # a row per month
    return months.withColumn("drift", F.try_divide(F.col("mae"), first))


# -- segments -----------------------------------------------------------------

SEGMENT_FEATURES = ["property_area_sqm", "bedrooms", "unit_price"]


def market_segments(current: DataFrame, k: int = 5, seed: int = 11, max_rounds: int = 100) -> DataFrame:
    """K-Means segments on standardized size, bedrooms and unit price.

    Spark ML's K-Means gives the initial centroids; Lloyd rounds then run as
    distributed aggregates until no listing changes segment, so on return
    every centroid is the mean of its members and every listing is nearest
    to its own centroid. Only the k centroids travel to the driver.
    """
    rows = current.where(
        F.col("property_area_sqm").isNotNull() & F.col("bedrooms").isNotNull() & F.col("unit_price").isNotNull()
    ).select(*LISTING_KEY, *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES])
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw").transform(rows)
    scaled = StandardScaler(inputCol="_raw", outputCol="_zv", withMean=True, withStd=True).fit(assembled).transform(assembled)
    scaled = scaled.persist()
    model = KMeans(featuresCol="_zv", k=k, seed=seed, maxIter=50).fit(scaled)
    z = scaled.select(*LISTING_KEY, vector_to_array("_zv").alias("_z"))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = z.withColumn("segment", _nearest(centers))
        means = assigned.groupBy("segment").agg(*[F.avg(F.col("_z")[i]).alias(f"m{i}") for i in range(3)])
        new = {r["segment"]: [r["m0"], r["m1"], r["m2"]] for r in means.collect()}
        moved = [new.get(i, centers[i]) for i in range(len(centers))]
        shift = max(abs(a - b) for c0, c1 in zip(centers, moved) for a, b in zip(c0, c1))
        centers = moved
        if shift < 1e-12:
            break
    else:
        raise RuntimeError(f"segments still changed after {max_rounds} rounds; raise max_rounds")
    assign = z.withColumn("segment", _nearest(centers))
    cent = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    own = F.element_at(cent, F.col("segment") + 1)
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(2)), F.lit(0.0),
                              lambda acc, i: acc + (F.col("_z")[i] - F.element_at(own, i + 1)) ** 2))
    return assign.select(*LISTING_KEY, F.col("segment").cast("int"), dist.alias("distance"))


def _nearest(centers):
    """Index of the nearest centroid (ties to the lower index) for the ``_z`` array column."""
    d = [sum((F.col("_z")[i] - F.lit(c[i])) ** 2 for i in range(3)) for c in centers]
    best = F.lit(0)
    best_d = d[0]
    for j in range(1, len(d)):
        best = F.when(d[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d[j])
    return best


def segment_profiles(segments: DataFrame, current: DataFrame) -> DataFrame:
    """Per segment: listings, mean price, size and bedrooms, and median unit price."""
    rows = segments.join(current, LISTING_KEY)
    return exact_quantiles(
        rows, ["segment"], "unit_price", {"median_unit_price": 0.5},
        pre_aggs=[F.sum("price").alias("_ps"), F.count("price").alias("_pn"),
                  F.sum("property_area_sqm").alias("_ss"), F.sum("bedrooms").alias("_bs")],
        extra_aggs=[F.sum("_c").alias("n"),
                    F.try_divide(F.sum("_ps"), F.sum("_pn")).alias("mean_price"),
                    (F.sum("_ss") / F.sum("_c")).alias("mean_size"),
                    (F.sum("_bs") / F.sum("_c")).alias("mean_bedrooms")],
    ).select("segment", "n", "mean_price", "mean_size", "mean_bedrooms", "median_unit_price")
