"""Tuning the fair-value model, and price ranges that say how sure it is."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.records import LISTING_KEY
from estatelens.operators.valuation import (
    GRADIENT_BOOSTING, RANDOM_FOREST, fair_value_pipeline, fit_fair_value, fold_metrics, fold_of, predict_fair_value,
)
from estatelens.session import checked_broadcast, materialize

FOLDS = 5
#: Values tried for the depth and the number of trees; the models' own are among them.
SETTINGS = {RANDOM_FOREST: ("numTrees", [7, 10], [20, 40, 60]), GRADIENT_BOOSTING: ("maxIter", [3, 5], [15, 30, 45])}


def tune(rows: DataFrame, estimator: str) -> tuple[DataFrame, PipelineModel]:
    """Cross-validated n, mae and r2 of each setting, with the best one marked, and that one fitted on all rows.

    ``rows`` are priced model rows. All settings use the same folds; errors are taken over all out-of-fold predictions.
    A fold's features are computed once for all settings. Boosting adds tree to tree, so its first trees are the model
    that fewer trees give: one fit with the most trees serves all settings of a depth. All fits run side by side.
    """
    data = materialize(rows.withColumns({"_label": F.log("price"), "fold": fold_of(FOLDS)}), "tuning_rows")
    pipeline = fair_value_pipeline(estimator)
    *encoders, learner = pipeline.getStages()
    trees, depths, counts = SETTINGS[estimator]
    settings = {
        f"depth={depth}, trees={count}": {learner.maxDepth: depth, learner.getParam(trees): count}
        for depth, count in product(depths, counts)
    }
    together = [counts] if estimator == GRADIENT_BOOSTING else [[count] for count in counts]

    def coded(fold: int) -> tuple[DataFrame, DataFrame]:
        train = data.where(F.col("fold") != fold)
        encoder = Pipeline(stages=encoders).fit(train)
        held_out = encoder.transform(data.where(F.col("fold") == fold)).select("price", "fold", "_features")
        return encoder.transform(train).select("_features", "_label").persist(), held_out

    def predicted(task: tuple[tuple[DataFrame, DataFrame], int, list[int]]) -> DataFrame:
        (train, held_out), depth, sizes = task
        model = learner.fit(train, {learner.maxDepth: depth, learner.getParam(trees): max(sizes)})
        if estimator == GRADIENT_BOOSTING:
            held_out, logs = boosted_predictions(model, held_out, sizes)
        else:
            held_out, logs = model.transform(held_out), [F.col("_pred")]
        by_setting = [
            F.struct(F.lit(f"depth={depth}, trees={size}").alias("model"), F.exp(log).alias("predicted_price"))
            for size, log in zip(sizes, logs)
        ]
        return held_out.select("price", "fold", F.inline(F.array(*by_setting)))

    in_session = inheritable_thread_target(rows.sparkSession)
    with ThreadPoolExecutor(2 * FOLDS) as pool:
        folds = list(pool.map(in_session(coded), range(FOLDS)))
        parts = list(pool.map(in_session(predicted), product(folds, depths, together)))
    metrics = materialize(fold_metrics(reduce(DataFrame.unionByName, parts)).where("fold is null"), "tuning")
    for train, _ in folds:
        train.unpersist()
    best = metrics.orderBy("mae", "model").first()["model"]
    model = pipeline.fit(data, settings[best])
    return metrics.select(F.col("model").alias("setting"), "n", "mae", "r2", (F.col("model") == best).alias("chosen")), model


def boosted_predictions(model: GBTRegressionModel, rows: DataFrame, counts: list[int]) -> tuple[DataFrame, list[Column]]:
    """``rows`` with each tree's prediction, and for each of ``counts`` what the first so many trees predict together."""
    terms = []
    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        rows = tree.setFeaturesCol("_features").setPredictionCol(f"_tree_{i}").transform(rows)
        terms.append(F.col(f"_tree_{i}") * weight)
    return rows, [reduce(Column.__add__, terms[:count]) for count in counts]


def price_ranges(rows: DataFrame, inside: float = 0.8, least_rows: int = 100) -> DataFrame:
    """A range around each listing's fair price that holds the share ``inside`` of asking prices.

    The rows are dealt into folds by listing. A fold is priced by a model of three others, and the range comes from
    that model's errors on the remaining one, so no listing's own price plays a part in its range. Cities with
    ``least_rows`` in that fold get a range of their own.
    """
    data = materialize(rows.where(F.col("price") > 0).withColumn("fold", fold_of(FOLDS)), "range_rows")
    tails = [(1 - inside) / 2, (1 + inside) / 2]

    def ranged(fold: int) -> DataFrame:
        watched = (fold + 1) % FOLDS
        model = fit_fair_value(data.where(~F.col("fold").isin(fold, watched)), GRADIENT_BOOSTING, store=False)
        errors = predict_fair_value(model, data.where(F.col("fold") == watched)).select(
            "_city", F.log(F.col("price") / F.col("predicted_price")).alias("error")
        )
        spread = errors.rollup("_city").agg(F.percentile_approx("error", tails, 10_000).alias("own"), F.count(F.lit(1)).alias("n"))
        spread = materialize(spread, "error_ranges")
        whole = spread.where("_city is null").select("own").first()
        whole = F.array(*(F.lit(v) for v in (whole["own"] if whole and whole["own"] else [0.0, 0.0])))
        local = checked_broadcast(spread.where((F.col("n") >= least_rows) & F.col("_city").isNotNull()).select("_city", "own"), 10_000)
        priced = predict_fair_value(model, data.where(F.col("fold") == fold)).join(local, "_city", "left")
        low, high = (F.coalesce("own", whole)[i] for i in (0, 1))
        return priced.select(
            *LISTING_KEY, "price",
            (F.col("predicted_price") * F.exp(F.least(low, F.lit(0.0)))).alias("low_price"), "predicted_price",
            (F.col("predicted_price") * F.exp(F.greatest(high, F.lit(0.0)))).alias("high_price"),
        )

    with ThreadPoolExecutor(FOLDS) as pool:
        parts = list(pool.map(inheritable_thread_target(rows.sparkSession)(ranged), range(FOLDS)))
    place = F.when(F.col("price") < F.col("low_price"), "below").when(F.col("price") > F.col("high_price"), "above").otherwise("within")
    return reduce(DataFrame.unionByName, parts).withColumn("position", place)
