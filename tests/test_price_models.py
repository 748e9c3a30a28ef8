"""Tuning of the fair-value model, over rows made up for the tests."""

from functools import reduce

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators import price_models, valuation


@pytest.fixture
def rows(spark):
    homes = [
        ("site", str(i), 1000.0 * (50 + i) * (1 + i % 3), 50.0 + i, i % 4, 1, ["pool"] if i % 2 else [], f"city {i % 3}", "north", "flat")
        for i in range(120)
    ]
    state = spark.createDataFrame(
        homes,
        "source string, external_id string, price double, property_area_sqm double, bedrooms int, bathrooms int, "
        "amenities array<string>, city string, district string, property_type string",
    )
    return valuation.model_rows(state)


def test_one_boosting_fit_serves_all_numbers_of_trees(rows, monkeypatch):
    kind = valuation.GRADIENT_BOOSTING
    monkeypatch.setattr(price_models, "FOLDS", 2)
    monkeypatch.setitem(price_models.SETTINGS, kind, ("maxIter", [2], [2, 4]))
    fits = []
    fit = GBTRegressor._fit
    monkeypatch.setattr(GBTRegressor, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    metrics, model = price_models.tune(rows, kind)
    assert len(fits) == price_models.FOLDS + 1  # and one on all rows

    data = rows.withColumns({"_label": F.log("price"), "fold": valuation.fold_of(price_models.FOLDS)})
    pipeline = valuation.fair_value_pipeline(kind)
    learner = pipeline.getStages()[-1]
    parts = []
    for count in (2, 4):
        for fold in range(price_models.FOLDS):
            apart = pipeline.fit(data.where(F.col("fold") != fold), {learner.maxDepth: 2, learner.maxIter: count})
            predicted = valuation.predict_fair_value(apart, data.where(F.col("fold") == fold))
            parts.append(predicted.select(F.lit(f"depth=2, trees={count}").alias("model"), "price", "predicted_price", "fold"))
    expected = valuation.fold_metrics(reduce(DataFrame.unionByName, parts)).where("fold is null").collect()
    found = {r["setting"]: r for r in metrics.collect()}
    assert len(found) == len(expected) == 2
    for row in expected:
        assert found[row["model"]]["n"] == row["n"] == 120
        assert found[row["model"]]["mae"] == pytest.approx(row["mae"])
        assert found[row["model"]]["r2"] == pytest.approx(row["r2"])
    chosen = [name for name, r in found.items() if r["chosen"]]
    assert chosen == [min(found, key=lambda name: found[name]["mae"])]
    assert f"trees={len(model.stages[-1].trees)}" in chosen[0]
