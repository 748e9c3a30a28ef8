"""Model jobs checked by their laws and by held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.operators import valuation


def test_fair_value_beats_median_on_hold_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = valuation.model_rows(jobs._state(spark, folder)).where(F.col("price") > 0)
    rows = rows.withColumn("_fold", valuation.fold_of(5))
    train, hold = rows.where(F.col("_fold") != 0), rows.where(F.col("_fold") == 0)
    model = valuation.fit_fair_value(train)
    pred = valuation.predict_fair_value(model, hold).select("price", "predicted_price").toPandas()
    median = float(np.median(train.select("price").toPandas()["price"]))
    mae_model = float(np.mean(np.abs(pred["predicted_price"] - pred["price"])))
    mae_median = float(np.mean(np.abs(median - pred["price"])))
    assert len(pred) > 20
    assert mae_model <= 0.8 * mae_median


def test_market_segments_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    seg = jobs.market_segments(spark, folder).toPandas()
    cur = jobs.current_listings(spark, folder).toPandas()
    df = seg.merge(cur, on=["source", "external_id"])
    x = df[["property_area_sqm", "bedrooms", "unit_price"]].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = df["segment"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    centers = np.stack([z[labels == s].mean(axis=0) for s in range(5)])
    d = np.sqrt(((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(own, df["distance"].to_numpy(), rtol=1e-6, atol=1e-9)


def test_value_bands(spark):
    df = spark.createDataFrame([(111.0,), (110.0,), (90.0,), (89.0,), (None,)], "p double")
    score = valuation.value_score(F.col("p"), F.lit(100.0))
    bands = [r[0] for r in df.select(valuation.value_band(score)).collect()]
    assert bands == ["undervalued", "fair", "fair", "overvalued", None]
