import math

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.metrics import forecast_measures, safe_corr, sample_skewness


def _measures(spark, rows):
    df = spark.createDataFrame(rows, "units_sold int, prediction double")
    return df.agg(*forecast_measures()).first()


def test_forecast_measures_example(spark):
    r = _measures(spark, [(10, 8.0), (0, 1.0), (5, 5.0), (5, 10.0)])
    assert r["mae"] == pytest.approx(2.0)
    assert r["rmse"] == pytest.approx(2.738613, abs=1e-6)
    assert r["wape_percentage"] == pytest.approx(40.0)
    assert r["bias_percentage"] == pytest.approx(20.0)
    assert r["number_of_forecasts"] == 4


def test_zero_actuals_give_null_wape_and_bias(spark):
    r = _measures(spark, [(0, 1.0), (0, 2.0)])
    assert r["wape_percentage"] is None and r["bias_percentage"] is None
    assert r["mae"] == pytest.approx(1.5)


def test_missing_prediction_nulls_prediction_measures(spark):
    r = _measures(spark, [(3, None), (4, 4.0)])
    assert r["mae"] is None and r["rmse"] is None and r["predicted_units"] is None
    assert r["actual_units"] == 7.0


def test_safe_corr_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert df.agg(safe_corr("x", "y").alias("c")).first()["c"] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    assert df2.agg(safe_corr("x", "y").alias("c")).first()["c"] > 0.99


def test_sample_skewness(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x int")
    r = df.agg(sample_skewness("x").alias("s"), F.percentile("x", 0.9).alias("p90")).first()
    assert r["s"] == pytest.approx(1.469335, abs=1e-6)
    assert r["p90"] == pytest.approx(8.2)
    assert spark.createDataFrame([(3,), (3,), (3,)], "x int").agg(sample_skewness("x").alias("s")).first()["s"] is None
