"""Aggregate expressions shared by the jobs: forecast accuracy, safe
correlation, bias-corrected skewness and exact quantiles.

All are built-in Spark SQL expressions, so they run inside whole-stage
codegen with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_COLUMNS = [
    "number_of_forecasts",
    "actual_units",
    "predicted_units",
    "mean_actual",
    "mean_prediction",
    "mae",
    "rmse",
    "wape_percentage",
    "bias_percentage",
]


def forecast_measures(actual: str = "units_sold", prediction: str = "prediction") -> list[Column]:
    """The nine accuracy measures over scored rows (actual not NULL).

    With e = prediction - actual: MAE, RMSE, WAPE = 100 * sum|e| / sum|actual|
    and bias = 100 * sum e / sum|actual|.  If any scored row lacks a
    prediction, every prediction-based measure is NULL (a missing forecast
    must not flatter the model); WAPE and bias are NULL when sum|actual| = 0.
    """
    a = F.col(actual).cast("double")
    p = F.col(prediction).cast("double")
    e = p - a
    complete = F.count_if(p.isNull()) == 0
    abs_actual = F.sum(F.abs(a))

    def guarded(c: Column) -> Column:
        return F.when(complete, c)

    return [
        F.count(F.lit(1)).alias("number_of_forecasts"),
        F.sum(a).alias("actual_units"),
        guarded(F.sum(p)).alias("predicted_units"),
        F.avg(a).alias("mean_actual"),
        guarded(F.avg(p)).alias("mean_prediction"),
        guarded(F.avg(F.abs(e))).alias("mae"),
        guarded(F.sqrt(F.avg(e * e))).alias("rmse"),
        guarded(F.try_divide(F.sum(F.abs(e)) * 100.0, abs_actual)).alias("wape_percentage"),
        guarded(F.try_divide(F.sum(e) * 100.0, abs_actual)).alias("bias_percentage"),
    ]


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both values are present.

    NULL (never an error) when fewer than two pairs remain or either side is
    constant; ``corr`` alone divides by zero in that case.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    valid = (F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(valid, F.try_divide(sxy, F.sqrt(sxx * syy)))


def sample_skewness(x: str | Column) -> Column:
    """Bias-corrected sample skewness g1 * sqrt(n (n - 1)) / (n - 2).

    NULL below three values or when all values are equal.
    """
    xc = F.col(x) if isinstance(x, str) else x
    n = F.count(xc).cast("double")
    g1 = F.skewness(xc)
    return F.when((n >= 3) & (F.stddev_pop(xc) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def exact_percentile(x: str | Column, q: float | list[float]) -> Column:
    """Exact, linearly interpolated percentile (position q * (n - 1))."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.percentile(xc, q)


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinite doubles, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
