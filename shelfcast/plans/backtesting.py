"""Backtest jobs: which simple rule best forecasts the next 28 days?

Each job reads the development panel of a data folder (the clean panel
without the protected holdout) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import MEASURE_COLUMNS
from shelfcast.operators import backtest as B
from shelfcast.plans.canonical import development_panel
from shelfcast.plans.common import materialize, write_table


def _forecasts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return B.baseline_forecasts(development_panel(spark, data_dir), **kw)


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five 28-day rolling-origin folds before the holdout, with dates."""
    return B.rolling_origin_folds(spark, development_panel(spark, data_dir))


def fold_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and series per fold; passed when every series has 28 rows."""
    return B.fold_completeness(development_panel(spark, data_dir))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts repeating the value of the same series 28 days earlier."""
    cols = [c for c in B.FORECAST_COLUMNS if c not in ("source_start_day", "source_end_day", "window")]
    return _forecasts(spark, data_dir, models=("seasonal",)).select(*cols)


def repeated_last_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts repeating the last training week, weekday by weekday."""
    cols = [c for c in B.FORECAST_COLUMNS if c not in ("source_start_day", "source_end_day", "window")]
    return _forecasts(spark, data_dir, models=("repeated_week",)).select(*cols)


def recent_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat forecasts: mean of the last 7, 14 or 28 training days."""
    cols = [c for c in B.FORECAST_COLUMNS if c != "source_day_num"]
    return _forecasts(spark, data_dir, models=("mean",)).select(*cols)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five baseline models' forecast rows in one long table."""
    return _forecasts(spark, data_dir)


def forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and fold: counts, missing/negative predictions, look-ahead."""
    return B.forecast_audit(_forecasts(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled MAE, RMSE, WAPE and bias of each baseline over all folds."""
    return B.forecast_metrics(_forecasts(spark, data_dir))


def _grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.grouped_forecast_metrics(_forecasts(spark, data_dir))


def grouped_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model by fold, by store and by category."""
    return _grouped(spark, data_dir)


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE with one column per model, by fold, store and category."""
    return B.metric_matrix(_grouped(spark, data_dir))


def best_model_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-WAPE model for each fold, store and category."""
    return B.best_model(_grouped(spark, data_dir))


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of fold MAE and WAPE per model, and fold wins."""
    grouped = materialize(_grouped(spark, data_dir), "grouped_metrics")
    return B.fold_stability(grouped, B.best_model(grouped))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by horizon day and by forecast week."""
    return B.horizon_metrics(_forecasts(spark, data_dir))


def daily_forecast_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and date, total actual against total forecast."""
    return B.daily_diagnostic(_forecasts(spark, data_dir))


def improvement_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE gain of every model over the recent 14-day mean, overall and per segment."""
    forecasts = materialize(_forecasts(spark, data_dir), "baseline_forecasts")
    return B.improvement(B.forecast_metrics(forecasts), B.grouped_forecast_metrics(forecasts))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five baselines over five folds: pooled metrics and a leaderboard.

    Checks every fold is complete before scoring, audits the forecasts
    (no negative prediction, horizon 1..28, no source day after the
    training end), writes the forecasts and metrics tables, and returns one
    ranked row per model.
    """
    panel = development_panel(spark, data_dir)
    B.assert_folds_complete(B.fold_completeness(panel))
    forecasts = materialize(B.baseline_forecasts(panel), "baseline_forecasts")
    audit = B.forecast_audit(forecasts)
    bad = audit.filter(
        (F.col("negative_predictions") > 0)
        | (F.col("lookahead_rows") > 0)
        | (F.col("min_horizon_day") < 1)
        | (F.col("max_horizon_day") > 28)
    ).count()
    if bad:
        raise B.ValidationError(f"forecast audit failed for {bad} model-fold groups")
    metrics = B.forecast_metrics(forecasts)
    write_table(metrics, "baseline_metrics")
    ranked = B.leaderboard(metrics)
    return ranked.select(
        "model",
        "number_of_forecasts",
        "actual_units",
        "predicted_units",
        "mae",
        "rmse",
        "wape_percentage",
        "bias_percentage",
        "leaderboard_rank",
    )

