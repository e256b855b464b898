"""shelfcast: retail demand analytics and forecasting as Spark DataFrame jobs.

The library turns a wide daily sales export, a trading calendar and weekly
shelf prices into a validated store-by-product daily panel, profiles it
(data quality, demand shape, seasonality, prices), builds forecast-safe
features, backtests baseline forecasters with rolling-origin folds, trains a
global Spark ML model, scores frozen submissions on a protected holdout and
ingests a late daily point-of-sale feed with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``shelfcast.plans`` wire operators to the tables of a data folder.
"""

from shelfcast.constants import (
    DEV_LAST_DAY,
    HOLDOUT_FIRST_DAY,
    HOLDOUT_LAST_DAY,
    SERIES_KEYS,
)

__all__ = ["DEV_LAST_DAY", "HOLDOUT_FIRST_DAY", "HOLDOUT_LAST_DAY", "SERIES_KEYS"]
