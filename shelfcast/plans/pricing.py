"""Price analytics and feature jobs over the development panel.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features as FE
from shelfcast.operators import prices as P
from shelfcast.plans.canonical import development_panel
from shelfcast.plans.common import materialize
from shelfcast.sources.tables import read_calendar

# Window of the event_window job: the two weeks before Thanksgiving-to-
# December trading in 2018, compared with the same length before and after.
EVENT_WINDOW_START = "2018-11-17"
EVENT_WINDOW_END = "2018-11-30"


def _dev(spark, data_dir):
    return development_panel(spark, data_dir)


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series price range."""
    return P.price_variation(_dev(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day price changes, never across a missing price."""
    return P.price_changes(_dev(spark, data_dir))


def price_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of price changes per series next to its price range."""
    panel = _dev(spark, data_dir)
    return P.price_change_counts(P.price_changes(panel), P.price_variation(panel))


def price_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increases against decreases and their percentage size."""
    return P.price_change_direction(P.price_changes(_dev(spark, data_dir)))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal price per series."""
    return P.price_spells(_dev(spark, data_dir))


def spell_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior spell lengths in three duration groups."""
    return P.spell_durations(P.price_spells(_dev(spark, data_dir)))


def short_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short interior spells with their neighbours' prices."""
    return P.short_spells(P.price_spells(_dev(spark, data_dir)))


def discount_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lift of each short spell against a pooled baseline."""
    panel = _dev(spark, data_dir)
    short = materialize(P.short_spells(P.price_spells(panel)), "short_spells")
    return P.discount_lift(short, panel)


def cross_store_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each short spell's windows in every store selling the product."""
    panel = _dev(spark, data_dir)
    short = materialize(P.short_spells(P.price_spells(panel)), "short_spells")
    return P.cross_store_lift(short, panel)


def event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before / during / after view of the top product around one window."""
    return P.event_window(_dev(spark, data_dir), EVENT_WINDOW_START, EVENT_WINDOW_END)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclical and event features of every calendar day."""
    return FE.calendar_features(read_calendar(spark, data_dir))


def event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances to the nearest events and Christmas."""
    return FE.event_proximity(read_calendar(spark, data_dir))


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lags of 28, 35, 42 and 56 rows."""
    return FE.demand_lag_features(_dev(spark, data_dir))


def rolling_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean and std of demand ending 28 rows back."""
    return FE.rolling_demand_features(_dev(spark, data_dir))


def filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices filled within the series with a was-missing flag."""
    return FE.filled_prices(_dev(spark, data_dir))


def price_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change features on the filled price."""
    return FE.price_change_features(_dev(spark, data_dir))


def reference_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference price (28-day median) features."""
    return FE.reference_price_features(_dev(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 model inputs for days 84..1913, with keys, date and target."""
    return FE.build_features(_dev(spark, data_dir), read_calendar(spark, data_dir))


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight checks of the feature table."""
    features = materialize(build_feature_table(spark, data_dir), "features")
    return FE.feature_audit(features, _dev(spark, data_dir))
