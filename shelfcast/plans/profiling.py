"""Exploratory profiling jobs over the development panel: data quality,
demand distribution, segmentation, seasonality and correlation.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.constants import DEV_LAST_DAY
from shelfcast.operators import demand as D
from shelfcast.operators import quality as Q
from shelfcast.operators import seasonality as S
from shelfcast.plans.canonical import development_panel, raw_panel, repeating_series_rows
from shelfcast.plans.common import materialize
from shelfcast.sources.tables import day_columns, read_calendar, read_prices, read_sales_wide


def _dev(spark, data_dir):
    return development_panel(spark, data_dir)


# ---- data quality --------------------------------------------------------

def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, date range and distinct counts of the development panel."""
    return Q.panel_overview(_dev(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw panel row whose (date, store, product) key repeats."""
    return Q.duplicate_keys(repeating_series_rows(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column and over the critical columns."""
    return Q.null_profile(_dev(spark, data_dir))


def missing_price_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a price, split into positive and zero sales."""
    return Q.missing_price_by_sales(_dev(spark, data_dir))


def positive_missing_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that sold units without a listed price."""
    return Q.positive_missing_price_rows(_dev(spark, data_dir))


def active_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last positive-sale date per series."""
    return Q.active_window(_dev(spark, data_dir))


def missing_price_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing prices placed against each series' selling window."""
    return Q.missing_price_timing(_dev(spark, data_dir))


def numeric_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible or non-finite units and prices before cleaning (days <= 1913)."""
    return Q.numeric_validity(raw_panel(spark, data_dir).filter(F.col("day_num") <= DEV_LAST_DAY))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates inside the panel span with no panel row."""
    return Q.missing_dates(_dev(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series coverage of the global span and grid completeness."""
    return Q.series_coverage(_dev(spark, data_dir))


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-to-one join keys and calendar coverage of the sales days."""
    sales = read_sales_wide(spark, data_dir)
    return Q.join_key_check(sales, read_calendar(spark, data_dir), read_prices(spark, data_dir), day_columns(sales))


# ---- demand ----------------------------------------------------------------

def zero_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-sale and positive-sale panel days."""
    return D.zero_sales_share(_dev(spark, data_dir))


def describe_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of daily units with exact percentiles and skewness."""
    return D.describe_units(_dev(spark, data_dir))


def unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms of units: all, up to p99, and log1p."""
    return D.unit_histogram(_dev(spark, data_dir))


def demand_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at or above the 99th percentile and their shares."""
    return D.demand_tail(_dev(spark, data_dir))


def top_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest single-day sales."""
    return D.top_demand_days(_dev(spark, data_dir))


def tail_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that make up the demand tail."""
    return D.tail_by_series(_dev(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series demand profile."""
    return D.series_profile(_dev(spark, data_dir))


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top/bottom series by mean and the most intermittent series."""
    return D.rank_series(D.series_profile(_dev(spark, data_dir)))


def demand_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth / Erratic / Intermittent / Lumpy class per series."""
    return D.demand_classification(_dev(spark, data_dir))


def pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series count and share per demand class."""
    return D.pattern_mix(D.demand_classification(_dev(spark, data_dir)))


def difficult_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intermittent and lumpy series, hardest first."""
    return D.difficult_series(D.demand_classification(_dev(spark, data_dir)))


def pattern_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand classes by store and by category."""
    return D.pattern_crosstab(D.demand_classification(_dev(spark, data_dir)))


# ---- seasonality -----------------------------------------------------------

def _daily(spark, data_dir):
    return S.daily_totals(_dev(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per date overall and per store, with trailing 7/28-day means."""
    return _daily(spark, data_dir)


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen lowest and highest days of total demand."""
    return S.extreme_days(_daily(spark, data_dir))


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and demand index per weekday."""
    return S.weekday_index(_daily(spark, data_dir))


def weekday_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday index per category against the category's own mean."""
    return S.weekday_index_by(_dev(spark, data_dir), "category_id")


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and demand index per calendar month."""
    return S.month_index(_daily(spark, data_dir))


def year_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index within each complete year."""
    return S.year_month_index(_daily(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of daily store totals and each store's share."""
    return S.store_summary(_daily(spark, data_dir))


def store_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every store pair on daily totals and 28-day means."""
    return S.store_correlation(_daily(spark, data_dir))


def weekday_adjusted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-pair correlation after removing each store's weekday pattern."""
    return S.weekday_adjusted_correlation(_daily(spark, data_dir))


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series correlation with own values 1..56 rows earlier."""
    return S.lag_correlation(_dev(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series correlation with trailing means shifted by 28 rows."""
    return S.rolling_correlation(_dev(spark, data_dir))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of series correlations per lag and window."""
    panel = _dev(spark, data_dir)
    lags, rolling = materialize(S.lag_correlation(panel), "lag-correlations"), materialize(S.rolling_correlation(panel), "rolling-correlations")
    return S.correlation_summary(lags, rolling)


def calendar_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and food-benefit days against other days."""
    return S.calendar_effect(_daily(spark, data_dir), read_calendar(spark, data_dir))


def weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend over weekday demand, overall and per category."""
    return S.weekend_uplift(_dev(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every profiling table as one job and report each one's row count.

    The daily totals and the development panel are computed once and
    reused; each table is written to the shared checkpoint folder when one
    is configured.  Returns one row per table: name and row count.
    """
    panel = _dev(spark, data_dir)
    daily = materialize(S.daily_totals(panel), "daily_totals")
    classes = materialize(D.demand_classification(panel), "demand_classification")
    profile = D.series_profile(panel)
    calendar = read_calendar(spark, data_dir)
    tables = {
        "panel_overview": Q.panel_overview(panel),
        "null_profile": Q.null_profile(panel),
        "missing_price_by_sales": Q.missing_price_by_sales(panel),
        "missing_price_timing": Q.missing_price_timing(panel),
        "missing_dates": Q.missing_dates(panel),
        "series_coverage": Q.series_coverage(panel),
        "zero_sales_share": D.zero_sales_share(panel),
        "describe_units": D.describe_units(panel),
        "unit_histogram": D.unit_histogram(panel),
        "demand_tail": D.demand_tail(panel),
        "top_demand_days": D.top_demand_days(panel),
        "series_profile": profile,
        "rank_series": D.rank_series(profile),
        "pattern_mix": D.pattern_mix(classes),
        "pattern_crosstab": D.pattern_crosstab(classes),
        "daily_totals": daily,
        "extreme_days": S.extreme_days(daily),
        "weekday_index": S.weekday_index(daily),
        "month_index": S.month_index(daily),
        "year_month_index": S.year_month_index(daily),
        "store_summary": S.store_summary(daily),
        "store_correlation": S.store_correlation(daily),
        "calendar_effect": S.calendar_effect(daily, calendar),
        "weekend_uplift": S.weekend_uplift(panel),
    }
    rows = []
    for name, df in tables.items():
        table = materialize(df, f"report_{name}")
        rows.append((name, table.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- approximate profiles for full-scale panels --------------------------

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy (here 0.01 % of n)
DISTINCT_RSD = 0.02  # relative standard deviation of the HyperLogLog++ sketch


def approximate_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series units quantiles and median price from mergeable sketches."""
    panel = _dev(spark, data_dir)
    return panel.groupBy("store_id", "product_id").agg(
        F.count("units_sold").alias("units_count"),
        F.percentile_approx(F.col("units_sold").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.percentile_approx("sell_price", 0.5, QUANTILE_ACCURACY).alias("median_price"),
    ).select(
        "store_id",
        "product_id",
        "units_count",
        F.col("_q")[0].alias("p50_units"),
        F.col("_q")[1].alias("p90_units"),
        F.col("_q")[2].alias("p99_units"),
        "median_price",
    )


def approximate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: exact rows, approximate products sold and selling days."""
    panel = _dev(spark, data_dir)
    sold = F.col("units_sold") > 0
    return panel.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(sold, F.col("product_id")), DISTINCT_RSD).alias("products_sold"),
        F.approx_count_distinct(F.when(sold, F.col("date")), DISTINCT_RSD).alias("selling_days"),
    )
