"""Forecast-safe model features.

Calendar features are computed on the calendar (one row per day, a fixed
bound) and broadcast.  Demand and price features are window expressions
over one partitioning by series ordered by day: Catalyst plans the lags,
rolling frames, fills and reference prices as a chain of Window operators
over a single shuffle.  Every demand feature looks back at least 28 rows,
the forecast horizon.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.constants import SERIES_KEYS
from shelfcast.operators.reshape import day_number

# The ten categorical model inputs, in model order.
CATEGORICAL_FEATURES = [
    "product_id",
    "department_id",
    "category_id",
    "store_id",
    "state_id",
    "day_name",
    "event_name_1",
    "event_type_1",
    "event_name_2",
    "event_type_2",
]

# The 64 model inputs, in model order: identifiers and calendar, events,
# event proximity, demand lags and rolling statistics, then price features.
MODEL_FEATURES = CATEGORICAL_FEATURES + [
    "year", "month", "quarter", "day_of_month", "day_of_week", "week_of_year", "day_of_year",
    "is_weekend", "is_month_start", "is_month_end", "time_index",
    "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos",
    "has_event_1", "has_event_2", "has_event", "number_of_events", "is_christmas", "snap_CA",
    "days_since_event", "days_until_event", "event_within_previous_7_days", "event_within_next_7_days",
    "days_since_christmas", "days_until_christmas", "within_7_days_before_christmas", "within_7_days_after_christmas",
    "units_sold_lag_28", "units_sold_lag_35", "units_sold_lag_42", "units_sold_lag_56",
    "units_sold_rolling_mean_7", "units_sold_rolling_std_7", "units_sold_rolling_mean_14", "units_sold_rolling_std_14",
    "units_sold_rolling_mean_28", "units_sold_rolling_std_28", "units_sold_rolling_mean_56", "units_sold_rolling_std_56",
    "sell_price_filled", "price_was_missing", "price_change", "price_change_percentage",
    "reference_price_28d", "price_index_28d", "discount_from_reference_percentage",
    "is_price_increase", "is_price_decrease", "is_below_reference_price", "days_since_price_change",
]
NUMERIC_FEATURES = [f for f in MODEL_FEATURES if f not in CATEGORICAL_FEATURES]

LAGS = (28, 35, 42, 56)
ROLLING_WINDOWS = (7, 14, 28, 56)
SHIFT = 28
NO_EVENT = 999


def _flag(c):
    return F.when(c, 1).otherwise(0)


def calendar_features(calendar: DataFrame) -> DataFrame:
    """Calendar, cyclical and event features for every calendar day."""
    date = F.to_date("date")
    cal = calendar.select(
        day_number("d").alias("day_num"),
        date.alias("date"),
        "event_name_1",
        "event_type_1",
        "event_name_2",
        "event_type_2",
        F.col("snap_CA").cast("int").alias("snap_CA"),
    )
    dow = F.pmod(F.dayofweek("date") + 5, F.lit(7))
    two_pi = 2 * math.pi
    one = F.col("event_name_1").isNotNull()
    two = F.col("event_name_2").isNotNull()
    return cal.select(
        "day_num",
        "date",
        F.date_format("date", "EEEE").alias("day_name"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.cast("int").alias("day_of_week"),
        F.weekofyear("date").alias("week_of_year"),
        F.dayofyear("date").alias("day_of_year"),
        _flag(dow >= 5).alias("is_weekend"),
        _flag(F.dayofmonth("date") == 1).alias("is_month_start"),
        _flag(F.col("date") == F.last_day("date")).alias("is_month_end"),
        F.col("day_num").alias("time_index"),
        F.sin(two_pi * dow / 7).alias("day_of_week_sin"),
        F.cos(two_pi * dow / 7).alias("day_of_week_cos"),
        F.sin(two_pi * F.month("date") / 12).alias("month_sin"),
        F.cos(two_pi * F.month("date") / 12).alias("month_cos"),
        F.sin(two_pi * F.dayofyear("date") / 365.25).alias("day_of_year_sin"),
        F.cos(two_pi * F.dayofyear("date") / 365.25).alias("day_of_year_cos"),
        F.coalesce("event_name_1", F.lit("NoEvent")).alias("event_name_1"),
        F.coalesce("event_type_1", F.lit("NoEvent")).alias("event_type_1"),
        F.coalesce("event_name_2", F.lit("NoEvent")).alias("event_name_2"),
        F.coalesce("event_type_2", F.lit("NoEvent")).alias("event_type_2"),
        _flag(one).alias("has_event_1"),
        _flag(two).alias("has_event_2"),
        _flag(one | two).alias("has_event"),
        (_flag(one) + _flag(two)).alias("number_of_events"),
        _flag((F.col("event_name_1") == "Christmas") | (F.col("event_name_2") == "Christmas")).alias("is_christmas"),
        "snap_CA",
    )


def event_proximity(calendar: DataFrame) -> DataFrame:
    """Days since / until the nearest event and Christmas, with 7-day flags.

    The calendar is one row per day (a fixed bound), so the ordered window
    over the whole calendar runs on a few thousand rows.
    """
    cal = calendar.select(
        day_number("d").alias("day_num"),
        (F.col("event_name_1").isNotNull() | F.col("event_name_2").isNotNull()).alias("_ev"),
        ((F.col("event_name_1") == "Christmas") | (F.col("event_name_2") == "Christmas")).alias("_xmas"),
    )
    before = Window.orderBy("day_num").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("day_num").rowsBetween(0, Window.unboundedFollowing)
    d = F.col("day_num")

    def since(flag):
        return F.coalesce(d - F.max(F.when(F.col(flag), d)).over(before), F.lit(NO_EVENT)).cast("int")

    def until(flag):
        return F.coalesce(F.min(F.when(F.col(flag), d)).over(after) - d, F.lit(NO_EVENT)).cast("int")

    x = cal.select(
        "day_num",
        since("_ev").alias("days_since_event"),
        until("_ev").alias("days_until_event"),
        since("_xmas").alias("days_since_christmas"),
        until("_xmas").alias("days_until_christmas"),
    )
    return x.select(
        "day_num",
        "days_since_event",
        "days_until_event",
        _flag(F.col("days_since_event").between(1, 7)).alias("event_within_previous_7_days"),
        _flag(F.col("days_until_event").between(1, 7)).alias("event_within_next_7_days"),
        "days_since_christmas",
        "days_until_christmas",
        _flag(F.col("days_until_christmas").between(1, 7)).alias("within_7_days_before_christmas"),
        _flag(F.col("days_since_christmas").between(1, 7)).alias("within_7_days_after_christmas"),
    )


def _series_window():
    return Window.partitionBy(*SERIES_KEYS).orderBy("day_num")


def demand_lag_columns(lags=LAGS) -> dict:
    w = _series_window()
    y = F.col("units_sold").cast("double")
    return {f"units_sold_lag_{k}": F.lag(y, k).over(w) for k in lags}


def rolling_demand_columns(windows=ROLLING_WINDOWS, shift: int = SHIFT) -> dict:
    """Rolling mean and sample std over rows t-shift-n+1 .. t-shift.

    Built from running (prefix) count, sum and sum of squares of the
    integer units, differenced at lags ``shift`` and ``shift + n``: one
    linear pass per series instead of re-aggregating every sliding frame,
    and exact because the sums are integers.  NULL unless all n rows exist
    with non-NULL units.  Needs the prefix columns of ``with_prefix_sums``.
    """
    w = _series_window()
    out = {}
    for n in windows:
        def span(col):
            return F.lag(col, shift).over(w) - F.coalesce(F.lag(col, shift + n).over(w), F.lit(0))

        full = (F.col("_pos") >= shift + n) & (span("_c") == n)
        total = span("_s")
        squares = span("_q")
        mean = total / F.lit(float(n))
        var = (squares * n - total * total) / F.lit(float(n * (n - 1)))
        out[f"units_sold_rolling_mean_{n}"] = F.when(full, mean)
        out[f"units_sold_rolling_std_{n}"] = F.when(full, F.sqrt(F.greatest(var, F.lit(0.0))))
    return out


def with_prefix_sums(panel: DataFrame) -> DataFrame:
    """Running row position, count, sum and sum of squares of units per series."""
    w = _series_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    y = F.col("units_sold").cast("long")
    return panel.withColumns(
        {
            "_pos": F.row_number().over(w),
            "_c": F.count(y).over(upto),
            "_s": F.coalesce(F.sum(y).over(upto), F.lit(0).cast("long")),
            "_q": F.coalesce(F.sum(y * y).over(upto), F.lit(0).cast("long")),
        }
    )


def demand_lag_features(panel: DataFrame) -> DataFrame:
    return panel.select(*SERIES_KEYS, "day_num", *[c.alias(n) for n, c in demand_lag_columns().items()])


def rolling_demand_features(panel: DataFrame) -> DataFrame:
    x = with_prefix_sums(panel)
    return x.select(*SERIES_KEYS, "day_num", *[c.alias(n) for n, c in rolling_demand_columns().items()])


def with_filled_prices(panel: DataFrame) -> DataFrame:
    """Forward-fill prices within the series, back-fill a leading gap."""
    w = _series_window()
    whole = Window.partitionBy(*SERIES_KEYS)
    last = F.last("sell_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("sell_price", ignorenulls=True).over(whole)
    return panel.withColumns(
        {
            "sell_price_filled": F.coalesce(F.col("sell_price"), last, first),
            "price_was_missing": _flag(F.col("sell_price").isNull()),
        }
    )


def with_price_change_features(filled: DataFrame) -> DataFrame:
    w = _series_window()
    p = F.col("sell_price_filled")
    q = F.lag(p).over(w)
    first_row = F.row_number().over(w) == 1
    x = filled.withColumns({"_q": q, "_first": first_row})
    # equal prices are no change, infinite ones too, whose difference isn't a number
    change = F.when(F.col("_first") | (p == F.col("_q")), F.lit(0.0)).otherwise(p - F.col("_q"))
    pct = F.when(F.col("_first"), F.lit(0.0)).otherwise(F.try_divide(change * 100.0, F.col("_q")))
    x = x.withColumns({"price_change": change, "price_change_percentage": pct})
    last_change = F.last(F.when(F.col("price_change") != 0, F.col("day_num")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.min("day_num").over(Window.partitionBy(*SERIES_KEYS))
    return x.withColumns(
        {
            "is_price_increase": _flag(F.col("price_change") > 0),
            "is_price_decrease": _flag(F.col("price_change") < 0),
            "days_since_price_change": (F.col("day_num") - F.coalesce(last_change, start)).cast("int"),
        }
    ).drop("_q", "_first")


def with_reference_price_features(filled: DataFrame, window: int = 28) -> DataFrame:
    p = F.col("sell_price_filled")
    ref = F.percentile(p, 0.5).over(_series_window().rowsBetween(-window, -1))
    x = filled.withColumn("reference_price_28d", ref)
    r = F.col("reference_price_28d")
    index = F.when(r != 0, p * 100.0 / r)
    x = x.withColumn("price_index_28d", index)
    return x.withColumns(
        {
            "discount_from_reference_percentage": F.when(
                F.col("price_index_28d").isNotNull(), F.greatest(F.lit(0.0), 100.0 - F.col("price_index_28d"))
            ),
            "is_below_reference_price": F.when(p.isNotNull() & (r != 0), _flag(p < r)),
        }
    )


def filled_prices(panel: DataFrame) -> DataFrame:
    return with_filled_prices(panel).select(*SERIES_KEYS, "day_num", "sell_price_filled", "price_was_missing")


def price_change_features(panel: DataFrame) -> DataFrame:
    x = with_price_change_features(with_filled_prices(panel))
    return x.select(
        *SERIES_KEYS,
        "day_num",
        "price_change",
        "price_change_percentage",
        "is_price_increase",
        "is_price_decrease",
        "days_since_price_change",
    )


def reference_price_features(panel: DataFrame) -> DataFrame:
    x = with_reference_price_features(with_filled_prices(panel))
    return x.select(
        *SERIES_KEYS,
        "day_num",
        "reference_price_28d",
        "price_index_28d",
        "discount_from_reference_percentage",
        "is_below_reference_price",
    )


def build_features(panel: DataFrame, calendar: DataFrame, first_day: int = 84) -> DataFrame:
    """The 64 model inputs with keys, date and target, from ``first_day`` on.

    One window pass by series computes demand and price features; the
    calendar side (bounded by the number of days) is broadcast.
    """
    base = panel.select(*SERIES_KEYS, "department_id", "category_id", "state_id", "day_num", "date", "units_sold", "sell_price")
    x = with_prefix_sums(base)
    x = x.withColumns({**demand_lag_columns(), **rolling_demand_columns()}).drop("_pos", "_c", "_s", "_q")
    x = with_reference_price_features(with_price_change_features(with_filled_prices(x)))
    cal = calendar_features(calendar).drop("date").join(event_proximity(calendar), "day_num")
    x = x.join(F.broadcast(cal), "day_num", "inner").filter(F.col("day_num") >= first_day)
    return x.select("store_id", "product_id", "day_num", "date", "units_sold", *[c for c in MODEL_FEATURES if c not in SERIES_KEYS])


def feature_audit(features: DataFrame, panel: DataFrame, last_day: int = 1913) -> DataFrame:
    """Eight checks of the feature table, as (check_name, violations, passed).

    Lags are held against the panel that the features were built from; a day
    without a row there has no units."""
    keys = [*SERIES_KEYS, "day_num"]
    dup = features.groupBy(*keys).count().filter("count > 1").agg(F.count(F.lit(1)).alias("v"))
    per_series = features.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"))
    coverage = per_series.crossJoin(F.broadcast(per_series.agg(F.max("n").alias("_max")))).agg(
        F.count_if(F.col("n") != F.col("_max")).alias("v")
    )
    missing = sum((F.count_if(F.col(c).isNull()) for c in MODEL_FEATURES), F.lit(0))
    doubles = [c for c, t in features.dtypes if c in NUMERIC_FEATURES and t in ("double", "float")]
    infinite = sum((F.count_if(F.isnan(c) | (F.abs(F.col(c)) == float("inf"))) for c in doubles), F.lit(0))
    flags = [c for c in NUMERIC_FEATURES if c.startswith(("is_", "has_", "within_", "event_within_")) or c == "price_was_missing"]
    nonbinary = sum((F.count_if(~F.col(c).isin(0, 1)) for c in flags), F.lit(0))
    cell = features.agg(
        missing.alias("missing_values"),
        infinite.alias("infinite_values"),
        nonbinary.alias("non_binary_flags"),
        F.count_if(F.col("sell_price_filled") <= 0).alias("non_positive_prices"),
        F.count_if(F.col("day_num") > last_day).alias("holdout_rows"),
    )
    src = panel.select(*SERIES_KEYS, (F.col("day_num") + 28).alias("day_num"), F.col("units_sold").alias("_src"))
    lag = features.select(*keys, "units_sold_lag_28").join(src, keys, "left").agg(
        F.count_if(~F.col("units_sold_lag_28").eqNullSafe(F.col("_src").cast("double"))).alias("v")
    )
    checks = (
        dup.select(F.lit("duplicate_keys").alias("check_name"), F.col("v").alias("violations"))
        .unionByName(coverage.select(F.lit("unequal_coverage").alias("check_name"), F.col("v").alias("violations")))
        .unionByName(
            cell.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
                            for n in ["missing_values", "infinite_values", "non_binary_flags", "non_positive_prices"]
                        ]
                    )
                )
            )
        )
        .unionByName(lag.select(F.lit("lag_mismatches").alias("check_name"), F.col("v").alias("violations")))
        .unionByName(cell.select(F.lit("holdout_rows").alias("check_name"), F.col("holdout_rows").cast("bigint").alias("violations")))
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def column_digests(features: DataFrame) -> DataFrame:
    """(column_name, rows, missing_values, digest) for every column.

    The digest sums a hash of each row's key with its value, so it tells
    whether every row holds the same value, in whatever order rows are."""
    keys = [*SERIES_KEYS, "day_num"]
    digest = lambda c: F.sum(F.xxhash64(*keys, F.col(c), F.col(c).isNull()).cast("decimal(38,0)"))
    one = lambda c: F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("missing_values"), digest(c).alias("digest"))
    return features.agg(F.array(*map(one, features.columns)).alias("_all")).select(F.inline("_all"))
