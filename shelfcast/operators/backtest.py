"""Rolling-origin backtesting of baseline forecasters and their scoring.

The five baselines (seasonal naive at lag 28, repeated last week, and the
recent 7/14/28-day means) come out of one window pass over the panel,
partitioned by series and ordered by day:

* day-keyed lookups use a range frame ``rangeBetween(-k, -k)``, so a value
  is found by day number and is NULL when that day has no row;
* each fold's trailing means are conditional averages over the whole
  series partition, exact even when days are missing.

Only the days the folds can reach are read (the filter reaches the Parquet
scan), the panel is shuffled once by series, and the five model rows of a
validation day are produced by a narrow ``inline`` of five structs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.constants import DEV_LAST_DAY, SERIES_KEYS
from shelfcast.errors import ValidationError
from shelfcast.functions.metrics import MEASURE_COLUMNS, forecast_measures

SEASONAL_MODEL = "Seasonal naive: lag 28"
REPEATED_WEEK_MODEL = "Repeated last-week pattern"
BASELINE_MODEL = "Recent 14-day mean"


def mean_model_name(n: int) -> str:
    return f"Recent {n}-day mean"


@dataclass(frozen=True)
class FoldPlan:
    """Rolling-origin folds: fold f ends on last_day - (n - f) * horizon."""

    n: int = 5
    horizon: int = 28
    last_day: int = DEV_LAST_DAY

    def folds(self) -> list[tuple[int, int, int, int]]:
        out = []
        for f in range(1, self.n + 1):
            end = self.last_day - (self.n - f) * self.horizon
            start = end - self.horizon + 1
            out.append((f, start - 1, start, end))
        return out

    def fold_of(self, day: Column) -> Column:
        expr = None
        for f, _, start, end in self.folds():
            cond = day.between(start, end)
            expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
        return expr

    def by_fold(self, fold: Column, values: dict[int, Column]) -> Column:
        expr = None
        for f, value in values.items():
            expr = F.when(fold == f, value) if expr is None else expr.when(fold == f, value)
        return expr


def rolling_origin_folds(spark: SparkSession, panel: DataFrame, plan: FoldPlan = FoldPlan()) -> DataFrame:
    """One row per fold with day numbers and dates (dates from the panel)."""
    rows = plan.folds()
    folds = spark.createDataFrame(
        rows, "fold int, training_end_day int, validation_start_day int, validation_end_day int"
    )
    days = sorted({d for _, t, s, e in rows for d in (t, s, e)})
    # Bounded: at most three distinct days per fold.
    dates = panel.filter(F.col("day_num").isin(days)).select("day_num", "date").distinct()
    dates = F.broadcast(dates)
    out = folds
    for col in ("training_end", "validation_start", "validation_end"):
        d = dates.select(F.col("day_num").alias(f"{col}_day"), F.col("date").alias(f"{col}_date"))
        out = out.join(d, f"{col}_day", "left")
    return out.select(
        "fold",
        "training_end_day",
        "validation_start_day",
        "validation_end_day",
        "training_end_date",
        "validation_start_date",
        "validation_end_date",
    ).orderBy("fold")


def fold_completeness(panel: DataFrame, plan: FoldPlan = FoldPlan()) -> DataFrame:
    """Per fold: rows, series, min and max rows per series; passed when every
    series in the window has exactly ``horizon`` rows."""
    spark = panel.sparkSession
    lo = plan.folds()[0][2]
    hi = plan.folds()[-1][3]
    tagged = panel.filter(F.col("day_num").between(lo, hi)).withColumn("fold", plan.fold_of(F.col("day_num")))
    per_series = tagged.filter(F.col("fold").isNotNull()).groupBy("fold", *SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_fold = per_series.groupBy("fold").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("series"),
        F.min("n").alias("min_days_per_series"),
        F.max("n").alias("max_days_per_series"),
        F.count_if(F.col("n") != plan.horizon).alias("_bad"),
    )
    folds = spark.range(1, plan.n + 1).select(F.col("id").cast("int").alias("fold"))
    out = folds.join(per_fold, "fold", "left").select(
        "fold",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        F.col("min_days_per_series").cast("bigint"),
        F.col("max_days_per_series").cast("bigint"),
        F.coalesce(F.col("_bad") == 0, F.lit(False)).alias("passed"),
    )
    return out.orderBy("fold")


def assert_folds_complete(completeness: DataFrame) -> None:
    failed = [r["fold"] for r in completeness.filter(~F.col("passed")).select("fold").collect()]
    if failed:
        raise ValidationError(f"folds without a full window for every series: {failed}")


FORECAST_COLUMNS = [
    "store_id",
    "product_id",
    "category_id",
    "model",
    "date",
    "day_num",
    "units_sold",
    "fold",
    "horizon_day",
    "training_end_day",
    "prediction",
    "source_day_num",
    "source_start_day",
    "source_end_day",
    "window",
]


def baseline_forecasts(
    panel: DataFrame,
    plan: FoldPlan = FoldPlan(),
    windows: tuple[int, ...] = (7, 14, 28),
    lag: int = 28,
    models: tuple[str, ...] = ("seasonal", "repeated_week", "mean"),
) -> DataFrame:
    """Forecast rows of the baseline models for every fold and series.

    One row per model, fold and panel row in the fold's validation window
    (NULL actuals included).  ``models`` selects which baselines to emit.
    """
    if lag < plan.horizon:
        raise ValidationError(f"lag {lag} is shorter than the horizon {plan.horizon}: it would look ahead")
    folds = plan.folds()
    first_end = folds[0][1]
    reach = max(max(windows) - 1, lag - 1, 6)
    week_offsets = [7 * k for k in range(1, (plan.horizon + 6) // 7 + 1)]

    rows = panel.filter(F.col("day_num").between(first_end - reach, plan.last_day)).select(
        *SERIES_KEYS, "category_id", "date", "day_num", "units_sold"
    )
    ordered = Window.partitionBy(*SERIES_KEYS).orderBy("day_num")
    whole = Window.partitionBy(*SERIES_KEYS)
    day = F.col("day_num")
    cols: dict[str, Column] = {}
    offsets = set()
    if "seasonal" in models:
        offsets.add(lag)
    if "repeated_week" in models:
        offsets.update(week_offsets)
    for k in sorted(offsets):
        cols[f"_v{k}"] = F.first("units_sold").over(ordered.rangeBetween(-k, -k))
    if "mean" in models:
        for f, end, _, _ in folds:
            for n in windows:
                in_window = day.between(end - n + 1, end)
                cols[f"_m{f}_{n}"] = F.avg(F.when(in_window, F.col("units_sold"))).over(whole)
    with_values = rows.withColumns(cols)

    fold = plan.fold_of(day)
    end_day = plan.by_fold(F.col("fold"), {f: F.lit(end) for f, end, _, _ in folds})
    tagged = with_values.withColumn("fold", fold).filter(F.col("fold").isNotNull())
    tagged = tagged.withColumn("training_end_day", end_day).withColumn(
        "horizon_day", F.col("day_num") - F.col("training_end_day")
    )

    null_int = F.lit(None).cast("int")
    h = F.col("horizon_day")
    structs = []
    if "seasonal" in models:
        structs.append(
            F.struct(
                F.lit(SEASONAL_MODEL).alias("model"),
                F.col(f"_v{lag}").cast("double").alias("prediction"),
                (day - lag).alias("source_day_num"),
                null_int.alias("source_start_day"),
                null_int.alias("source_end_day"),
                null_int.alias("window"),
            )
        )
    if "repeated_week" in models:
        source = F.col("training_end_day") - 6 + F.pmod(h - 1, F.lit(7))
        offset = day - source
        value = None
        for k in week_offsets:
            value = F.when(offset == k, F.col(f"_v{k}")) if value is None else value.when(offset == k, F.col(f"_v{k}"))
        structs.append(
            F.struct(
                F.lit(REPEATED_WEEK_MODEL).alias("model"),
                value.cast("double").alias("prediction"),
                source.alias("source_day_num"),
                null_int.alias("source_start_day"),
                null_int.alias("source_end_day"),
                null_int.alias("window"),
            )
        )
    if "mean" in models:
        for n in windows:
            mean = plan.by_fold(F.col("fold"), {f: F.col(f"_m{f}_{n}") for f, _, _, _ in folds})
            structs.append(
                F.struct(
                    F.lit(mean_model_name(n)).alias("model"),
                    mean.cast("double").alias("prediction"),
                    null_int.alias("source_day_num"),
                    (F.col("training_end_day") - n + 1).alias("source_start_day"),
                    F.col("training_end_day").alias("source_end_day"),
                    F.lit(n).alias("window"),
                )
            )
    out = tagged.select(
        *SERIES_KEYS,
        "category_id",
        "date",
        "day_num",
        "units_sold",
        "fold",
        "horizon_day",
        "training_end_day",
        F.inline(F.array(*structs)),
    )
    return out.select(*FORECAST_COLUMNS)


def forecast_audit(forecasts: DataFrame, horizon: int = 28) -> DataFrame:
    """Per model and fold: counts, missing/negative predictions, horizon range
    and look-ahead rows; passed when all are clean."""
    src_hi = F.greatest("source_day_num", "source_end_day")
    src_lo = F.least("source_day_num", "source_start_day")
    lookahead = F.coalesce(src_hi > F.col("training_end_day"), F.lit(False))
    audit = forecasts.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.count_if(F.col("prediction").isNull()).alias("missing_predictions"),
        F.count_if(F.col("prediction") < 0).alias("negative_predictions"),
        F.min("horizon_day").alias("min_horizon_day"),
        F.max("horizon_day").alias("max_horizon_day"),
        F.count_if(lookahead).alias("lookahead_rows"),
        F.min(src_lo).alias("min_source_day"),
        F.max(src_hi).alias("max_source_day"),
    )
    passed = (
        (F.col("missing_predictions") == 0)
        & (F.col("negative_predictions") == 0)
        & (F.col("lookahead_rows") == 0)
        & (F.col("min_horizon_day") >= 1)
        & (F.col("max_horizon_day") <= horizon)
    )
    return audit.withColumn("passed", passed)


def assert_forecasts_clean(audit: DataFrame) -> None:
    bad = audit.filter(~F.col("passed")).select("model", "fold").collect()
    if bad:
        raise ValidationError(f"forecast audit failed for {[(r['model'], r['fold']) for r in bad]}")


def forecast_metrics(forecasts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The nine accuracy measures per model (and optional extra keys) over
    rows with a non-NULL actual."""
    keys = ["model", *(by or [])]
    scored = forecasts.filter(F.col("units_sold").isNotNull())
    return scored.groupBy(*keys).agg(*forecast_measures())


def grouped_forecast_metrics(forecasts: DataFrame, dimensions: tuple[str, ...] = ("fold", "store_id", "category_id")) -> DataFrame:
    """Measures per model cut by each dimension, as (dimension, segment) rows.

    All cuts come from one pass: each scored row is expanded once per
    dimension (narrow) and a single grouped aggregation follows.
    """
    scored = forecasts.filter(F.col("units_sold").isNotNull())
    cut = scored.select(
        "model",
        "units_sold",
        "prediction",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                    for d in dimensions
                ]
            )
        ),
    )
    out = cut.groupBy("dimension", "segment", "model").agg(*forecast_measures())
    return out.select("dimension", "segment", "model", *MEASURE_COLUMNS)


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models ranked by pooled WAPE (NULL last, ties by model name).

    The input has one row per model, so the unpartitioned ranking window
    runs over a handful of rows.
    """
    rank = F.row_number().over(Window.orderBy(F.col("wape_percentage").asc_nulls_last(), F.col("model")))
    return metrics.withColumn("leaderboard_rank", rank.cast("int"))


MODEL_COLUMN_NAMES = {
    SEASONAL_MODEL: "seasonal_naive_lag_28",
    REPEATED_WEEK_MODEL: "repeated_last_week_pattern",
    mean_model_name(7): "recent_7_day_mean",
    mean_model_name(14): "recent_14_day_mean",
    mean_model_name(28): "recent_28_day_mean",
}


def metric_matrix(grouped: DataFrame, models: dict[str, str] = MODEL_COLUMN_NAMES) -> DataFrame:
    """WAPE with one column per model, per (dimension, segment)."""
    pivoted = grouped.groupBy("dimension", "segment").pivot("model", list(models)).agg(F.first("wape_percentage"))
    return pivoted.select("dimension", "segment", *[F.col(f"`{m}`").alias(c) for m, c in models.items()])


def best_model(grouped: DataFrame) -> DataFrame:
    """Lowest-WAPE model per (dimension, segment); NULL WAPE last, ties by model."""
    w = Window.partitionBy("dimension", "segment").orderBy(F.col("wape_percentage").asc_nulls_last(), F.col("model"))
    return (
        grouped.withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .select("dimension", "segment", "model", "wape_percentage", "mae", "rmse")
    )


def fold_stability(grouped: DataFrame, best: DataFrame) -> DataFrame:
    """Spread of each model's fold metrics and its number of fold wins."""
    folds = grouped.filter(F.col("dimension") == "fold")
    stats = folds.groupBy("model").agg(
        F.count(F.lit(1)).alias("number_of_folds"),
        F.avg("mae").alias("mean_mae"),
        F.stddev_samp("mae").alias("std_mae"),
        F.min("mae").alias("min_mae"),
        F.max("mae").alias("max_mae"),
        F.avg("wape_percentage").alias("mean_wape"),
        F.stddev_samp("wape_percentage").alias("std_wape"),
        F.min("wape_percentage").alias("min_wape"),
        F.max("wape_percentage").alias("max_wape"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("bias_percentage").alias("mean_bias"),
    )
    wins = best.filter(F.col("dimension") == "fold").groupBy("model").agg(F.count(F.lit(1)).alias("fold_wins"))
    return stats.join(wins, "model", "left").withColumn("fold_wins", F.coalesce("fold_wins", F.lit(0)).cast("bigint"))


def horizon_metrics(forecasts: DataFrame) -> DataFrame:
    """Accuracy by horizon day and by seven-day forecast week, in one pass."""
    scored = forecasts.filter(F.col("units_sold").isNotNull())
    steps = scored.select(
        "model",
        "units_sold",
        "prediction",
        F.inline(
            F.array(
                F.struct(F.lit("day").alias("granularity"), F.col("horizon_day").alias("step")),
                F.struct(
                    F.lit("week").alias("granularity"),
                    (F.floor((F.col("horizon_day") - 1) / 7) + 1).cast("int").alias("step"),
                ),
            )
        ),
    )
    m = steps.groupBy("granularity", "model", "step").agg(*forecast_measures())
    return m.select("granularity", "model", "step", "number_of_forecasts", "mae", "rmse", "wape_percentage", "bias_percentage")


def daily_diagnostic(forecasts: DataFrame) -> DataFrame:
    """Per model, fold and date: total actual against total forecast, with the
    error taken after summing over series."""
    scored = forecasts.filter(F.col("units_sold").isNotNull())
    agg = scored.groupBy("model", "fold", "date").agg(
        F.first("horizon_day").alias("horizon_day"),
        F.sum("units_sold").cast("double").alias("total_actual"),
        F.when(F.count_if(F.col("prediction").isNull()) == 0, F.sum("prediction")).alias("total_forecast"),
    )
    gap = F.col("total_forecast") - F.col("total_actual")
    return agg.select(
        "model",
        "fold",
        "date",
        "horizon_day",
        "total_actual",
        "total_forecast",
        gap.alias("gap"),
        F.try_divide(F.abs(gap) * 100.0, F.col("total_actual")).alias("absolute_percentage_error"),
    )


def improvement(overall: DataFrame, grouped: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """WAPE gain of every other model over a baseline, overall and per segment."""
    all_rows = overall.select(
        F.lit("all").alias("dimension"), F.lit("ALL").alias("segment"), "model", "wape_percentage"
    )
    rows = all_rows.unionByName(grouped.select("dimension", "segment", "model", "wape_percentage"))
    base = rows.filter(F.col("model") == baseline).select(
        "dimension", "segment", F.col("wape_percentage").alias("baseline_wape")
    )
    others = rows.filter(F.col("model") != baseline).withColumnRenamed("wape_percentage", "model_wape")
    joined = others.join(base, ["dimension", "segment"], "left")
    points = F.col("baseline_wape") - F.col("model_wape")
    return joined.select(
        "dimension",
        "segment",
        "model",
        "model_wape",
        "baseline_wape",
        points.alias("improvement_points"),
        F.when(F.col("baseline_wape") != 0, F.try_divide(points * 100.0, F.col("baseline_wape"))).alias(
            "improvement_percentage"
        ),
    )
