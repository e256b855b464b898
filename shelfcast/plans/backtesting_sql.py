"""DuckDB SQL twins of the backtest jobs, used to test them independently."""

from shelfcast.plans.canonical_sql import CLEAN_PANEL_CTES

# Folds and validation rows, as CTEs.
FOLD_CTES = CLEAN_PANEL_CTES + """,
folds AS (
    SELECT CAST(f AS INTEGER) AS fold, CAST(1913 - (5 - f) * 28 - 28 AS INTEGER) AS te
    FROM range(1, 6) r(f)
),
val AS (
    SELECT d.*, f.fold, f.te AS training_end_day, d.day_num - f.te AS horizon_day
    FROM dev d JOIN folds f ON d.day_num BETWEEN f.te + 1 AND f.te + 28
)
"""

# Folds, validation rows and the five baselines' forecast rows, as CTEs.
BASELINE_FORECAST_CTES = FOLD_CTES + """,
wins AS (SELECT * FROM (VALUES (7), (14), (28)) w(n)),
means AS (
    SELECT d.store_id, d.product_id, f.fold, w.n, avg(d.units_sold) AS m
    FROM dev d JOIN folds f ON d.day_num BETWEEN f.te - 27 AND f.te
    JOIN wins w ON d.day_num BETWEEN f.te - w.n + 1 AND f.te
    GROUP BY d.store_id, d.product_id, f.fold, w.n
),
fc AS (
    SELECT 'Seasonal naive: lag 28' AS model, v.store_id, v.product_id, v.category_id, v.date, v.day_num,
           v.units_sold, v.fold, v.horizon_day, v.training_end_day,
           CAST(s.units_sold AS DOUBLE) AS prediction, v.day_num - 28 AS source_day_num,
           NULL::INTEGER AS source_start_day, NULL::INTEGER AS source_end_day, NULL::INTEGER AS "window"
    FROM val v LEFT JOIN dev s
      ON s.store_id = v.store_id AND s.product_id = v.product_id AND s.day_num = v.day_num - 28
    UNION ALL
    SELECT 'Repeated last-week pattern', v.store_id, v.product_id, v.category_id, v.date, v.day_num,
           v.units_sold, v.fold, v.horizon_day, v.training_end_day,
           CAST(s.units_sold AS DOUBLE), v.training_end_day - 6 + (v.horizon_day - 1) % 7,
           NULL, NULL, NULL
    FROM val v LEFT JOIN dev s
      ON s.store_id = v.store_id AND s.product_id = v.product_id
     AND s.day_num = v.training_end_day - 6 + (v.horizon_day - 1) % 7
    UNION ALL
    SELECT 'Recent ' || w.n || '-day mean', v.store_id, v.product_id, v.category_id, v.date, v.day_num,
           v.units_sold, v.fold, v.horizon_day, v.training_end_day,
           m.m, NULL, v.training_end_day - w.n + 1, v.training_end_day, w.n
    FROM val v CROSS JOIN wins w
    LEFT JOIN means m ON m.store_id = v.store_id AND m.product_id = v.product_id AND m.fold = v.fold AND m.n = w.n
)
"""

# The nine forecast measures over scored rows of a relation with
# units_sold and prediction, grouped by the caller's keys.
MEASURES_SQL = """
    count(*) AS number_of_forecasts,
    CAST(sum(units_sold) AS DOUBLE) AS actual_units,
    CASE WHEN count(prediction) = count(*) THEN sum(prediction) END AS predicted_units,
    avg(units_sold) AS mean_actual,
    CASE WHEN count(prediction) = count(*) THEN avg(prediction) END AS mean_prediction,
    CASE WHEN count(prediction) = count(*) THEN avg(abs(prediction - units_sold)) END AS mae,
    CASE WHEN count(prediction) = count(*) THEN sqrt(avg((prediction - units_sold) * (prediction - units_sold))) END AS rmse,
    CASE WHEN count(prediction) = count(*) AND sum(abs(units_sold)) <> 0
         THEN 100 * sum(abs(prediction - units_sold)) / sum(abs(units_sold)) END AS wape_percentage,
    CASE WHEN count(prediction) = count(*) AND sum(abs(units_sold)) <> 0
         THEN 100 * sum(prediction - units_sold) / sum(abs(units_sold)) END AS bias_percentage
"""

# Pooled metrics per baseline model with a leaderboard rank.
BASELINE_BACKTEST_SQL = BASELINE_FORECAST_CTES + """,
m AS (SELECT model, """ + MEASURES_SQL + """ FROM fc WHERE units_sold IS NOT NULL GROUP BY model)
SELECT model, number_of_forecasts, actual_units, predicted_units, mae, rmse, wape_percentage, bias_percentage,
       CAST(row_number() OVER (ORDER BY wape_percentage NULLS LAST, model) AS INTEGER) AS leaderboard_rank
FROM m
"""

# Pooled metrics per baseline model.
FORECAST_METRICS_SQL = BASELINE_FORECAST_CTES + """
SELECT model, """ + MEASURES_SQL + """ FROM fc WHERE units_sold IS NOT NULL GROUP BY model
"""

# The five folds with dates from the development panel.
ROLLING_ORIGIN_FOLDS_SQL = FOLD_CTES + """,
dd AS (SELECT DISTINCT day_num, date FROM dev)
SELECT f.fold, f.te AS training_end_day, f.te + 1 AS validation_start_day, f.te + 28 AS validation_end_day,
       a.date AS training_end_date, b.date AS validation_start_date, c.date AS validation_end_date
FROM folds f
LEFT JOIN dd a ON a.day_num = f.te
LEFT JOIN dd b ON b.day_num = f.te + 1
LEFT JOIN dd c ON c.day_num = f.te + 28
"""

# Rows and series per fold, with the completeness verdict.
FOLD_COMPLETENESS_SQL = CLEAN_PANEL_CTES + """,
folds AS (SELECT CAST(f AS INTEGER) AS fold FROM range(1, 6) r(f)),
v AS (SELECT CAST((day_num - 1774) // 28 + 1 AS INTEGER) AS fold, store_id, product_id FROM dev WHERE day_num BETWEEN 1774 AND 1913),
ps AS (SELECT fold, store_id, product_id, count(*) AS n FROM v GROUP BY ALL)
SELECT f.fold, coalesce(sum(n), 0)::BIGINT AS rows, count(ps.n)::BIGINT AS series,
       min(n)::BIGINT AS min_days_per_series, max(n)::BIGINT AS max_days_per_series,
       coalesce(bool_and(n = 28), false) AS passed
FROM folds f LEFT JOIN ps USING (fold) GROUP BY f.fold
"""

# Every forecast row of the five baselines.
BASELINE_FORECASTS_SQL = BASELINE_FORECAST_CTES + """
SELECT store_id, product_id, category_id, model, date, day_num, units_sold, fold, horizon_day,
       training_end_day, prediction, source_day_num, source_start_day, source_end_day, "window"
FROM fc
"""

# Seasonal naive rows only.
SEASONAL_NAIVE_FORECAST_SQL = BASELINE_FORECAST_CTES + """
SELECT store_id, product_id, category_id, model, date, day_num, units_sold, fold, horizon_day,
       training_end_day, prediction, source_day_num
FROM fc WHERE model = 'Seasonal naive: lag 28'
"""

# Repeated last-week rows only.
REPEATED_LAST_WEEK_FORECAST_SQL = BASELINE_FORECAST_CTES + """
SELECT store_id, product_id, category_id, model, date, day_num, units_sold, fold, horizon_day,
       training_end_day, prediction, source_day_num
FROM fc WHERE model = 'Repeated last-week pattern'
"""

# Recent-mean rows only.
RECENT_MEAN_FORECAST_SQL = BASELINE_FORECAST_CTES + """
SELECT store_id, product_id, category_id, model, date, day_num, units_sold, fold, horizon_day,
       training_end_day, "window", source_start_day, source_end_day, prediction
FROM fc WHERE "window" IS NOT NULL
"""

# Metrics per model cut by fold, store and category.
GROUPED_FORECAST_METRICS_SQL = BASELINE_FORECAST_CTES + """,
cuts AS (
    SELECT 'fold' AS dimension, CAST(fold AS VARCHAR) AS segment, model, units_sold, prediction FROM fc
    UNION ALL SELECT 'store_id', store_id, model, units_sold, prediction FROM fc
    UNION ALL SELECT 'category_id', category_id, model, units_sold, prediction FROM fc
)
SELECT dimension, segment, model, """ + MEASURES_SQL + """
FROM cuts WHERE units_sold IS NOT NULL GROUP BY dimension, segment, model
"""

# Accuracy by horizon day and by forecast week.
HORIZON_METRICS_SQL = BASELINE_FORECAST_CTES + """,
steps AS (
    SELECT 'day' AS granularity, model, horizon_day AS step, units_sold, prediction FROM fc
    UNION ALL
    SELECT 'week', model, CAST(floor((horizon_day - 1) / 7) + 1 AS INTEGER), units_sold, prediction FROM fc
),
m AS (SELECT granularity, model, step, """ + MEASURES_SQL + """ FROM steps WHERE units_sold IS NOT NULL GROUP BY ALL)
SELECT granularity, model, step, number_of_forecasts, mae, rmse, wape_percentage, bias_percentage FROM m
"""

# Per model, fold and date: totals and the gap after summing over series.
DAILY_FORECAST_DIAGNOSTIC_SQL = BASELINE_FORECAST_CTES + """,
t AS (
    SELECT model, fold, date, min(horizon_day) AS horizon_day,
           CAST(sum(units_sold) AS DOUBLE) AS total_actual,
           CASE WHEN count(prediction) = count(*) THEN sum(prediction) END AS total_forecast
    FROM fc WHERE units_sold IS NOT NULL GROUP BY model, fold, date
)
SELECT model, fold, date, horizon_day, total_actual, total_forecast, total_forecast - total_actual AS gap,
       CASE WHEN total_actual <> 0 THEN 100 * abs(total_forecast - total_actual) / total_actual END
           AS absolute_percentage_error
FROM t
"""

# Per model and fold: counts, missing and negative predictions, horizon and look-ahead.
FORECAST_AUDIT_SQL = BASELINE_FORECAST_CTES + """,
a AS (
    SELECT model, fold, count(*) AS forecast_rows, count(*) FILTER (WHERE prediction IS NULL) AS missing_predictions,
           count(*) FILTER (WHERE prediction < 0) AS negative_predictions,
           min(horizon_day) AS min_horizon_day, max(horizon_day) AS max_horizon_day,
           count(*) FILTER (WHERE coalesce(source_day_num, source_end_day) > training_end_day) AS lookahead_rows,
           min(coalesce(source_day_num, source_start_day)) AS min_source_day,
           max(coalesce(source_day_num, source_end_day)) AS max_source_day
    FROM fc GROUP BY model, fold
)
SELECT *, missing_predictions = 0 AND negative_predictions = 0 AND lookahead_rows = 0
          AND min_horizon_day >= 1 AND max_horizon_day <= 28 AS passed
FROM a
"""

GROUPED_CTES = BASELINE_FORECAST_CTES + """,
cuts AS (
    SELECT 'fold' AS dimension, CAST(fold AS VARCHAR) AS segment, model, units_sold, prediction FROM fc
    UNION ALL SELECT 'store_id', store_id, model, units_sold, prediction FROM fc
    UNION ALL SELECT 'category_id', category_id, model, units_sold, prediction FROM fc
),
g AS (SELECT dimension, segment, model, """ + MEASURES_SQL + """ FROM cuts WHERE units_sold IS NOT NULL GROUP BY ALL),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dimension, segment ORDER BY wape_percentage NULLS LAST, model) AS r FROM g
    ) WHERE r = 1
)
"""

# WAPE with one column per model.
METRIC_MATRIX_SQL = GROUPED_CTES + """
SELECT dimension, segment,
       max(wape_percentage) FILTER (WHERE model = 'Seasonal naive: lag 28') AS seasonal_naive_lag_28,
       max(wape_percentage) FILTER (WHERE model = 'Repeated last-week pattern') AS repeated_last_week_pattern,
       max(wape_percentage) FILTER (WHERE model = 'Recent 7-day mean') AS recent_7_day_mean,
       max(wape_percentage) FILTER (WHERE model = 'Recent 14-day mean') AS recent_14_day_mean,
       max(wape_percentage) FILTER (WHERE model = 'Recent 28-day mean') AS recent_28_day_mean
FROM g GROUP BY dimension, segment
"""

# Lowest-WAPE model per segment.
BEST_MODEL_BY_SEGMENT_SQL = GROUPED_CTES + """
SELECT dimension, segment, model, wape_percentage, mae, rmse FROM best
"""

# Spread of fold metrics per model and fold wins.
FOLD_STABILITY_SQL = GROUPED_CTES + """,
f AS (SELECT * FROM g WHERE dimension = 'fold'),
w AS (SELECT model, count(*) AS n FROM best WHERE dimension = 'fold' GROUP BY model)
SELECT f.model, count(*) AS number_of_folds, avg(mae) AS mean_mae, stddev_samp(mae) AS std_mae, min(mae) AS min_mae,
       max(mae) AS max_mae, avg(wape_percentage) AS mean_wape, stddev_samp(wape_percentage) AS std_wape,
       min(wape_percentage) AS min_wape, max(wape_percentage) AS max_wape, avg(rmse) AS mean_rmse,
       avg(bias_percentage) AS mean_bias, coalesce(any_value(w.n), 0)::BIGINT AS fold_wins
FROM f LEFT JOIN w USING (model) GROUP BY f.model
"""

# Gain over the recent 14-day mean, overall and per segment.
IMPROVEMENT_OVER_BASELINE_SQL = GROUPED_CTES + """,
pooled AS (SELECT 'all' AS dimension, 'ALL' AS segment, model, """ + MEASURES_SQL + """ FROM fc WHERE units_sold IS NOT NULL GROUP BY model),
rows AS (SELECT dimension, segment, model, wape_percentage FROM pooled UNION ALL SELECT dimension, segment, model, wape_percentage FROM g),
b AS (SELECT dimension, segment, wape_percentage AS baseline_wape FROM rows WHERE model = 'Recent 14-day mean')
SELECT r.dimension, r.segment, r.model, r.wape_percentage AS model_wape, b.baseline_wape,
       b.baseline_wape - r.wape_percentage AS improvement_points,
       CASE WHEN b.baseline_wape <> 0 THEN 100.0 * (b.baseline_wape - r.wape_percentage) / b.baseline_wape END AS improvement_percentage
FROM rows r LEFT JOIN b USING (dimension, segment) WHERE r.model <> 'Recent 14-day mean'
"""
