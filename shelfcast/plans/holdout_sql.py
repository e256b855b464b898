"""DuckDB SQL twins of the subset, submission and feed jobs, used to test them."""

from shelfcast.plans.canonical_sql import CLEAN_PANEL_CTES

_FORECASTS = ", ".join(f"F{h}" for h in range(1, 29))
_FORECAST_ORDER = ", ".join(f"F{h} ASC NULLS FIRST" for h in range(1, 29))

# ---- development subsets ------------------------------------------------------

SUBSET_CTES = CLEAN_PANEL_CTES + """,
top AS (
    SELECT store_id, coalesce(sum(units_sold), 0)::BIGINT AS total_units FROM dev GROUP BY store_id
    ORDER BY total_units DESC, store_id LIMIT 2
),
per AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, any_value(department_id) AS department_id,
           count(*) FILTER (WHERE units_sold > 0) AS non_zero_days
    FROM dev WHERE store_id IN (SELECT store_id FROM top) GROUP BY store_id, product_id
),
q AS (SELECT * FROM per WHERE non_zero_days >= 730),
active AS (
    SELECT * FROM q WHERE (SELECT count(*) FROM q) >= 50
    UNION ALL
    SELECT * FROM (SELECT * FROM per ORDER BY non_zero_days DESC, store_id, product_id LIMIT 50)
    WHERE (SELECT count(*) FROM q) < 50
)
"""

# The two stores with the most units.
TOP_STORES_SQL = SUBSET_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, store_id) AS INTEGER) AS rank, store_id, total_units FROM top
"""

# Active series of the top stores, with the fallback.
ACTIVE_SERIES_SQL = SUBSET_CTES + "SELECT store_id, product_id, category_id, department_id, non_zero_days FROM active"

# Panel rows of every saved subset, holdout excluded.
LOAD_DEVELOPMENT_SUBSET_SQL = CLEAN_PANEL_CTES + """,
k AS (
    SELECT DISTINCT subset_id, s.store_id, p.product_id, coalesce(criteria.last_day, 1913) AS last_day
    FROM dev_subsets, unnest(store_ids) AS s(store_id), unnest(product_ids) AS p(product_id)
)
SELECT k.subset_id, c.product_id, c.department_id, c.category_id, c.store_id, c.state_id, c.day_id, c.units_sold,
       c.date, c.week_id, c.sell_price, c.day_num
FROM clean c JOIN k ON c.store_id = k.store_id AND c.product_id = k.product_id WHERE c.day_num <= k.last_day
"""

# Hierarchy rows of each subset's products in all stores.
SUBSET_METADATA_SQL = CLEAN_PANEL_CTES + """,
p AS (SELECT DISTINCT subset_id, u.product_id FROM dev_subsets, unnest(product_ids) AS u(product_id)),
r AS (
    SELECT DISTINCT p.subset_id, c.product_id, c.department_id, c.category_id, c.store_id, c.state_id
    FROM p JOIN clean c USING (product_id)
)
SELECT r.*, count(DISTINCT category_id) OVER (PARTITION BY subset_id) AS n_categories,
       count(DISTINCT department_id) OVER (PARTITION BY subset_id) AS n_departments
FROM r
"""

# Consistency of each saved subset with the panel.
SUBSET_CONSISTENCY_SQL = CLEAN_PANEL_CTES + """,
prods AS (SELECT DISTINCT product_id, department_id, category_id FROM clean),
stores AS (SELECT DISTINCT store_id FROM clean),
up AS (
    SELECT subset_id, count(DISTINCT u.product_id) FILTER (WHERE u.product_id NOT IN (SELECT product_id FROM prods)) AS n
    FROM dev_subsets, unnest(product_ids) AS u(product_id) GROUP BY subset_id
),
us AS (
    SELECT subset_id, count(DISTINCT u.store_id) FILTER (WHERE u.store_id NOT IN (SELECT store_id FROM stores)) AS n
    FROM dev_subsets, unnest(store_ids) AS u(store_id) GROUP BY subset_id
),
mm AS (
    SELECT s.subset_id,
           count(*) FILTER (WHERE p.product_id IS NULL OR p.department_id IS DISTINCT FROM m.department_id
                                  OR p.category_id IS DISTINCT FROM m.category_id) AS n
    FROM dev_subsets s, unnest(s.product_metadata) AS t(m)
    LEFT JOIN prods p ON p.product_id = m.product_id
    GROUP BY s.subset_id
)
SELECT s.subset_id, CAST(len(product_ids) AS INTEGER) AS listed_products, CAST(len(store_ids) AS INTEGER) AS listed_stores,
       CAST(len(product_ids) - len(list_distinct(product_ids)) AS INTEGER) AS repeated_products,
       coalesce(up.n, 0)::BIGINT AS unknown_products, coalesce(us.n, 0)::BIGINT AS unknown_stores,
       coalesce(mm.n, 0)::BIGINT AS metadata_mismatches, criteria IS NULL AS criteria_missing
FROM dev_subsets s LEFT JOIN up USING (subset_id) LEFT JOIN us USING (subset_id) LEFT JOIN mm USING (subset_id)
"""

# ---- frozen submissions ---------------------------------------------------------

SUBMISSION_CTES = CLEAN_PANEL_CTES + """,
u AS (SELECT DISTINCT * FROM forecast_submissions),
r AS (SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY submitted_at DESC, """ + _FORECAST_ORDER + """) AS rn FROM u),
ids AS (SELECT DISTINCT store_id, product_id, category_id, product_id || '_' || store_id || '_evaluation' AS id FROM clean),
win AS (SELECT r.* EXCLUDE (rn), ids.store_id, ids.product_id, ids.category_id FROM r JOIN ids USING (id) WHERE rn = 1),
long AS (
    SELECT model, store_id, product_id, category_id, submitted_at,
           1913 + CAST(substr(h, 2) AS INTEGER) AS day_num, CASE WHEN isnan(v) THEN NULL ELSE v END AS prediction
    FROM win UNPIVOT INCLUDE NULLS (v FOR h IN (""" + _FORECASTS + """))
)
"""

# One resolved forecast per model, series and holdout day.
SUBMISSION_LONG_SQL = SUBMISSION_CTES + """
SELECT l.model, l.store_id, l.product_id, CAST(l.day_num AS INTEGER) AS day_num, CAST(c.date AS DATE) AS date,
       l.prediction, l.submitted_at
FROM long l LEFT JOIN calendar_days c ON c.d = 'd_' || l.day_num
"""

# Holdout accuracy of each submission, pooled and per category.
SUBMISSION_METRICS_SQL = SUBMISSION_CTES + """,
act AS (SELECT store_id, product_id, day_num, units_sold FROM clean WHERE day_num BETWEEN 1914 AND 1941 AND units_sold IS NOT NULL),
j AS (SELECT l.*, a.units_sold FROM long l JOIN act a USING (store_id, product_id, day_num)),
cut AS (SELECT model, 'ALL' AS segment, units_sold, prediction FROM j
        UNION ALL SELECT model, category_id, units_sold, prediction FROM j),
unm AS (SELECT model, count(DISTINCT id) AS n FROM u WHERE id NOT IN (SELECT id FROM ids) GROUP BY model),
m AS (
    SELECT model, segment, count(*) AS number_of_forecasts, CAST(sum(units_sold) AS DOUBLE) AS actual_units,
           CASE WHEN count(prediction) = count(*) THEN sum(prediction) END AS predicted_units,
           avg(units_sold) AS mean_actual,
           CASE WHEN count(prediction) = count(*) THEN avg(prediction) END AS mean_prediction,
           CASE WHEN count(prediction) = count(*) THEN avg(abs(prediction - units_sold)) END AS mae,
           CASE WHEN count(prediction) = count(*) THEN sqrt(avg((prediction - units_sold) ^ 2)) END AS rmse,
           CASE WHEN count(prediction) = count(*) AND sum(abs(units_sold)) <> 0
                THEN 100 * sum(abs(prediction - units_sold)) / sum(abs(units_sold)) END AS wape_percentage,
           CASE WHEN count(prediction) = count(*) AND sum(abs(units_sold)) <> 0
                THEN 100 * sum(prediction - units_sold) / sum(abs(units_sold)) END AS bias_percentage
    FROM cut GROUP BY model, segment
)
SELECT m.*, coalesce(unm.n, 0)::BIGINT AS unmatched_ids FROM m LEFT JOIN unm USING (model)
"""

# ---- daily feed ---------------------------------------------------------------------

FEED_CTES = CLEAN_PANEL_CTES + """,
series AS (SELECT DISTINCT store_id, product_id FROM clean),
recs AS (SELECT DISTINCT ON (record_id) * FROM daily_sales_feed),
classified AS (
    SELECT r.*, CASE WHEN s.store_id IS NULL THEN 'unknown_series'
                     WHEN r.units_sold IS NULL THEN 'null_units'
                     WHEN r.units_sold < 0 THEN 'negative_units' END AS reason
    FROM recs r LEFT JOIN series s ON s.store_id = r.store_id AND s.product_id = r.item_id
),
valid AS (SELECT * FROM classified WHERE reason IS NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, item_id, sale_date ORDER BY loaded_at DESC, record_id DESC) AS rn,
           count(*) OVER (PARTITION BY store_id, item_id, sale_date) AS records
    FROM valid
),
winners AS (
    SELECT w.store_id, w.item_id AS product_id, w.sale_date, CAST(substr(c.d, 3) AS INTEGER) AS day_num, w.units_sold,
           w.sell_price, w.loaded_at, w.record_id, w.records
    FROM ranked w LEFT JOIN calendar_days c ON CAST(c.date AS DATE) = w.sale_date WHERE rn = 1
)
"""

# Rejected feed records with one reason.
FEED_QUARANTINE_SQL = FEED_CTES + """
SELECT record_id, reason, store_id, item_id, sale_date, units_sold, loaded_at FROM classified WHERE reason IS NOT NULL
"""

# Latest valid record per store, item and sale day.
FEED_STREAM_INGEST_SQL = FEED_CTES + "SELECT * FROM winners"

# On-time store-day totals.
FEED_STREAM_DAILY_TOTALS_SQL = FEED_CTES.replace(
    "valid AS (SELECT * FROM classified WHERE reason IS NULL)",
    "valid AS (SELECT * FROM classified WHERE reason IS NULL"
    " AND epoch_us(loaded_at) < epoch_us(CAST(sale_date AS TIMESTAMP)) + CAST(3 AS BIGINT) * 86400 * 1000000)",
) + """
SELECT store_id, sale_date, sum(units_sold)::BIGINT AS total_units, count(DISTINCT product_id) AS series_reported,
       max(loaded_at) AS last_loaded_at
FROM winners GROUP BY store_id, sale_date
"""

# Freshness per sale day.
FEED_LATE_ARRIVALS_SQL = """
WITH recs AS (
    SELECT DISTINCT ON (record_id) *,
           (epoch_us(loaded_at) - epoch_us(CAST(sale_date AS TIMESTAMP))) / 3.6e9 AS delay_hours
    FROM daily_sales_feed
),
k AS (SELECT sale_date, store_id, item_id, count(*) AS n FROM recs GROUP BY ALL)
SELECT sale_date, count(*) AS records,
       (SELECT count(*) FROM k WHERE k.sale_date = r.sale_date) AS keys,
       count(*) FILTER (WHERE delay_hours >= 48) AS late_records,
       (SELECT count(*) FROM k WHERE k.sale_date = r.sale_date AND n > 1) AS corrected_keys,
       max(delay_hours) AS max_delay_hours, quantile_cont(delay_hours, 0.5) AS median_delay_hours
FROM recs r GROUP BY sale_date
"""

# Price changes of feed days after 1941 against the previous known day.
FEED_PRICE_CHANGES_SQL = FEED_CTES + """,
p AS (
    SELECT w.store_id, w.product_id, w.sale_date, w.sell_price,
           CASE WHEN f.product_id IS NOT NULL THEN f.sell_price ELSE c.sell_price END AS previous_price
    FROM winners w
    LEFT JOIN winners f ON f.store_id = w.store_id AND f.product_id = w.product_id AND f.sale_date = w.sale_date - 1
    LEFT JOIN clean c ON c.store_id = w.store_id AND c.product_id = w.product_id AND c.day_num = 1941 AND c.date = w.sale_date - 1
    WHERE w.day_num > 1941
)
SELECT store_id, product_id, sale_date, previous_price, sell_price,
       CASE WHEN previous_price <> 0 THEN 100.0 * (sell_price - previous_price) / previous_price END AS change_percentage
FROM p WHERE sell_price IS NOT NULL AND previous_price IS NOT NULL AND sell_price <> previous_price
"""

# The clean panel merged with the resolved feed.
FEED_UPSERT_PANEL_SQL = FEED_CTES + """,
h AS (SELECT DISTINCT store_id, product_id, department_id, category_id, state_id FROM clean)
SELECT coalesce(c.product_id, w.product_id) AS product_id, coalesce(c.department_id, h.department_id) AS department_id,
       coalesce(c.category_id, h.category_id) AS category_id, coalesce(c.store_id, w.store_id) AS store_id,
       coalesce(c.state_id, h.state_id) AS state_id, coalesce(c.day_id, cal.d) AS day_id,
       CASE WHEN w.store_id IS NOT NULL THEN w.units_sold ELSE c.units_sold END AS units_sold,
       coalesce(c.date, CAST(cal.date AS DATE)) AS date, coalesce(c.week_id, cal.wm_yr_wk) AS week_id,
       CASE WHEN c.store_id IS NOT NULL THEN c.sell_price ELSE w.sell_price END AS sell_price,
       coalesce(c.day_num, w.day_num) AS day_num,
       CASE WHEN w.store_id IS NULL THEN 'kept' WHEN c.store_id IS NOT NULL THEN 'updated' ELSE 'inserted' END AS action
FROM clean c
FULL OUTER JOIN winners w ON c.store_id = w.store_id AND c.product_id = w.product_id AND c.day_num = w.day_num
LEFT JOIN h ON h.store_id = coalesce(c.store_id, w.store_id) AND h.product_id = coalesce(c.product_id, w.product_id)
LEFT JOIN calendar_days cal ON cal.d = 'd_' || coalesce(c.day_num, w.day_num)
"""

# Holdout actuals in the submission layout.
LONG_TO_WIDE_SQL = CLEAN_PANEL_CTES + """,
h AS (SELECT product_id || '_' || store_id || '_evaluation' AS id, day_num, units_sold FROM clean WHERE day_num BETWEEN 1914 AND 1941)
SELECT id, """ + ", ".join(
    f"CAST(max(units_sold) FILTER (WHERE day_num = {d}) AS INTEGER) AS d_{d}" for d in range(1914, 1942)
) + """
FROM h GROUP BY id
"""

# Acceptance gates of each frozen submission against the recent 14-day mean.
HOLDOUT_ACCEPTANCE_SQL = SUBMISSION_CTES.replace(
    "CASE WHEN isnan(v) THEN NULL ELSE v END AS prediction",
    "v AS raw",
) + """,
act AS (SELECT store_id, product_id, day_num, units_sold FROM clean WHERE day_num BETWEEN 1914 AND 1941 AND units_sold IS NOT NULL),
base AS (SELECT store_id, product_id, avg(units_sold) AS baseline FROM clean WHERE day_num BETWEEN 1900 AND 1913 GROUP BY ALL),
cov AS (SELECT DISTINCT model, store_id, product_id FROM long),
sc AS (
    SELECT c.model, a.*, l.raw, l.model IS NOT NULL AS has, b.baseline
    FROM cov c JOIN act a USING (store_id, product_id)
    LEFT JOIN long l ON l.model = c.model AND l.store_id = a.store_id AND l.product_id = a.product_id AND l.day_num = a.day_num
    LEFT JOIN base b ON b.store_id = a.store_id AND b.product_id = a.product_id
),
ok AS (SELECT * FROM sc WHERE raw IS NOT NULL AND isfinite(raw)),
mm AS (
    SELECT model,
           CASE WHEN sum(abs(units_sold)) <> 0 THEN 100 * sum(abs(raw - units_sold)) / sum(abs(units_sold)) END AS m_wape,
           avg(abs(raw - units_sold)) AS m_mae, sqrt(avg((raw - units_sold) ^ 2)) AS m_rmse,
           CASE WHEN sum(abs(units_sold)) <> 0 THEN 100 * sum(raw - units_sold) / sum(abs(units_sold)) END AS m_bias,
           CASE WHEN count(baseline) = count(*) AND sum(abs(units_sold)) <> 0
                THEN 100 * sum(abs(baseline - units_sold)) / sum(abs(units_sold)) END AS b_wape,
           CASE WHEN count(baseline) = count(*) THEN avg(abs(baseline - units_sold)) END AS b_mae,
           CASE WHEN count(baseline) = count(*) THEN sqrt(avg((baseline - units_sold) ^ 2)) END AS b_rmse
    FROM ok GROUP BY model
),
cnt AS (
    SELECT model, count(*) FILTER (WHERE has AND (raw IS NULL OR NOT isfinite(raw) OR raw < 0)) AS bad,
           count(*) FILTER (WHERE NOT has) AS missing
    FROM sc GROUP BY model
),
x AS (SELECT * FROM cnt LEFT JOIN mm USING (model))
SELECT model, 'wape_below_baseline' AS gate, m_wape AS value, b_wape AS threshold, coalesce(m_wape < b_wape, false) AS passed FROM x
UNION ALL SELECT model, 'mae_below_baseline', m_mae, b_mae, coalesce(m_mae < b_mae, false) FROM x
UNION ALL SELECT model, 'rmse_below_baseline', m_rmse, b_rmse, coalesce(m_rmse < b_rmse, false) FROM x
UNION ALL SELECT model, 'abs_bias_below_5', abs(m_bias), 5.0, coalesce(abs(m_bias) < 5, false) FROM x
UNION ALL SELECT model, 'finite_non_negative', CAST(bad AS DOUBLE), 0.0, bad = 0 FROM x
UNION ALL SELECT model, 'complete', CAST(missing AS DOUBLE), 0.0, missing = 0 FROM x
"""

# Category-balanced product selection from the active series.
SELECT_DEVELOPMENT_SUBSET_SQL = SUBSET_CTES + """,
cats AS (SELECT category_id, count(*) AS c FROM active GROUP BY category_id),
visit AS (
    SELECT category_id, row_number() OVER (ORDER BY c DESC, category_id) AS v,
           greatest(1, floor(50 * c / sum(c) OVER ())) AS quota
    FROM cats
),
ranked AS (
    SELECT a.*, vi.v, vi.quota,
           row_number() OVER (PARTITION BY a.category_id ORDER BY a.non_zero_days DESC, a.store_id, a.product_id) AS rn
    FROM active a JOIN visit vi USING (category_id)
),
firstpos AS (SELECT product_id, min(v) AS v, arg_min(rn, (v, rn)) AS rn FROM ranked WHERE rn <= quota GROUP BY product_id),
listed AS (
    SELECT product_id, v, rn, row_number() OVER (ORDER BY v, rn) AS o FROM firstpos QUALIFY o <= 50
),
remaining AS (
    SELECT product_id, row_number() OVER (ORDER BY non_zero_days DESC, store_id, product_id) AS o
    FROM active WHERE product_id NOT IN (SELECT product_id FROM listed)
),
pad AS (
    SELECT product_id, min(o) AS o FROM remaining WHERE o <= 50 - (SELECT count(*) FROM listed) GROUP BY product_id
),
chosen AS (SELECT product_id, 0 AS part, o FROM listed UNION ALL SELECT product_id, 1, o FROM pad),
meta AS (SELECT product_id, any_value(department_id) AS department_id, any_value(category_id) AS category_id FROM active GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY part, o) AS INTEGER) AS selection_order, c.product_id, m.department_id, m.category_id,
       (SELECT list(store_id ORDER BY total_units DESC, store_id) FROM top) AS store_ids
FROM chosen c JOIN meta m USING (product_id)
"""
