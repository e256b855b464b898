"""DuckDB SQL twins of the ingest and data-quality jobs, used to test them."""

from shelfcast.plans.canonical_sql import CLEAN_PANEL_CTES

# The raw panel as the export gives it: every wide row, inner join to the
# calendar, left join to every price row (NaN as NULL).
RAW_PANEL_CTES = """
WITH raw_long AS (
    FROM sales_wide UNPIVOT INCLUDE NULLS (units_sold FOR day_id IN (COLUMNS('^d_[0-9]+$')))
),
raw AS (
    SELECT l.item_id AS product_id, l.dept_id AS department_id, l.cat_id AS category_id,
           l.store_id, l.state_id, l.day_id, CAST(l.units_sold AS INTEGER) AS units_sold,
           CAST(c.date AS DATE) AS date, c.wm_yr_wk AS week_id,
           CASE WHEN isnan(p.sell_price) THEN NULL ELSE p.sell_price END AS sell_price,
           CAST(substr(l.day_id, 3) AS INTEGER) AS day_num
    FROM raw_long l
    JOIN calendar_days c ON l.day_id = c.d
    LEFT JOIN sell_prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
)
"""

# Rows of the raw panel.
BUILD_CANONICAL_PANEL_SQL = RAW_PANEL_CTES + "SELECT * FROM raw"

# Rows of the clean panel.
CLEAN_CANONICAL_PANEL_SQL = CLEAN_PANEL_CTES + "SELECT * FROM clean"

# The three canonical checks on the raw panel.
VALIDATE_CANONICAL_SQL = RAW_PANEL_CTES + """,
k AS (SELECT date, store_id, product_id, count(*) AS n FROM raw GROUP BY ALL)
SELECT 'missing_columns' AS check_name, 0::BIGINT AS violations, true AS passed
UNION ALL SELECT 'negative_units', count(*)::BIGINT, count(*) = 0 FROM raw WHERE units_sold < 0
UNION ALL SELECT 'duplicate_keys', count(*)::BIGINT, count(*) = 0 FROM k WHERE n > 1
"""

# One long row per wide row and day column.
WIDE_TO_LONG_SQL = """
SELECT item_id AS product_id, dept_id AS department_id, cat_id AS category_id, store_id, state_id,
       day_id, CAST(units_sold AS INTEGER) AS units_sold
FROM sales_wide UNPIVOT INCLUDE NULLS (units_sold FOR day_id IN (COLUMNS('^d_[0-9]+$')))
"""

# Day numbers and dates of the calendar.
DAY_NUMBER_PARSE_SQL = """
SELECT d, CAST(substr(d, 3) AS INTEGER) AS day_num, CAST(date AS DATE) AS date FROM calendar_days
"""

# Rows kept and cut by the holdout boundary.
HOLDOUT_GUARD_SQL = CLEAN_PANEL_CTES + """
SELECT count(*) FILTER (WHERE day_num <= 1913) AS development_rows,
       count(*) FILTER (WHERE day_num > 1913) AS holdout_rows,
       max(day_num) FILTER (WHERE day_num <= 1913) AS max_development_day,
       true AS passed
FROM clean
"""

# Development calendar summary.
CALENDAR_CONTEXT_SQL = """
SELECT count(*) AS days, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       count(*) FILTER (WHERE event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL) AS event_days,
       count(*) FILTER (WHERE event_name_1 IS NOT NULL AND event_name_2 IS NOT NULL) AS days_with_two_events,
       count(*) FILTER (WHERE snap_CA = 1) AS snap_CA_days,
       count(*) FILTER (WHERE snap_TX = 1) AS snap_TX_days,
       count(*) FILTER (WHERE snap_WI = 1) AS snap_WI_days
FROM calendar_days WHERE CAST(substr(d, 3) AS INTEGER) <= 1913
"""

# Shape and distinct counts of the development panel.
PANEL_OVERVIEW_SQL = CLEAN_PANEL_CTES + """
SELECT count(*) AS row_count, 11 AS column_count, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS distinct_days, count(DISTINCT store_id) AS stores,
       count(DISTINCT product_id) AS products, count(DISTINCT (store_id, product_id)) AS series,
       count(DISTINCT category_id) AS categories, count(DISTINCT department_id) AS departments
FROM dev
"""

# Every raw row of a repeated (date, store, product) key.
DUPLICATE_KEYS_SQL = RAW_PANEL_CTES + """,
k AS (SELECT date, store_id, product_id, count(*) AS key_rows FROM raw GROUP BY ALL HAVING count(*) > 1)
SELECT r.date, r.store_id, r.product_id, r.units_sold, r.sell_price, k.key_rows,
       (SELECT count(*) FROM k) AS repeated_keys
FROM raw r JOIN k USING (date, store_id, product_id)
"""

# Missing cells per column and over the critical columns.
NULL_PROFILE_SQL = CLEAN_PANEL_CTES + """,
n AS (
    SELECT count(*) AS rows,
           count(*) - count(product_id) AS product_id, count(*) - count(department_id) AS department_id,
           count(*) - count(category_id) AS category_id, count(*) - count(store_id) AS store_id,
           count(*) - count(state_id) AS state_id, count(*) - count(day_id) AS day_id,
           count(*) - count(units_sold) AS units_sold, count(*) - count(date) AS date,
           count(*) - count(week_id) AS week_id, count(*) - count(sell_price) AS sell_price,
           count(*) - count(day_num) AS day_num
    FROM dev
),
u AS (
    UNPIVOT (SELECT * EXCLUDE (rows) FROM n) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, missing_count, 100.0 * missing_count / (SELECT rows FROM n) AS missing_percentage,
       column_name <> 'sell_price' AS critical
FROM u
UNION ALL
SELECT 'critical_total', sum(missing_count), 100.0 * sum(missing_count) / (10 * (SELECT rows FROM n)), true
FROM u WHERE column_name <> 'sell_price'
"""

# Price-less rows split into positive and zero sales.
MISSING_PRICE_BY_SALES_SQL = CLEAN_PANEL_CTES + """,
m AS (SELECT * FROM dev WHERE sell_price IS NULL AND units_sold IS NOT NULL),
g AS (SELECT * FROM (VALUES ('positive_sales'), ('zero_sales')) t(sales_group)),
a AS (
    SELECT CASE WHEN units_sold > 0 THEN 'positive_sales' ELSE 'zero_sales' END AS sales_group,
           count(*) AS rows, sum(units_sold) AS units, count(DISTINCT product_id) AS products,
           count(DISTINCT store_id) AS stores
    FROM m GROUP BY 1
)
SELECT g.sales_group, coalesce(rows, 0)::BIGINT AS rows, coalesce(units, 0)::BIGINT AS units,
       coalesce(products, 0)::BIGINT AS products, coalesce(stores, 0)::BIGINT AS stores,
       CASE WHEN (SELECT count(*) FROM m) > 0 THEN 100.0 * coalesce(rows, 0) / (SELECT count(*) FROM m) END AS share_percentage
FROM g LEFT JOIN a USING (sales_group)
"""

# Rows that sold without a price.
POSITIVE_MISSING_PRICE_ROWS_SQL = CLEAN_PANEL_CTES + """
SELECT store_id, product_id, date, day_num, week_id, units_sold FROM dev WHERE sell_price IS NULL AND units_sold > 0
"""

# First and last positive-sale date per series.
ACTIVE_WINDOW_SQL = CLEAN_PANEL_CTES + """
SELECT store_id, product_id, min(date) AS first_positive_sale, max(date) AS last_positive_sale,
       count(*) AS positive_days
FROM dev WHERE units_sold > 0 GROUP BY store_id, product_id
"""

# Missing prices against the selling window.
MISSING_PRICE_TIMING_SQL = CLEAN_PANEL_CTES + """,
w AS (SELECT store_id, product_id, min(date) AS lo, max(date) AS hi FROM dev WHERE units_sold > 0 GROUP BY ALL),
m AS (
    SELECT CASE WHEN w.lo IS NULL THEN 'Never recorded positive sales'
                WHEN d.date < w.lo THEN 'Before first recorded sale'
                WHEN d.date > w.hi THEN 'After last recorded sale'
                ELSE 'Between first and last recorded sale' END AS price_missing_period
    FROM dev d LEFT JOIN w USING (store_id, product_id) WHERE d.sell_price IS NULL
)
SELECT price_missing_period, count(*) AS row_count, 100.0 * count(*) / (SELECT count(*) FROM m) AS percentage
FROM m GROUP BY 1
"""

# Impossible values before cleaning, development days.
NUMERIC_VALIDITY_SQL = RAW_PANEL_CTES + """,
r AS (SELECT * FROM raw WHERE day_num <= 1913)
SELECT 'negative_units' AS check_name, count(*) FILTER (WHERE units_sold < 0) AS value_count FROM r
UNION ALL SELECT 'non_finite_units', count(*) FILTER (WHERE units_sold IS NULL) FROM r
UNION ALL SELECT 'non_positive_prices', count(*) FILTER (WHERE sell_price <= 0 AND isfinite(sell_price)) FROM r
UNION ALL SELECT 'infinite_prices', count(*) FILTER (WHERE isinf(sell_price)) FROM r
"""

# Dates of the span with no panel row.
MISSING_DATES_SQL = CLEAN_PANEL_CTES + """,
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM dev)
SELECT date FROM s WHERE date NOT IN (SELECT DISTINCT date FROM dev)
"""

# Coverage per series.
SERIES_COVERAGE_SQL = CLEAN_PANEL_CTES + """,
g AS (SELECT datediff('day', min(date), max(date)) + 1 AS span, count(*) AS rows FROM dev),
s AS (
    SELECT store_id, product_id, count(DISTINCT date) AS observed_days, min(date) AS first_date, max(date) AS last_date
    FROM dev GROUP BY ALL
)
SELECT store_id, product_id, observed_days, first_date, last_date, g.span - observed_days AS missing_days,
       g.span = observed_days AS complete,
       g.rows = (SELECT count(*) FROM s) * g.span AS grid_complete
FROM s, g
"""

# Join-key checks on the stored inputs.
JOIN_KEY_CHECK_SQL = """
WITH d AS (SELECT column_name AS d FROM (DESCRIBE sales_wide) WHERE regexp_matches(column_name, '^d_[0-9]+$')),
v AS (
SELECT 'calendar_day_unique' AS check_name,
       (SELECT count(*) FROM (SELECT d FROM calendar_days GROUP BY d HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'price_key_unique',
       (SELECT count(*) FROM (SELECT 1 FROM sell_prices GROUP BY store_id, item_id, wm_yr_wk HAVING count(*) > 1))::BIGINT
UNION ALL
SELECT 'sales_days_in_calendar', (SELECT count(*) FROM d WHERE d NOT IN (SELECT d FROM calendar_days))::BIGINT
)
SELECT check_name, violations, violations = 0 AS passed FROM v
"""


# ---- demand -----------------------------------------------------------------

# Zero and positive days; the denominator counts NULL units too.
ZERO_SALES_SHARE_SQL = CLEAN_PANEL_CTES + """
SELECT 'Zero sales' AS sales_status, count(*) FILTER (WHERE units_sold = 0) AS row_count,
       100.0 * count(*) FILTER (WHERE units_sold = 0) / count(*) AS percentage FROM dev
UNION ALL
SELECT 'Positive sales', count(*) FILTER (WHERE units_sold > 0),
       100.0 * count(*) FILTER (WHERE units_sold > 0) / count(*) FROM dev
"""

# Summary statistics of non-NULL units.
DESCRIBE_UNITS_SQL = CLEAN_PANEL_CTES + """
SELECT count(units_sold) AS count, avg(units_sold) AS mean, stddev_samp(units_sold) AS std,
       min(units_sold) AS min, max(units_sold) AS max,
       quantile_cont(units_sold, 0.25) AS p25, quantile_cont(units_sold, 0.5) AS p50,
       quantile_cont(units_sold, 0.75) AS p75, quantile_cont(units_sold, 0.9) AS p90,
       quantile_cont(units_sold, 0.95) AS p95, quantile_cont(units_sold, 0.99) AS p99,
       CASE WHEN count(units_sold) >= 3 AND var_pop(units_sold) > 0 THEN skewness(units_sold) END AS skewness
FROM dev
"""

# Fifty equal-width bins for all units, units up to p99 and log1p(units).
UNIT_HISTOGRAM_SQL = CLEAN_PANEL_CTES + """,
u AS (SELECT CAST(units_sold AS DOUBLE) AS x FROM dev WHERE units_sold IS NOT NULL),
p AS (SELECT quantile_cont(x, 0.99) AS p99 FROM u),
v AS (
    SELECT 'all' AS variant, x FROM u
    UNION ALL SELECT 'capped', x FROM u, p WHERE x <= p99
    UNION ALL SELECT 'log1p', ln(1 + x) FROM u
),
b AS (SELECT variant, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS width FROM v GROUP BY variant),
c AS (
    SELECT v.variant,
           CASE WHEN b.width = 0 THEN 1 ELSE least(CAST(floor((v.x - b.lo) / b.width) AS INTEGER) + 1, 50) END AS bin,
           count(*) AS n
    FROM v JOIN b USING (variant) GROUP BY ALL
),
g AS (SELECT b.*, CAST(r.i AS INTEGER) AS bin FROM b, range(1, 51) r(i))
SELECT g.variant, g.bin, g.lo + (g.bin - 1) * g.width AS bin_start, g.lo + g.bin * g.width AS bin_end,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c USING (variant, bin)
"""

# Rows at or above the 99th percentile.
DEMAND_TAIL_SQL = CLEAN_PANEL_CTES + """,
t AS (SELECT quantile_cont(units_sold, 0.99) AS threshold FROM dev)
SELECT t.threshold, count(*) FILTER (WHERE units_sold >= t.threshold) AS tail_rows,
       100.0 * count(*) FILTER (WHERE units_sold >= t.threshold) / count(*) AS row_percentage,
       100.0 * sum(units_sold) FILTER (WHERE units_sold >= t.threshold) / sum(units_sold) AS unit_share_percentage
FROM dev, t GROUP BY t.threshold
"""

# The ten largest single-day sales.
TOP_DEMAND_DAYS_SQL = CLEAN_PANEL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, date, store_id, product_id) AS INTEGER) AS rank,
       date, store_id, product_id, category_id, units_sold, sell_price
FROM dev WHERE units_sold IS NOT NULL
ORDER BY units_sold DESC, date, store_id, product_id LIMIT 10
"""

# Series making up the tail.
TAIL_BY_SERIES_SQL = CLEAN_PANEL_CTES + """,
t AS (SELECT quantile_cont(units_sold, 0.99) AS threshold FROM dev),
r AS (SELECT d.* FROM dev d, t WHERE d.units_sold >= t.threshold)
SELECT store_id, product_id, count(*) AS high_demand_days, sum(units_sold)::BIGINT AS total_units_in_tail,
       max(units_sold) AS maximum_daily_sales,
       100.0 * count(*) / (SELECT count(*) FROM r) AS percentage_of_tail_days,
       100.0 * sum(units_sold) / (SELECT sum(units_sold) FROM r) AS percentage_of_tail_units
FROM r GROUP BY store_id, product_id
"""

# Per-series demand profile.
SERIES_PROFILE_SQL = CLEAN_PANEL_CTES + """,
s AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, sum(units_sold)::BIGINT AS total_units_sold,
           avg(units_sold) AS mean_daily_sales, quantile_cont(units_sold, 0.5) AS median_daily_sales,
           stddev_samp(units_sold) AS standard_deviation, count(*) FILTER (WHERE units_sold = 0) AS zero_sales_days,
           max(units_sold) AS maximum_daily_sales, count(DISTINCT date) AS observed_days
    FROM dev GROUP BY store_id, product_id
)
SELECT *, 100.0 * zero_sales_days / observed_days AS zero_sales_percentage,
       CASE WHEN mean_daily_sales <> 0 THEN standard_deviation / mean_daily_sales END AS coefficient_of_variation
FROM s
"""

# Demand classes by ADI and CV squared.
DEMAND_CLASSIFICATION_SQL = CLEAN_PANEL_CTES + """,
s AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, count(*) AS observed_days,
           count(*) FILTER (WHERE units_sold > 0) AS positive_days,
           avg(units_sold) FILTER (WHERE units_sold > 0) AS m,
           stddev_samp(units_sold) FILTER (WHERE units_sold > 0) AS sd
    FROM dev WHERE units_sold IS NOT NULL GROUP BY store_id, product_id
),
c AS (
    SELECT *, CASE WHEN positive_days = 0 THEN 'inf'::DOUBLE ELSE observed_days / positive_days END AS adi,
           CASE WHEN positive_days >= 2 THEN (sd / m) * (sd / m) END AS cv2
    FROM s
)
SELECT store_id, product_id, category_id, observed_days, positive_days, adi, cv2,
       CASE WHEN cv2 IS NULL THEN 'Unclassified'
            WHEN adi >= 1.32 AND cv2 >= 0.49 THEN 'Lumpy'
            WHEN adi >= 1.32 THEN 'Intermittent'
            WHEN cv2 >= 0.49 THEN 'Erratic' ELSE 'Smooth' END AS demand_pattern
FROM c
"""

# Series per class.
PATTERN_MIX_SQL = DEMAND_CLASSIFICATION_SQL.replace(
    "SELECT store_id, product_id, category_id, observed_days, positive_days, adi, cv2,\n       CASE WHEN cv2 IS NULL",
    "SELECT demand_pattern, count(*) AS series_count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM (\n"
    "SELECT store_id, product_id, category_id, observed_days, positive_days, adi, cv2,\n       CASE WHEN cv2 IS NULL",
) + ") GROUP BY demand_pattern"

# Intermittent and lumpy series, hardest first.
DIFFICULT_SERIES_SQL = "SELECT row_number() OVER (ORDER BY demand_pattern, adi DESC, cv2 DESC, store_id, product_id) AS order_rank, store_id, product_id, category_id, adi, cv2, demand_pattern FROM (" + DEMAND_CLASSIFICATION_SQL + ") WHERE demand_pattern IN ('Intermittent', 'Lumpy')"

# Classes by store and by category, zero-filled.
PATTERN_CROSSTAB_SQL = """
WITH k AS (""" + DEMAND_CLASSIFICATION_SQL + """),
known AS (SELECT * FROM k WHERE demand_pattern IN ('Smooth', 'Erratic', 'Intermittent', 'Lumpy')),
cut AS (
    SELECT 'store_id' AS dimension, store_id AS group_value, demand_pattern FROM known
    UNION ALL SELECT 'category_id', category_id, demand_pattern FROM known
),
grp AS (SELECT DISTINCT dimension, group_value FROM cut),
pat AS (SELECT * FROM (VALUES ('Smooth'), ('Erratic'), ('Intermittent'), ('Lumpy')) t(demand_pattern)),
cnt AS (SELECT dimension, group_value, demand_pattern, count(*) AS n FROM cut GROUP BY ALL)
SELECT g.dimension, g.group_value, p.demand_pattern, coalesce(c.n, 0)::BIGINT AS series_count,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.dimension, g.group_value) AS row_percentage
FROM grp g CROSS JOIN pat p LEFT JOIN cnt c USING (dimension, group_value, demand_pattern)
"""


# ---- seasonality --------------------------------------------------------------

DAILY_TOTALS_CTES = CLEAN_PANEL_CTES + """,
st AS (SELECT store_id AS scope, date, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold FROM dev GROUP BY ALL),
tot AS (
    SELECT 'ALL' AS scope, date, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold FROM dev GROUP BY date
    UNION ALL SELECT * FROM st
),
daily AS (
    SELECT scope, date, total_units_sold,
           CASE WHEN count(*) OVER w7 = 7 THEN avg(total_units_sold) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(*) OVER w28 = 28 THEN avg(total_units_sold) OVER w28 END AS rolling_mean_28
    FROM tot
    WINDOW w7 AS (PARTITION BY scope ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w28 AS (PARTITION BY scope ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
),
alld AS (SELECT * FROM daily WHERE scope = 'ALL'),
stored AS (SELECT scope AS store_id, date, total_units_sold, rolling_mean_28 FROM daily WHERE scope <> 'ALL')
"""

# Units per date overall and per store with trailing means.
DAILY_TOTALS_SQL = DAILY_TOTALS_CTES + "SELECT * FROM daily"

# Fifteen lowest and highest total days.
EXTREME_DAYS_SQL = DAILY_TOTALS_CTES + """,
lo AS (SELECT 'lowest' AS extreme, CAST(row_number() OVER (ORDER BY total_units_sold, date) AS INTEGER) AS rank, date, total_units_sold FROM alld),
hi AS (SELECT 'highest' AS extreme, CAST(row_number() OVER (ORDER BY total_units_sold DESC, date) AS INTEGER) AS rank, date, total_units_sold FROM alld),
b AS (SELECT * FROM lo WHERE rank <= 15 UNION ALL SELECT * FROM hi WHERE rank <= 15)
SELECT extreme, rank, date, strftime(date, '%A') AS day_of_week, strftime(date, '%m-%d') AS month_day, total_units_sold,
       (SELECT count(*) FROM alld WHERE total_units_sold = 0) AS zero_total_days
FROM b
"""

# Weekday statistics and index.
WEEKDAY_INDEX_SQL = DAILY_TOTALS_CTES + """
SELECT strftime(date, '%A') AS day_of_week, count(*) AS number_of_days, avg(total_units_sold) AS mean_daily_sales,
       quantile_cont(total_units_sold, 0.5) AS median_daily_sales, stddev_samp(total_units_sold) AS standard_deviation,
       min(total_units_sold) AS minimum_daily_sales, max(total_units_sold) AS maximum_daily_sales,
       100.0 * avg(total_units_sold) / (SELECT avg(total_units_sold) FROM alld) AS demand_index
FROM alld GROUP BY 1
"""

# Weekday index per category against the category's own mean.
WEEKDAY_INDEX_BY_CATEGORY_SQL = CLEAN_PANEL_CTES + """,
c AS (SELECT category_id, date, coalesce(sum(units_sold), 0) AS t FROM dev GROUP BY ALL)
SELECT category_id, strftime(date, '%A') AS day_of_week, avg(t) AS mean_daily_sales,
       100.0 * avg(t) / any_value(m) AS demand_index
FROM (SELECT *, avg(t) OVER (PARTITION BY category_id) AS m FROM c) GROUP BY 1, 2
"""

# Calendar-month statistics and index.
MONTH_INDEX_SQL = DAILY_TOTALS_CTES + """
SELECT CAST(month(date) AS INTEGER) AS month, any_value(strftime(date, '%B')) AS month_name, count(*) AS number_of_days,
       avg(total_units_sold) AS mean_daily_sales, quantile_cont(total_units_sold, 0.5) AS median_daily_sales,
       stddev_samp(total_units_sold) AS standard_deviation,
       100.0 * avg(total_units_sold) / (SELECT avg(total_units_sold) FROM alld) AS demand_index
FROM alld GROUP BY 1
"""

# Month index within complete years.
YEAR_MONTH_INDEX_SQL = DAILY_TOTALS_CTES + """,
y AS (
    SELECT year(date) AS year, count(DISTINCT date) AS days, avg(total_units_sold) AS ym FROM alld GROUP BY 1
    HAVING count(DISTINCT date) = datediff('day', make_date(year(date)::BIGINT, 1, 1), make_date(year(date)::BIGINT, 12, 31)) + 1
)
SELECT CAST(year(a.date) AS INTEGER) AS year, CAST(month(a.date) AS INTEGER) AS month, avg(a.total_units_sold) AS mean_daily_sales,
       100.0 * avg(a.total_units_sold) / any_value(y.ym) AS demand_index
FROM alld a JOIN y ON year(a.date) = y.year GROUP BY 1, 2
"""

# Per-store statistics of daily totals.
STORE_SUMMARY_SQL = DAILY_TOTALS_CTES + """
SELECT store_id, count(*) AS number_of_days, sum(total_units_sold)::BIGINT AS total_units_sold,
       avg(total_units_sold) AS mean_daily_sales, quantile_cont(total_units_sold, 0.5) AS median_daily_sales,
       stddev_samp(total_units_sold) AS standard_deviation, min(total_units_sold) AS minimum_daily_sales,
       max(total_units_sold) AS maximum_daily_sales,
       100.0 * sum(total_units_sold) / (SELECT sum(total_units_sold) FROM stored) AS share_of_total_units
FROM stored GROUP BY store_id
"""

# Pairwise store correlations on daily totals and 28-day means.
STORE_CORRELATION_SQL = DAILY_TOTALS_CTES + """,
p AS (
    SELECT a.store_id AS store_a, b.store_id AS store_b, CAST(a.total_units_sold AS DOUBLE) AS x, CAST(b.total_units_sold AS DOUBLE) AS y,
           a.rolling_mean_28 AS rx, b.rolling_mean_28 AS ry
    FROM stored a JOIN stored b ON a.date = b.date AND a.store_id < b.store_id
)
SELECT store_a, store_b, count(*) AS common_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation_daily,
       CASE WHEN count(rx + ry) >= 2 AND var_pop(rx) FILTER (WHERE ry IS NOT NULL) > 0
                 AND var_pop(ry) FILTER (WHERE rx IS NOT NULL) > 0 THEN corr(ry, rx) END AS correlation_rolling_28
FROM p GROUP BY ALL
"""

# Pairwise correlation of weekday-adjusted residuals.
WEEKDAY_ADJUSTED_CORRELATION_SQL = DAILY_TOTALS_CTES + """,
r AS (
    SELECT store_id, date,
           total_units_sold - avg(total_units_sold) OVER (PARTITION BY store_id, strftime(date, '%A')) AS res
    FROM stored
),
p AS (SELECT a.store_id AS store_a, b.store_id AS store_b, a.res AS x, b.res AS y
      FROM r a JOIN r b ON a.date = b.date AND a.store_id < b.store_id)
SELECT store_a, store_b, count(*) AS common_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS correlation
FROM p GROUP BY ALL
"""

LAG_CORRELATION_CTES = CLEAN_PANEL_CTES + """,
l AS (
    SELECT d.store_id, d.product_id, d.category_id, k.lag, CAST(d.units_sold AS DOUBLE) AS y,
           CAST(lag(d.units_sold, k.lag) OVER (PARTITION BY d.store_id, d.product_id, k.lag ORDER BY d.day_num) AS DOUBLE) AS x
    FROM dev d CROSS JOIN (VALUES (1), (7), (14), (28), (35), (42), (49), (56)) k(lag)
),
lagc AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, CAST(lag AS INTEGER) AS lag,
           count(x + y) AS pairs,
           CASE WHEN count(x + y) >= 2 AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
                     AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(y, x) END AS correlation
    FROM l GROUP BY store_id, product_id, lag
),
rl AS (
    SELECT d.store_id, d.product_id, d.category_id, k.n AS "window", CAST(d.units_sold AS DOUBLE) AS y,
           CASE WHEN count(d.units_sold) OVER w = k.n THEN avg(d.units_sold) OVER w END AS x
    FROM dev d CROSS JOIN (VALUES (7), (14), (28)) k(n)
    WINDOW w AS (PARTITION BY d.store_id, d.product_id, k.n ORDER BY d.day_num
                 ROWS BETWEEN 27 + k.n PRECEDING AND 28 PRECEDING)
),
rollc AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, CAST("window" AS INTEGER) AS "window",
           count(x + y) AS pairs,
           CASE WHEN count(x + y) >= 2 AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
                     AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(y, x) END AS correlation
    FROM rl GROUP BY store_id, product_id, "window"
)
"""

# Per-series lag correlations.
LAG_CORRELATION_SQL = LAG_CORRELATION_CTES + "SELECT * FROM lagc"

# Per-series correlations with shifted trailing means.
ROLLING_CORRELATION_SQL = LAG_CORRELATION_CTES + 'SELECT store_id, product_id, category_id, "window", pairs, correlation FROM rollc'

# Distribution of series correlations.
CORRELATION_SUMMARY_SQL = LAG_CORRELATION_CTES + """,
a AS (
    SELECT 'lag' AS source, lag AS param, category_id, correlation FROM lagc
    UNION ALL SELECT 'rolling', "window", category_id, correlation FROM rollc
),
g AS (SELECT source, param, 'ALL_SERIES' AS group_name, correlation FROM a
      UNION ALL SELECT source, param, category_id, correlation FROM a)
SELECT source, param, group_name, count(correlation) AS series_count, avg(correlation) AS mean,
       quantile_cont(correlation, 0.5) AS median, min(correlation) AS min, max(correlation) AS max,
       quantile_cont(correlation, 0.25) AS p25, quantile_cont(correlation, 0.75) AS p75
FROM g GROUP BY ALL
"""

# Event and SNAP days against other days.
CALENDAR_EFFECT_SQL = DAILY_TOTALS_CTES + """,
j AS (
    SELECT a.total_units_sold, (c.event_name_1 IS NOT NULL OR c.event_name_2 IS NOT NULL) AS ev, c.snap_CA = 1 AS snap
    FROM alld a JOIN calendar_days c ON a.date = CAST(c.date AS DATE)
),
f AS (SELECT 'event' AS flag, ev AS flag_value, total_units_sold FROM j
      UNION ALL SELECT 'snap_CA', snap, total_units_sold FROM j)
SELECT flag, flag_value, count(*) AS number_of_days, avg(total_units_sold) AS mean_daily_sales,
       quantile_cont(total_units_sold, 0.5) AS median_daily_sales,
       100.0 * avg(total_units_sold) / (SELECT avg(total_units_sold) FROM j) AS demand_index
FROM f GROUP BY ALL
"""

# Weekend over weekday daily demand, overall and per category.
WEEKEND_UPLIFT_SQL = CLEAN_PANEL_CTES + """,
c AS (SELECT category_id AS scope, date, coalesce(sum(units_sold), 0) AS t FROM dev GROUP BY ALL),
a AS (SELECT 'ALL' AS scope, date, sum(t) AS t FROM c GROUP BY date UNION ALL SELECT * FROM c),
m AS (
    SELECT scope, avg(t) FILTER (WHERE isodow(date) IN (6, 7)) AS weekend_mean,
           avg(t) FILTER (WHERE isodow(date) NOT IN (6, 7)) AS weekday_mean
    FROM a GROUP BY scope
)
SELECT scope, weekend_mean, weekday_mean,
       CASE WHEN weekday_mean <> 0 THEN 100.0 * (weekend_mean / weekday_mean - 1) END AS uplift_percentage
FROM m
"""
