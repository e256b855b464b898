"""DuckDB SQL twins of the price and feature jobs, used to test them."""

from shelfcast.plans.canonical_sql import CLEAN_PANEL_CTES

# Per-series price range.
PRICE_VARIATION_SQL = CLEAN_PANEL_CTES + """,
s AS (
    SELECT store_id, product_id, count(sell_price) AS available_price_days, count(DISTINCT sell_price) AS unique_prices,
           min(sell_price) AS minimum_price, quantile_cont(sell_price, 0.5) AS median_price, max(sell_price) AS maximum_price
    FROM dev GROUP BY store_id, product_id
)
SELECT *, CASE WHEN median_price <> 0 AND isfinite(100.0 * (maximum_price - minimum_price) / median_price)
               THEN 100.0 * (maximum_price - minimum_price) / median_price END AS price_range_percentage
FROM s
"""

PRICE_CHANGE_CTES = CLEAN_PANEL_CTES + """,
ch AS (
    SELECT store_id, product_id, day_num, date, sell_price,
           lag(sell_price) OVER (PARTITION BY store_id, product_id ORDER BY day_num) AS previous_price
    FROM dev
),
changes AS (SELECT *, coalesce(sell_price <> previous_price, false) AS price_changed FROM ch)
"""

# Day-to-day price changes.
PRICE_CHANGES_SQL = PRICE_CHANGE_CTES + "SELECT * FROM changes"

# Changes per series next to its price range.
PRICE_CHANGE_COUNTS_SQL = PRICE_CHANGE_CTES + """,
v AS (
    SELECT store_id, product_id, count(DISTINCT sell_price) AS unique_prices,
           CASE WHEN quantile_cont(sell_price, 0.5) <> 0
                 AND isfinite(100.0 * (max(sell_price) - min(sell_price)) / quantile_cont(sell_price, 0.5))
                THEN 100.0 * (max(sell_price) - min(sell_price)) / quantile_cont(sell_price, 0.5) END AS price_range_percentage
    FROM dev GROUP BY store_id, product_id
),
n AS (SELECT store_id, product_id, count(*) FILTER (WHERE price_changed) AS c FROM changes GROUP BY ALL)
SELECT v.store_id, v.product_id, coalesce(n.c, 0)::BIGINT AS number_of_price_changes, v.unique_prices, v.price_range_percentage
FROM v LEFT JOIN n USING (store_id, product_id)
"""

# Increases against decreases.
PRICE_CHANGE_DIRECTION_SQL = PRICE_CHANGE_CTES + """,
c AS (
    SELECT CASE WHEN sell_price > previous_price THEN 'Increase' ELSE 'Decrease' END AS change_direction,
           CASE WHEN previous_price <> 0 AND isfinite(100.0 * (sell_price - previous_price) / previous_price)
                THEN 100.0 * (sell_price - previous_price) / previous_price END AS pct
    FROM changes WHERE price_changed
)
SELECT change_direction, count(*) AS number_of_changes, 100.0 * count(*) / sum(count(*)) OVER () AS percentage_of_changes,
       avg(pct) AS mean_change_percentage, quantile_cont(pct, 0.5) AS median_change_percentage,
       min(pct) AS minimum_change_percentage, max(pct) AS maximum_change_percentage
FROM c GROUP BY 1
"""

SPELL_CTES = CLEAN_PANEL_CTES + """,
pr AS (
    SELECT *, CASE WHEN lag(sell_price) OVER w IS NULL OR lag(sell_price) OVER w <> sell_price THEN 1 ELSE 0 END AS new_spell
    FROM dev WHERE sell_price IS NOT NULL
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY day_num)
),
ids AS (SELECT *, sum(new_spell) OVER (PARTITION BY store_id, product_id ORDER BY day_num ROWS UNBOUNDED PRECEDING) AS price_spell_id FROM pr),
sp AS (
    SELECT store_id, product_id, any_value(category_id) AS category_id, CAST(price_spell_id AS BIGINT) AS price_spell_id,
           any_value(sell_price) AS spell_price, min(date) AS spell_start, max(date) AS spell_end, count(*) AS spell_length_days
    FROM ids GROUP BY store_id, product_id, price_spell_id
),
spells AS (SELECT *, max(price_spell_id) OVER (PARTITION BY store_id, product_id) AS number_of_spells FROM sp),
nb AS (
    SELECT *, lag(spell_price) OVER w AS previous_spell_price, lead(spell_price) OVER w AS next_spell_price
    FROM spells WINDOW w AS (PARTITION BY store_id, product_id ORDER BY price_spell_id)
),
short AS (
    SELECT store_id, product_id, price_spell_id, spell_price, spell_start, spell_end, spell_length_days,
           previous_spell_price, next_spell_price,
           100.0 * (spell_price - previous_spell_price) / previous_spell_price AS price_change_percentage,
           spell_price < previous_spell_price AND spell_price < next_spell_price AS lower_than_both,
           abs(next_spell_price - previous_spell_price) <= 0.001 + 0.00001 * abs(previous_spell_price) AS returned_to_previous
    FROM nb WHERE price_spell_id > 1 AND price_spell_id < number_of_spells AND spell_length_days <= 28
)
"""

# Runs of equal price.
PRICE_SPELLS_SQL = SPELL_CTES + "SELECT * FROM spells"

# Interior spell durations in three groups.
SPELL_DURATIONS_SQL = SPELL_CTES + """,
i AS (SELECT * FROM spells WHERE price_spell_id > 1 AND price_spell_id < number_of_spells),
g AS (SELECT * FROM (VALUES ('Short: 1-28 days'), ('Medium: 29-90 days'), ('Long: more than 90 days')) t(duration_group)),
c AS (
    SELECT CASE WHEN spell_length_days <= 28 THEN 'Short: 1-28 days' WHEN spell_length_days <= 90 THEN 'Medium: 29-90 days'
                ELSE 'Long: more than 90 days' END AS duration_group, count(*) AS n
    FROM i GROUP BY 1
)
SELECT g.duration_group, coalesce(c.n, 0)::BIGINT AS number_of_spells,
       CASE WHEN (SELECT count(*) FROM i) > 0 THEN 100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM i) END AS percentage,
       (SELECT avg(spell_length_days) FROM i) AS mean_length,
       (SELECT quantile_cont(spell_length_days, 0.5) FROM i) AS median_length
FROM g LEFT JOIN c USING (duration_group)
"""

# Short interior spells with neighbour prices.
SHORT_SPELLS_SQL = SPELL_CTES + "SELECT * FROM short"

# Own-series lift of each short spell.
DISCOUNT_LIFT_SQL = SPELL_CTES + """,
w AS (
    SELECT s.store_id, s.product_id, s.price_spell_id,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN s.spell_start - s.spell_length_days::INTEGER AND s.spell_start - 1) AS b,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN s.spell_start AND s.spell_end) AS du,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN s.spell_end + 1 AND s.spell_end + s.spell_length_days::INTEGER) AS a,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN s.spell_start - s.spell_length_days::INTEGER AND s.spell_start - 1
                                        OR d.date BETWEEN s.spell_end + 1 AND s.spell_end + s.spell_length_days::INTEGER) AS pooled
    FROM short s LEFT JOIN dev d ON d.store_id = s.store_id AND d.product_id = s.product_id
     AND d.date BETWEEN s.spell_start - s.spell_length_days::INTEGER AND s.spell_end + s.spell_length_days::INTEGER
    GROUP BY ALL
)
SELECT s.store_id, s.product_id, s.price_spell_id, s.spell_length_days, s.previous_spell_price AS regular_price,
       s.spell_price AS discount_price, w.b AS before_mean_sales, w.du AS discount_mean_sales, w.a AS after_mean_sales,
       w.pooled AS baseline_mean_sales, CASE WHEN w.pooled > 0 THEN 100.0 * (w.du / w.pooled - 1) END AS lift_percentage
FROM short s JOIN w USING (store_id, product_id, price_spell_id)
"""

# The same windows in every store selling the product.
CROSS_STORE_LIFT_SQL = SPELL_CTES + """,
st AS (SELECT DISTINCT store_id AS comparison_store_id, product_id FROM dev),
x AS (SELECT s.*, st.comparison_store_id FROM short s JOIN st USING (product_id)),
w AS (
    SELECT x.store_id AS source_store_id, x.product_id, x.price_spell_id, x.comparison_store_id,
           any_value(x.previous_spell_price) AS regular_price,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN x.spell_start - x.spell_length_days::INTEGER AND x.spell_start - 1) AS b,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN x.spell_start AND x.spell_end) AS du,
           avg(d.units_sold) FILTER (WHERE d.date BETWEEN x.spell_end + 1 AND x.spell_end + x.spell_length_days::INTEGER) AS a
    FROM x LEFT JOIN dev d ON d.store_id = x.comparison_store_id AND d.product_id = x.product_id
     AND d.date BETWEEN x.spell_start - x.spell_length_days::INTEGER AND x.spell_end + x.spell_length_days::INTEGER
    GROUP BY ALL
)
SELECT source_store_id, product_id, price_spell_id, comparison_store_id, regular_price,
       b AS before_mean_sales, du AS during_mean_sales, a AS after_mean_sales, (b + a) / 2 AS baseline_mean_sales,
       CASE WHEN (b + a) / 2 > 0 THEN 100.0 * (du / ((b + a) / 2) - 1) END AS lift_percentage
FROM w
"""

# Before / During / After around 2018-11-17 .. 2018-11-30 for the top product.
EVENT_WINDOW_SQL = CLEAN_PANEL_CTES + """,
p AS (SELECT product_id FROM dev GROUP BY product_id ORDER BY sum(units_sold) DESC NULLS LAST, product_id LIMIT 1),
r AS (
    SELECT d.*, CASE WHEN d.date BETWEEN DATE '2018-11-03' AND DATE '2018-11-16' THEN 'Before'
                     WHEN d.date BETWEEN DATE '2018-11-17' AND DATE '2018-11-30' THEN 'During'
                     WHEN d.date BETWEEN DATE '2018-12-01' AND DATE '2018-12-14' THEN 'After' END AS period
    FROM dev d JOIN p USING (product_id)
)
SELECT store_id, period, count(*) AS number_of_days, sum(units_sold)::BIGINT AS total_units_sold,
       avg(units_sold) AS mean_daily_sales, count(*) FILTER (WHERE units_sold = 0) AS zero_sales_days,
       100.0 * count(*) FILTER (WHERE units_sold = 0) / count(*) AS zero_sales_percentage,
       min(sell_price) AS minimum_price, quantile_cont(sell_price, 0.5) AS median_price, max(sell_price) AS maximum_price
FROM r WHERE period IS NOT NULL GROUP BY ALL
"""

# Calendar, cyclical and event features.
CALENDAR_FEATURES_SQL = """
WITH c AS (SELECT *, CAST(date AS DATE) AS dt, isodow(CAST(date AS DATE)) - 1 AS dow FROM calendar_days)
SELECT CAST(substr(d, 3) AS INTEGER) AS day_num, dt AS date, strftime(dt, '%A') AS day_name,
       CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(quarter(dt) AS INTEGER) AS quarter,
       CAST(day(dt) AS INTEGER) AS day_of_month, CAST(dow AS INTEGER) AS day_of_week,
       CAST(weekofyear(dt) AS INTEGER) AS week_of_year, CAST(dayofyear(dt) AS INTEGER) AS day_of_year,
       CAST(dow >= 5 AS INTEGER) AS is_weekend, CAST(day(dt) = 1 AS INTEGER) AS is_month_start,
       CAST(dt = last_day(dt) AS INTEGER) AS is_month_end, CAST(substr(d, 3) AS INTEGER) AS time_index,
       sin(2 * pi() * dow / 7) AS day_of_week_sin, cos(2 * pi() * dow / 7) AS day_of_week_cos,
       sin(2 * pi() * month(dt) / 12) AS month_sin, cos(2 * pi() * month(dt) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(dt) / 365.25) AS day_of_year_sin, cos(2 * pi() * dayofyear(dt) / 365.25) AS day_of_year_cos,
       coalesce(event_name_1, 'NoEvent') AS event_name_1, coalesce(event_type_1, 'NoEvent') AS event_type_1,
       coalesce(event_name_2, 'NoEvent') AS event_name_2, coalesce(event_type_2, 'NoEvent') AS event_type_2,
       CAST(event_name_1 IS NOT NULL AS INTEGER) AS has_event_1, CAST(event_name_2 IS NOT NULL AS INTEGER) AS has_event_2,
       CAST(event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL AS INTEGER) AS has_event,
       CAST(event_name_1 IS NOT NULL AS INTEGER) + CAST(event_name_2 IS NOT NULL AS INTEGER) AS number_of_events,
       CAST(coalesce(event_name_1 = 'Christmas', false) OR coalesce(event_name_2 = 'Christmas', false) AS INTEGER) AS is_christmas,
       snap_CA
FROM c
"""

# Distances to the nearest event and Christmas.
EVENT_PROXIMITY_SQL = """
WITH c AS (
    SELECT CAST(substr(d, 3) AS INTEGER) AS day_num,
           event_name_1 IS NOT NULL OR event_name_2 IS NOT NULL AS ev,
           coalesce(event_name_1 = 'Christmas', false) OR coalesce(event_name_2 = 'Christmas', false) AS x
    FROM calendar_days
),
s AS (
    SELECT day_num,
           CAST(coalesce(day_num - max(CASE WHEN ev THEN day_num END) OVER p, 999) AS INTEGER) AS days_since_event,
           CAST(coalesce(min(CASE WHEN ev THEN day_num END) OVER f - day_num, 999) AS INTEGER) AS days_until_event,
           CAST(coalesce(day_num - max(CASE WHEN x THEN day_num END) OVER p, 999) AS INTEGER) AS days_since_christmas,
           CAST(coalesce(min(CASE WHEN x THEN day_num END) OVER f - day_num, 999) AS INTEGER) AS days_until_christmas
    FROM c
    WINDOW p AS (ORDER BY day_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           f AS (ORDER BY day_num ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT day_num, days_since_event, days_until_event,
       CAST(days_since_event BETWEEN 1 AND 7 AS INTEGER) AS event_within_previous_7_days,
       CAST(days_until_event BETWEEN 1 AND 7 AS INTEGER) AS event_within_next_7_days,
       days_since_christmas, days_until_christmas,
       CAST(days_until_christmas BETWEEN 1 AND 7 AS INTEGER) AS within_7_days_before_christmas,
       CAST(days_since_christmas BETWEEN 1 AND 7 AS INTEGER) AS within_7_days_after_christmas
FROM s
"""

# Exact demand lags.
DEMAND_LAG_FEATURES_SQL = CLEAN_PANEL_CTES + """
SELECT store_id, product_id, day_num,
       CAST(lag(units_sold, 28) OVER w AS DOUBLE) AS units_sold_lag_28, CAST(lag(units_sold, 35) OVER w AS DOUBLE) AS units_sold_lag_35,
       CAST(lag(units_sold, 42) OVER w AS DOUBLE) AS units_sold_lag_42, CAST(lag(units_sold, 56) OVER w AS DOUBLE) AS units_sold_lag_56
FROM dev WINDOW w AS (PARTITION BY store_id, product_id ORDER BY day_num)
"""

# Rolling mean and std ending 28 rows back.
ROLLING_DEMAND_FEATURES_SQL = CLEAN_PANEL_CTES + """
SELECT store_id, product_id, day_num,
       CASE WHEN count(units_sold) OVER w7 = 7 THEN avg(units_sold) OVER w7 END AS units_sold_rolling_mean_7,
       CASE WHEN count(units_sold) OVER w7 = 7 THEN stddev_samp(units_sold) OVER w7 END AS units_sold_rolling_std_7,
       CASE WHEN count(units_sold) OVER w14 = 14 THEN avg(units_sold) OVER w14 END AS units_sold_rolling_mean_14,
       CASE WHEN count(units_sold) OVER w14 = 14 THEN stddev_samp(units_sold) OVER w14 END AS units_sold_rolling_std_14,
       CASE WHEN count(units_sold) OVER w28 = 28 THEN avg(units_sold) OVER w28 END AS units_sold_rolling_mean_28,
       CASE WHEN count(units_sold) OVER w28 = 28 THEN stddev_samp(units_sold) OVER w28 END AS units_sold_rolling_std_28,
       CASE WHEN count(units_sold) OVER w56 = 56 THEN avg(units_sold) OVER w56 END AS units_sold_rolling_mean_56,
       CASE WHEN count(units_sold) OVER w56 = 56 THEN stddev_samp(units_sold) OVER w56 END AS units_sold_rolling_std_56
FROM dev
WINDOW w7 AS (PARTITION BY store_id, product_id ORDER BY day_num ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING),
       w14 AS (PARTITION BY store_id, product_id ORDER BY day_num ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING),
       w28 AS (PARTITION BY store_id, product_id ORDER BY day_num ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING),
       w56 AS (PARTITION BY store_id, product_id ORDER BY day_num ROWS BETWEEN 83 PRECEDING AND 28 PRECEDING)
"""

FILLED_CTES = CLEAN_PANEL_CTES + """,
filled AS (
    SELECT store_id, product_id, day_num,
           coalesce(sell_price,
                    last_value(sell_price IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY day_num
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(sell_price IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY day_num
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS sell_price_filled,
           CAST(sell_price IS NULL AS INTEGER) AS price_was_missing
    FROM dev
)
"""

# Prices filled within the series.
FILLED_PRICES_SQL = FILLED_CTES + "SELECT * FROM filled"

# Price change features on the filled price.
PRICE_CHANGE_FEATURES_SQL = FILLED_CTES + """,
q AS (
    SELECT *, lag(sell_price_filled) OVER w AS q, row_number() OVER w = 1 AS first_row,
           min(day_num) OVER (PARTITION BY store_id, product_id) AS first_day
    FROM filled WINDOW w AS (PARTITION BY store_id, product_id ORDER BY day_num)
),
c AS (
    SELECT *, CASE WHEN first_row OR sell_price_filled = q THEN 0.0 ELSE sell_price_filled - q END AS price_change,
           CASE WHEN first_row THEN 0.0 WHEN q <> 0 AND sell_price_filled = q THEN 0.0 WHEN q <> 0 THEN 100.0 * (sell_price_filled - q) / q END AS price_change_percentage
    FROM q
)
SELECT store_id, product_id, day_num, price_change, price_change_percentage,
       CAST(coalesce(price_change > 0, false) AS INTEGER) AS is_price_increase,
       CAST(coalesce(price_change < 0, false) AS INTEGER) AS is_price_decrease,
       CAST(day_num - coalesce(max(CASE WHEN price_change <> 0 THEN day_num END) OVER (
           PARTITION BY store_id, product_id ORDER BY day_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_day) AS INTEGER)
           AS days_since_price_change
FROM c
"""

# Reference price features.
REFERENCE_PRICE_FEATURES_SQL = FILLED_CTES + """,
r AS (
    SELECT *, median(sell_price_filled) OVER (PARTITION BY store_id, product_id ORDER BY day_num
                                              ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS reference_price_28d
    FROM filled
)
SELECT store_id, product_id, day_num, reference_price_28d,
       CASE WHEN reference_price_28d <> 0 THEN 100.0 * sell_price_filled / reference_price_28d END AS price_index_28d,
       CASE WHEN reference_price_28d <> 0 THEN greatest(0.0, 100.0 - 100.0 * sell_price_filled / reference_price_28d) END
           AS discount_from_reference_percentage,
       CASE WHEN reference_price_28d <> 0 AND sell_price_filled IS NOT NULL
            THEN CAST(sell_price_filled < reference_price_28d AS INTEGER) END AS is_below_reference_price
FROM r
"""
