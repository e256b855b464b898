"""DuckDB SQL twin of the clean panel, used as an independent test of the
Spark build.  Queries over the panel prepend ``CLEAN_PANEL_CTES`` and read
the ``clean`` or ``dev`` relations.  Input tables are views named after the
table files (sales_wide, calendar_days, sell_prices, ...).
"""

# Common table expressions: clean panel ("clean") and development panel ("dev").
CLEAN_PANEL_CTES = """
WITH wide_rows AS (
    SELECT DISTINCT * FROM sales_wide
),
series_rows AS (
    SELECT store_id, item_id, count(*) AS n FROM wide_rows GROUP BY store_id, item_id
),
kept_wide AS (
    SELECT w.* FROM wide_rows w JOIN series_rows s USING (store_id, item_id) WHERE s.n = 1
),
long_rows AS (
    FROM kept_wide UNPIVOT INCLUDE NULLS (units_sold FOR day_id IN (COLUMNS('^d_[0-9]+$')))
),
price_rows AS (
    SELECT store_id, item_id, wm_yr_wk,
           CASE WHEN isnan(sell_price) THEN NULL ELSE sell_price END AS p
    FROM sell_prices
),
prices AS (
    SELECT store_id, item_id, wm_yr_wk,
           CASE WHEN min(p) = max(p) THEN min(p) END AS sell_price
    FROM price_rows GROUP BY store_id, item_id, wm_yr_wk
),
clean AS (
    SELECT l.item_id AS product_id, l.dept_id AS department_id, l.cat_id AS category_id,
           l.store_id, l.state_id, l.day_id, CAST(l.units_sold AS INTEGER) AS units_sold,
           CAST(c.date AS DATE) AS date, c.wm_yr_wk AS week_id, p.sell_price,
           CAST(substr(l.day_id, 3) AS INTEGER) AS day_num
    FROM long_rows l
    JOIN calendar_days c ON l.day_id = c.d
    LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
    WHERE l.units_sold IS NULL OR l.units_sold >= 0
),
dev AS (
    SELECT * FROM clean WHERE day_num <= 1913
)
"""
