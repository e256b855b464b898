"""Fixed names and day ranges shared by the jobs."""

# Day numbers: days 1..1913 are for development, 1914..1941 are the
# protected holdout, 1942..1969 arrive only through the daily feed.
DEV_LAST_DAY = 1913
HOLDOUT_FIRST_DAY = 1914
HOLDOUT_LAST_DAY = 1941
FEED_LAST_DAY = 1969

# A series is one store and one product.
SERIES_KEYS = ["store_id", "product_id"]

# Columns of the canonical panel, in order (day_num is added on load).
PANEL_COLUMNS = [
    "product_id",
    "department_id",
    "category_id",
    "store_id",
    "state_id",
    "day_id",
    "units_sold",
    "date",
    "week_id",
    "sell_price",
    "day_num",
]

# Their types, for reading a stored panel: Spark would else guess the type of
# the partition column, and turn a store called "01" into the number 1.
PANEL_SCHEMA = (
    "product_id string, department_id string, category_id string, store_id string, state_id string, day_id string, "
    "units_sold int, date date, week_id int, sell_price double, day_num int"
)

# The ten columns the canonical panel must carry before it is written.
REQUIRED_PANEL_COLUMNS = PANEL_COLUMNS[:10]

# Columns whose missing values block modelling (price may be missing).
CRITICAL_PANEL_COLUMNS = [c for c in PANEL_COLUMNS if c != "sell_price"]

# Identifier columns of the wide sales export.
WIDE_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
