import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as FE
from shelfcast.operators.reshape import attach_calendar, attach_prices, wide_to_long


def ramp(spark, days=140):
    start = datetime.date(2020, 1, 1)
    rows = [("S1", "P1", start + datetime.timedelta(days=d - 1), d, d, None) for d in range(1, days + 1)]
    return spark.createDataFrame(rows, "store_id string, product_id string, date date, day_num int, units_sold int, sell_price double")


def test_lag_and_rolling_on_ramp(spark):
    p = ramp(spark)
    lag = FE.demand_lag_features(p).filter("day_num = 84").first()
    roll = FE.rolling_demand_features(p).filter("day_num = 84").first()
    assert lag["units_sold_lag_28"] == 56
    assert roll["units_sold_rolling_mean_14"] == pytest.approx(49.5)
    assert roll["units_sold_rolling_mean_56"] == pytest.approx(28.5)
    # The 56-row window is incomplete before day 84.
    assert FE.rolling_demand_features(p).filter("day_num = 83").first()["units_sold_rolling_mean_56"] is None


def test_filled_prices_and_reference(spark):
    prices = [None, 2.0, None, 4.0, 4.0]
    start = datetime.date(2020, 1, 1)
    rows = [("S1", "P1", start + datetime.timedelta(days=i), i + 1, 1, p) for i, p in enumerate(prices)]
    p = spark.createDataFrame(rows, "store_id string, product_id string, date date, day_num int, units_sold int, sell_price double")
    filled = [r["sell_price_filled"] for r in FE.filled_prices(p).orderBy("day_num").collect()]
    assert filled == [2.0, 2.0, 2.0, 4.0, 4.0]
    ref = [r["reference_price_28d"] for r in FE.reference_price_features(p).orderBy("day_num").collect()]
    assert ref == [None, 2.0, 2.0, 2.0, 2.0]


def test_melt_fixture_round_trip(spark):
    wide = spark.createDataFrame(
        [("HOBBIES_1_001_CA_1_evaluation", "HOBBIES_1_001", "HOBBIES_1", "HOBBIES", "CA_1", "CA", 1, 0, 2)],
        "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, d_1 int, d_2 int, d_3 int",
    )
    cal = spark.createDataFrame(
        [("d_1", "2011-01-29", 11101), ("d_2", "2011-01-30", 11101), ("d_3", "2011-01-31", 11101)],
        "d string, date string, wm_yr_wk int",
    )
    prices = spark.createDataFrame([("CA_1", "HOBBIES_1_001", 11101, 1.99)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    long = wide_to_long(wide)
    assert long.count() == 3 and long.agg(F.sum("units_sold")).first()[0] == 3
    panel = attach_prices(attach_calendar(long, cal), prices).orderBy("day_id").collect()
    assert [r["units_sold"] for r in panel] == [1, 0, 2]
    assert {r["week_id"] for r in panel} == {11101} and {r["sell_price"] for r in panel} == {1.99}


def test_calendar_day_dropped_and_missing_price_kept(spark):
    wide = spark.createDataFrame([("x", "I", "D", "C", "S", "T", 1, 2)], "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, d_1 int, d_2 int")
    cal = spark.createDataFrame([("d_1", "2011-01-29", 1)], "d string, date string, wm_yr_wk int")
    prices = spark.createDataFrame([("S", "I", 2, 1.0)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    rows = attach_prices(attach_calendar(wide_to_long(wide), cal), prices).collect()
    assert len(rows) == 1 and rows[0]["sell_price"] is None


def test_column_digests_see_values_not_order(spark):
    schema = "store_id string, product_id string, day_num int, units_sold int, price double"
    rows = [("s", "a", 1, 3, None), ("s", "a", 2, None, float("nan")), ("s", "b", 1, 0, 2.0)]
    digests = lambda rows: {r.column_name: (r.rows, r.missing_values, r.digest) for r in FE.column_digests(spark.createDataFrame(rows, schema)).collect()}
    first = digests(rows)
    assert digests(rows[::-1]) == first and first["price"][:2] == (3, 1)
    moved = digests([("s", "a", 1, None, None), ("s", "a", 2, 3, float("nan")), ("s", "b", 1, 0, 2.0)])
    assert moved["units_sold"] != first["units_sold"] and moved["price"] == first["price"]
