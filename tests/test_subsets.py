import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.constants import PANEL_SCHEMA
from shelfcast.operators import features
from shelfcast.plans import canonical


def _panel(spark, rows):
    full = [(p, "D", "C", s, "T", f"d_{n}", 1, datetime.date(2020, 1, 1), 1, price, n) for p, s, n, price in rows]
    return spark.createDataFrame(full, PANEL_SCHEMA)


def test_stored_panel_keeps_store_ids_as_text(spark):
    path = tempfile.mkdtemp(prefix="panel-") + "/panel"
    canonical.write_panel(_panel(spark, [("a", "01", 1, 1.0)]), path)
    assert spark.read.schema(PANEL_SCHEMA).parquet(path).first().store_id == "01"


def test_an_unchanged_infinite_price_is_no_change(spark):
    filled = _panel(spark, [("a", "S1", n, p) for n, p in enumerate([1.0, float("inf"), float("inf"), 2.0])]).withColumn("sell_price_filled", F.col("sell_price"))
    rows = features.with_price_change_features(filled).orderBy("day_num").collect()
    assert [(r.is_price_increase, r.is_price_decrease) for r in rows] == [(0, 0), (1, 0), (0, 0), (0, 1)]


def test_repeated_prices_resolve_to_one_row(spark):
    prices = spark.createDataFrame([("S", "a", 1, 2.0), ("S", "a", 1, 2.0), ("S", "b", 1, 2.0), ("S", "b", 1, 3.0)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    assert sorted(tuple(r)[1:] for r in canonical.resolved_prices(prices)[0].collect()) == [("a", 1, 2.0), ("b", 1, None)]
