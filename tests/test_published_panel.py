import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.constants import PANEL_SCHEMA
from shelfcast.errors import InputMissingError, InputUnreadableError, MissingColumnsError, ValidationError
from shelfcast.plans import canonical as C
from shelfcast.plans.ingest import panel_from_csv
from shelfcast.sources.published import current_version

# Made-up exports, with text that CSV has to quote.
SALES = """d_2,item_id,extra,dept_id,"store_id",cat_id,state_id,id,d_1
0," pad, ""q"" ",x,D,01,C,T,a,3
,"two
lines",x,D,01,C,,b,
"""
CALENDAR = "d,date,wm_yr_wk,event_name_1\nd_1,2020-01-01,1,\nd_2,2020-01-02,1,Fair\n"
PRICES = 'wm_yr_wk,item_id,store_id,sell_price\n1," pad, ""q"" ",01,0.30000000000000004\n1,"two\nlines",01,Infinity\n'


def exports(**changed):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in {"sales_wide": SALES, "calendar_days": CALENDAR, "sell_prices": PRICES, **changed}.items():
        if text is not None:
            with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
                file.write(text)
    return folder


def test_csv_text_and_numbers_are_kept(spark):
    rows = panel_from_csv(spark, exports()).collect()
    assert {(r.store_id, r.product_id, r.state_id, r.day_num, r.units_sold, r.sell_price) for r in rows} == {
        ("01", ' pad, "q" ', "T", 1, 3, 0.30000000000000004),
        ("01", ' pad, "q" ', "T", 2, 0, 0.30000000000000004),
        ("01", "two\nlines", "", 1, None, float("inf")),
        ("01", "two\nlines", "", 2, None, float("inf")),
    }


@pytest.mark.parametrize(
    "changed, error, message",
    [
        ({"sell_prices": None}, InputMissingError, "not found: .*sell_prices.csv"),
        ({"sell_prices": PRICES.replace("0.3", "cheap")}, InputUnreadableError, "sell_prices.csv"),
        ({"sales_wide": SALES.replace("T,a,3", "T,a,3.5")}, InputUnreadableError, "sales_wide.csv"),
        ({"calendar_days": "d,day\nd_1,2\n"}, MissingColumnsError, "calendar_days.csv lacks .*date, wm_yr_wk"),
    ],
)
def test_each_fault_of_an_export_has_its_own_error(spark, changed, error, message):
    with pytest.raises(error, match=message):
        panel_from_csv(spark, exports(**changed))


def test_a_panel_is_replaced_only_by_one_that_passes(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "panel")
    rows = [(f"p{i}", "d", "c", "s", "x", "d_1", i, date(2020, 1, 1), 1, 1.5, 1) for i in range(4)]
    row = spark.createDataFrame(rows, PANEL_SCHEMA)
    found = lambda: C.read_panel(spark, current_version(spark, table)).count()
    assert current_version(spark, table) is None
    C.publish_panel(spark, row, table)
    assert found() == 4
    for bad, error in [(row.union(row), ValidationError), (row.withColumn("units_sold", F.lit(-1)), ValidationError), (row.drop("week_id"), MissingColumnsError)]:
        with pytest.raises(error):
            C.publish_panel(spark, bad, table)
        assert found() == 4
    C.publish_panel(spark, row.limit(3), table)
    assert found() == 3
