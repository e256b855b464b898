import math
import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.constants import PANEL_COLUMNS
from shelfcast.operators.reshape import attach_calendar, attach_prices, wide_to_long
from shelfcast.plans import canonical as C
from shelfcast.plans.profiling import duplicate_keys


def _folder(spark):
    # Made-up miniature export: three days, two clean series, one exact copy,
    # one series whose copies disagree, a negative cell and dirty prices.
    folder = tempfile.mkdtemp(prefix="mini-")
    wide = spark.createDataFrame(
        [
            ("A_S1_evaluation", "A", "D1", "C1", "S1", "T", 1, 0, 2),
            ("A_S1_evaluation", "A", "D1", "C1", "S1", "T", 1, 0, 2),
            ("B_S1_evaluation", "B", "D1", "C1", "S1", "T", 3, -1, None),
            ("Z_S1_evaluation", "Z", "D2", "C2", "S1", "T", 1, 1, 1),
            ("Z_S1_evaluation", "Z", "D2", "C2", "S1", "T", 1, 2, 1),
            ("A_S1 _evaluation", "A", "D1", "C1", "S1 ", "T", 5, 5, 5),
        ],
        "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, d_1 int, d_2 int, d_3 int",
    )
    cal = spark.createDataFrame(
        [("2020-01-01", 1, "d_1"), ("2020-01-02", 1, "d_2"), ("2020-01-03", 2, "d_3")],
        "date string, wm_yr_wk int, d string",
    ).withColumns({c: F.lit(None).cast("string") for c in ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]})
    prices = spark.createDataFrame(
        [("S1", "A", 1, 2.0), ("S1", "A", 1, 2.0), ("S1", "A", 2, 3.0), ("S1", "A", 2, 4.0), ("S1", "B", 1, float("nan"))],
        "store_id string, item_id string, wm_yr_wk int, sell_price double",
    )
    for name, df in [("sales_wide", wide), ("calendar_days", cal), ("sell_prices", prices)]:
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_clean_build_rules(spark):
    folder = _folder(spark)
    panel, quarantine = C.clean_panel_parts(spark, folder)
    rows = {(r["store_id"], r["product_id"], r["day_num"]): r for r in panel.collect()}
    # Exact copies count once; the padded store id is a series of its own.
    assert rows[("S1", "A", 1)]["units_sold"] == 1 and rows[("S1 ", "A", 1)]["units_sold"] == 5
    # Conflicting prices give NULL; repeated equal prices keep the price.
    assert rows[("S1", "A", 1)]["sell_price"] == 2.0 and rows[("S1", "A", 3)]["sell_price"] is None
    # Negative units leave the panel; NULL units stay; NaN price becomes NULL.
    assert ("S1", "B", 2) not in rows and rows[("S1", "B", 3)]["units_sold"] is None
    assert rows[("S1", "B", 1)]["sell_price"] is None
    # The series whose copies disagree is quarantined whole.
    assert not any(k[1] == "Z" for k in rows)
    reasons = {}
    for r in quarantine.collect():
        reasons[r["reason"]] = reasons.get(r["reason"], 0) + 1
    # Z: day 1 and day 3 agree across copies (one row each), day 2 has two values.
    assert reasons == {"duplicate_series": 4, "negative_units": 1, "conflicting_price": 2}, reasons
    assert panel.count() == len(rows)
    checks = {r["check_name"]: r["violations"] for r in C.canonical_checks(panel).collect()}
    assert checks == {"missing_columns": 0, "negative_units": 0, "duplicate_keys": 0}
    raw = {r["check_name"]: r["violations"] for r in C.canonical_checks(C.raw_panel(spark, folder)).collect()}
    assert raw["negative_units"] == 1 and raw["duplicate_keys"] > 0


def test_prices_are_not_gathered_in_the_driver(spark):
    folder = _folder(spark)
    for panel in (C.raw_panel(spark, folder), C.clean_panel_parts(spark, folder)[0]):
        plan = panel._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line and "_p_store" in line]
        assert joins and all("SortMergeJoin" in line for line in joins), joins


def test_weekly_prices_meet_the_same_days_as_a_daily_join(spark):
    folder = _folder(spark)
    sales, calendar, prices = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sales_wide", "calendar_days", "sell_prices"))
    daily = attach_prices(attach_calendar(wide_to_long(sales, with_day_num=True), calendar), prices).select(*PANEL_COLUMNS)
    weekly = C.raw_panel(spark, folder)
    assert weekly.exceptAll(daily).count() == daily.exceptAll(weekly).count() == 0 and weekly.count() > 18


def test_clean_build_scans_the_wide_export_once(spark):
    # Later scans read the packed copy: planning thousands of day columns again costs memory and time.
    folder = _folder(spark)
    for table in C.clean_panel_parts(spark, folder):
        assert not [f for f in table.inputFiles() if "sales_wide" in f]


def test_checks_count_each_repeated_key_once(spark):
    rows = [
        ("1969-12-31", "S1", "A", 1), ("1969-12-31", "S1", "A", -1), ("1969-12-31", "S1", "A", 2),
        ("1970-01-01", "S1", "A", 1), ("1970-01-27", "S1", "A", 1), ("1970-01-28", "S1", "A", 1), ("1970-01-28", "S1", "A", 1),
        ("1970-01-29", "S1", "A", 1), ("1970-01-28", "S1", None, -3), ("1970-01-28", "S1", None, 1), ("1970-01-28", "S2", "A", None),
        (None, "S1", "A", 1), (None, "S1", "A", 1), (None, "S2", "A", 1),
    ]
    panel = spark.createDataFrame(rows, "date string, store_id string, product_id string, units_sold int")
    panel = panel.withColumns({"date": F.to_date("date")} | {c: F.lit(None).cast("string") for c in PANEL_COLUMNS if c not in panel.columns})
    checks = {r["check_name"]: r["violations"] for r in C.canonical_checks(panel).collect()}
    assert checks == {"missing_columns": 0, "negative_units": 2, "duplicate_keys": 4}
    none = C.canonical_checks(panel.limit(0)).collect()
    assert [r["violations"] for r in none] == [0, 0, 0]
