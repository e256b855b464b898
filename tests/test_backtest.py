import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import backtest as B


def ramp_panel(spark, days=140, series=(("S1", "P1"),)):
    start = datetime.date(2020, 1, 1)
    rows = [
        (s, p, "C1", start + datetime.timedelta(days=d - 1), d, d)
        for s, p in series
        for d in range(1, days + 1)
    ]
    return spark.createDataFrame(rows, "store_id string, product_id string, category_id string, date date, day_num int, units_sold int")


def test_ramp_baselines(spark):
    plan = B.FoldPlan(n=1, horizon=28, last_day=140)
    fc = B.baseline_forecasts(ramp_panel(spark), plan)
    m = {r["model"]: r["mae"] for r in B.forecast_metrics(fc).collect()}
    assert m[B.SEASONAL_MODEL] == pytest.approx(28)
    assert m[B.REPEATED_WEEK_MODEL] == pytest.approx(17.5)
    assert m["Recent 7-day mean"] == pytest.approx(17.5)
    assert m["Recent 14-day mean"] == pytest.approx(21)
    assert m["Recent 28-day mean"] == pytest.approx(28)


def test_no_lookahead_and_missing_day_lookup(spark):
    plan = B.FoldPlan(n=2, horizon=28, last_day=140)
    # Odd row: day 100 is missing, so the seasonal forecast of day 128 is NULL.
    panel = ramp_panel(spark).filter(F.col("day_num") != 100)
    fc = B.baseline_forecasts(panel, plan)
    audit = B.forecast_audit(fc).collect()
    assert all(r["lookahead_rows"] == 0 for r in audit)
    row = fc.filter((F.col("model") == B.SEASONAL_MODEL) & (F.col("day_num") == 128)).first()
    assert row["prediction"] is None and row["source_day_num"] == 100


def test_future_change_does_not_move_forecasts(spark):
    plan = B.FoldPlan(n=1, horizon=28, last_day=140)
    base = ramp_panel(spark)
    changed = base.withColumn("units_sold", F.when(F.col("day_num") > 112, F.col("units_sold") * 7).otherwise(F.col("units_sold")))
    a = B.baseline_forecasts(base, plan).select("model", "day_num", "prediction")
    b = B.baseline_forecasts(changed, plan).select("model", "day_num", "prediction")
    assert sorted(a.collect()) == sorted(b.collect())


def test_fold_completeness_flags_short_series(spark):
    plan = B.FoldPlan(n=1, horizon=28, last_day=140)
    panel = ramp_panel(spark, series=(("S1", "P1"), ("S2", "P1"))).filter(~((F.col("store_id") == "S2") & (F.col("day_num") == 120)))
    r = B.fold_completeness(panel, plan).first()
    assert r["series"] == 2 and r["min_days_per_series"] == 27 and r["passed"] is False
    with pytest.raises(Exception):
        B.assert_folds_complete(B.fold_completeness(panel, plan))
