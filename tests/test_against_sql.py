"""Compare jobs on the smallest data folder with their DuckDB SQL twins."""

import math
import os

import duckdb
import pytest

from shelfcast.plans import backtesting, backtesting_sql

CASES = {
    "baseline_backtest": (backtesting.baseline_backtest, backtesting_sql.BASELINE_BACKTEST_SQL),
    "grouped_forecast_metrics": (backtesting.grouped_forecast_metrics, backtesting_sql.GROUPED_FORECAST_METRICS_SQL),
    "fold_completeness": (backtesting.fold_completeness, backtesting_sql.FOLD_COMPLETENESS_SQL),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 6)
    return str(v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    con = duckdb.connect()
    for t in ("sales_wide", "calendar_days", "sell_prices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exp = con.execute(sql).fetchdf()
    cols = list(got.columns)
    g = sorted(tuple(_norm(x) for x in r) for r in got[cols].itertuples(index=False, name=None))
    e = sorted(tuple(_norm(x) for x in r) for r in exp[cols].itertuples(index=False, name=None))
    assert len(g) == len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-6, abs=1e-6)
            else:
                assert x == y
