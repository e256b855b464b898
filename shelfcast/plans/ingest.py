"""Ingest jobs: melt, canonical panel builds, validation and calendar checks.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.constants import DEV_LAST_DAY, HOLDOUT_FIRST_DAY, HOLDOUT_LAST_DAY
from shelfcast.errors import MissingColumnsError, ShelfcastError, ValidationError
from shelfcast.operators import quality as Q
from shelfcast.operators.reshape import day_number, long_to_wide as pivot_wide, wide_to_long as melt
from shelfcast.plans import canonical as C
from shelfcast.session import scratch_path
from shelfcast.sources.published import place
from shelfcast.sources.tables import RAW_TABLES, import_csv, read_calendar, read_sales_wide, table_path

log = logging.getLogger(__name__)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide row and day column as one long row (zeros and NULLs kept)."""
    return melt(read_sales_wide(spark, data_dir))


def build_canonical_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical panel rows exactly as the export gives them.

    Each run also tries to publish them, partitioned by store.  If a check
    fails, its message is logged and the panel published before stays;
    ``validate_canonical`` reports the checks as a table.
    """
    panel = C.raw_panel(spark, data_dir)
    try:
        return C.publish_panel(spark, panel, place(spark, data_dir, "canonical_panel"))
    except ShelfcastError as error:
        log.warning("panel not published: %s", error)
        return panel


def validate_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three canonical checks on the raw panel, as a table."""
    return C.canonical_checks(C.raw_panel(spark, data_dir))


def clean_canonical_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel: bad rows set aside with a reason, the rest checked and
    published partitioned by store, in place of what an earlier run published."""
    return C.write_clean_panel(spark, data_dir)


def panel_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The clean panel of a folder with sales_wide.csv, calendar_days.csv and sell_prices.csv.

    The files are read once into typed tables, which also finds values that
    don't fit; the clean build then works on these."""
    tables = scratch_path(spark, "csv-tables")
    for name, required in RAW_TABLES.items():
        import_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", required, table_path(tables, name))
    panel, quarantine = C.clean_panel_parts(spark, tables)
    return C.publish_clean_panel(spark, panel, quarantine, csv_dir)


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout actuals of the clean panel in the submission layout."""
    panel = C.clean_panel(spark, data_dir).filter(F.col("day_num").between(HOLDOUT_FIRST_DAY, HOLDOUT_LAST_DAY))
    return pivot_wide(panel, list(range(HOLDOUT_FIRST_DAY, HOLDOUT_LAST_DAY + 1)))


def day_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day number and date of every calendar day; fails on unparsable ids."""
    cal = read_calendar(spark, data_dir)
    out = cal.select("d", day_number("d").alias("day_num"), F.to_date("date").alias("date"))
    bad = out.filter(F.col("day_num").isNull()).count()
    if bad:
        raise ValidationError(f"{bad} calendar day ids are not of the form d_N")
    return out


def holdout_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the holdout; raises if a row of the development panel, which every
    later job reads, lies beyond day 1913."""
    development = C.development_panel(spark, data_dir)
    assert_no_holdout(development)
    return Q.holdout_guard(C.clean_panel(spark, data_dir), development, DEV_LAST_DAY)


def assert_no_holdout(panel: DataFrame, last_day: int = DEV_LAST_DAY) -> None:
    """Raise when any row of a development table lies beyond ``last_day``."""
    late = panel.filter(F.col("day_num") > last_day).limit(1).count()
    if late:
        raise ValidationError(f"rows beyond day {last_day} found in a development table")


CALENDAR_REQUIRED = ["d", "date", "event_name_1", "event_type_1", "event_name_2", "event_type_2", "snap_CA"]


def calendar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development calendar: date range, event days, food-benefit days."""
    cal = read_calendar(spark, data_dir)
    missing = [c for c in CALENDAR_REQUIRED if c not in cal.columns]
    if missing:
        raise MissingColumnsError(f"calendar lacks required columns: {', '.join(missing)}")
    dev = cal.withColumn("_day", day_number("d")).filter(F.col("_day") <= DEV_LAST_DAY)
    date = F.to_date("date")
    one = F.col("event_name_1").isNotNull()
    two = F.col("event_name_2").isNotNull()
    return dev.agg(
        F.count(F.lit(1)).alias("days"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count_if(one | two).alias("event_days"),
        F.count_if(one & two).alias("days_with_two_events"),
        F.count_if(F.col("snap_CA") == 1).alias("snap_CA_days"),
        F.count_if(F.col("snap_TX") == 1).alias("snap_TX_days"),
        F.count_if(F.col("snap_WI") == 1).alias("snap_WI_days"),
    )


def panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the clean build sets aside, each with its reason:
    duplicate_series (the distinct day rows of a series whose wide copies
    differ, so a day where the copies disagree shows each value),
    negative_units (panel rows with units below 0) and conflicting_price
    (price rows of a store, item and week with two or more different prices)."""
    return C.clean_panel_parts(spark, data_dir)[1]
