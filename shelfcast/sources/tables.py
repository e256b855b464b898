"""Scans of the input tables with declared types.

Columns are bound by name, extra columns pass through untouched, and a
missing file, an unreadable file and missing columns each raise their own
error.  Parquet scans stay lazy so that Catalyst prunes columns and pushes
filters into the reader.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.errors import InputMissingError, InputUnreadableError, MissingColumnsError, ShelfcastError

DAY_COLUMN = re.compile(r"^d_(\d+)$")

# Declared types of the fixed columns of each input table.
CALENDAR_TYPES = {
    "date": T.StringType(),
    "wm_yr_wk": T.IntegerType(),
    "weekday": T.StringType(),
    "wday": T.IntegerType(),
    "month": T.IntegerType(),
    "year": T.IntegerType(),
    "d": T.StringType(),
    "event_name_1": T.StringType(),
    "event_type_1": T.StringType(),
    "event_name_2": T.StringType(),
    "event_type_2": T.StringType(),
    "snap_CA": T.IntegerType(),
    "snap_TX": T.IntegerType(),
    "snap_WI": T.IntegerType(),
}
PRICE_TYPES = {
    "store_id": T.StringType(),
    "item_id": T.StringType(),
    "wm_yr_wk": T.IntegerType(),
    "sell_price": T.DoubleType(),
}
WIDE_ID_TYPES = {
    "id": T.StringType(),
    "item_id": T.StringType(),
    "dept_id": T.StringType(),
    "cat_id": T.StringType(),
    "store_id": T.StringType(),
    "state_id": T.StringType(),
}
FEED_TYPES = {
    "record_id": T.LongType(),
    "store_id": T.StringType(),
    "item_id": T.StringType(),
    "sale_date": T.DateType(),
    "units_sold": T.IntegerType(),
    "sell_price": T.DoubleType(),
    "loaded_at": T.TimestampType(),
    "batch_id": T.StringType(),
    "source_file": T.StringType(),
}
FEED_SCHEMA = T.StructType([T.StructField(k, v, True) for k, v in FEED_TYPES.items()])


def table_path(data_dir: str, name: str) -> str:
    """Path of one table file inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _input_error(path: str, kind: str, error: PySparkException) -> ShelfcastError:
    """Spark knows whether a path exists, whatever store it is in."""
    if error.getCondition() == "PATH_NOT_FOUND":
        return InputMissingError(f"input not found: {path}")
    return InputUnreadableError(f"input cannot be read as {kind}: {path}: {error}")


def read_table(spark: SparkSession, path: str, required: dict | list | None = None) -> DataFrame:
    """Read one Parquet table, checking presence, readability and columns.

    ``required`` maps column name to declared type (or lists names); those
    columns are cast to their types in place, other columns pass through.
    """
    try:
        df = spark.read.parquet(path)
        columns = df.columns
    except AnalysisException as exc:
        raise _input_error(path, "Parquet", exc) from exc
    if required:
        names = list(required)
        missing = [c for c in names if c not in columns]
        if missing:
            raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
        if isinstance(required, dict):
            casts = {
                c: F.col(c).cast(t)
                for c, t in required.items()
                if df.schema[c].dataType != t
            }
            if casts:
                df = df.withColumns(casts)
    return df


def day_columns(df: DataFrame) -> list[str]:
    """The d_N columns of a wide frame, in ascending day order."""
    found = [(int(m.group(1)), c) for c in df.columns if (m := DAY_COLUMN.match(c))]
    return [c for _, c in sorted(found)]


def read_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales export: six id columns and one integer column per day."""
    df = read_table(spark, table_path(data_dir, "sales_wide"), WIDE_ID_TYPES)
    casts = {c: F.col(c).cast("int") for c in day_columns(df) if df.schema[c].dataType != T.IntegerType()}
    return df.withColumns(casts) if casts else df


CALENDAR_REQUIRED = ("d", "date", "wm_yr_wk")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading calendar; ``d``, ``date`` and ``wm_yr_wk`` are required,
    the other declared columns are cast when present."""
    df = read_table(spark, table_path(data_dir, "calendar_days"), {c: CALENDAR_TYPES[c] for c in CALENDAR_REQUIRED})
    casts = {c: F.col(c).cast(t) for c, t in CALENDAR_TYPES.items() if c in df.columns and df.schema[c].dataType != t}
    return df.withColumns(casts) if casts else df


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "sell_prices"), PRICE_TYPES)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "daily_sales_feed"), FEED_TYPES)


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        table_path(data_dir, "forecast_submissions"),
        {"model": T.StringType(), "id": T.StringType(), "submitted_at": T.TimestampType()},
    )


def read_dev_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        table_path(data_dir, "dev_subsets"),
        ["subset_id", "store_ids", "product_ids", "criteria", "product_metadata"],
    )


#: The raw exports and the columns that each must have.
RAW_TABLES = {
    "sales_wide": WIDE_ID_TYPES,
    "calendar_days": {c: CALENDAR_TYPES[c] for c in CALENDAR_REQUIRED},
    "sell_prices": PRICE_TYPES,
}


def import_csv(spark: SparkSession, path: str, required: dict[str, T.DataType], table: str) -> None:
    """Write a CSV export with a header row to ``table`` as typed Parquet.

    Columns are found by name, in any order.  Columns of RAW_TABLES and the
    days d_N get their declared types, others stay text.  Text is kept as it
    stands, between quotes also line breaks and doubled quotes.  An empty field
    is NULL, but empty text in a required text column.  A value that doesn't
    fit its column's type makes the file unreadable.  A missing file, an
    unreadable one and missing columns each raise their own error.  Since a
    quoted field may hold line breaks, each file is read by one task.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST", enforceSchema=False)
    try:
        names = reader.csv(path).columns
    except PySparkException as error:
        raise _input_error(path, "CSV", error) from error
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")
    types = CALENDAR_TYPES | PRICE_TYPES | WIDE_ID_TYPES
    kind = lambda name: T.IntegerType() if DAY_COLUMN.match(name) else types.get(name, T.StringType())
    rows = reader.schema(T.StructType([T.StructField(name, kind(name)) for name in names])).csv(path)
    rows = rows.fillna("", subset=[c for c, t in required.items() if t == T.StringType()])
    try:
        rows.write.parquet(table)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        reason = next((line for line in str(error).splitlines() if "Caused by" in line), "")
        raise InputUnreadableError(f"input cannot be read as CSV: {path}: {reason}") from error
