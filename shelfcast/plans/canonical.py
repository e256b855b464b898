"""Canonical panel: the long daily store-by-product table every job reads.

Two builds are offered:

* ``raw_panel`` follows the export literally: melt, inner join to the
  calendar, left join to prices.  Repeated wide rows and repeated price rows
  multiply rows as plain joins do.  ``canonical_checks`` reports the three
  checks as a table and ``publish_panel`` refuses to publish when one fails.
* ``clean_panel_parts`` sets bad input aside with a reason (repeated series
  that disagree, negative units, conflicting prices) so that a validated
  panel can always be written.

De-duplication uses partial aggregates (``min``/``max`` of the whole row per
key), so many exact copies of one hot series collapse map-side before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.constants import DEV_LAST_DAY, PANEL_COLUMNS, PANEL_SCHEMA, REQUIRED_PANEL_COLUMNS
from shelfcast.errors import MissingColumnsError, ValidationError
from shelfcast.operators.quality import series_with_repeats
from shelfcast.operators.reshape import PRICE_KEY, by_price_key, dated_panel, pack_days, unpack_days
from shelfcast.plans.common import materialize
from shelfcast.session import checkpoint_folder
from shelfcast.sources.published import new_version, place, publish
from shelfcast.sources.tables import (
    day_columns,
    read_calendar,
    read_prices,
    read_sales_wide,
    table_path,
)


def _null_double():
    return F.lit(None).cast("double")


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows exactly as the export gives them, before any cleaning."""
    sales = read_sales_wide(spark, data_dir)
    panel = dated_panel(pack_days(sales), day_columns(sales), read_calendar(spark, data_dir), read_prices(spark, data_dir))
    return panel.select(*PANEL_COLUMNS)


def repeating_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel rows of every series with a repeated (date, store, product) key.

    One pass over the panel finds these series; only their rows are made again
    and written, so that a closer look doesn't compute the whole panel each time."""
    sales = read_sales_wide(spark, data_dir)
    calendar, prices = read_calendar(spark, data_dir), read_prices(spark, data_dir)
    packed = materialize(pack_days(sales), "packed-sales")
    panel = lambda part: dated_panel(part, day_columns(sales), calendar, prices).select(*PANEL_COLUMNS)
    series = _small_keys(series_with_repeats(panel(packed)).toDF("_store", "_product"))
    same = F.col("store_id").eqNullSafe(F.col("_store")) & F.col("product_id").eqNullSafe(F.col("_product"))
    return materialize(panel(packed.join(series, same, "left_semi")), "repeating-series")


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

CHECK_ORDER = ["missing_columns", "negative_units", "duplicate_keys"]
# Days that the checks count side by side, in one group of a series.
CHECKED_DAYS = 28


def canonical_checks(panel: DataFrame) -> DataFrame:
    """The three canonical checks as rows of (check_name, violations, passed).

    Missing columns are counted from the schema; negative units and repeated
    (date, store, product) keys come from one aggregation pass.  It groups a
    series by spans of days and counts each day of a span in a column of its
    own, since a group for every day would hold and shuffle the whole panel.
    """
    spark = panel.sparkSession
    missing = [c for c in REQUIRED_PANEL_COLUMNS if c not in panel.columns]
    if missing:
        stats = spark.range(1).select(
            F.lit(None).cast("bigint").alias("negative_units"),
            F.lit(None).cast("bigint").alias("duplicate_keys"),
        )
    else:
        day = F.unix_date("date")
        # Rows without a date are a group of their own, all counted as its day 0.
        place_in_span = F.coalesce(F.pmod(day, F.lit(CHECKED_DAYS)), F.lit(0))
        spans = panel.select("store_id", "product_id", "units_sold", F.floor(day / CHECKED_DAYS).alias("_span"), place_in_span.alias("_place"))
        counts = [f"_rows_{i}" for i in range(CHECKED_DAYS)]
        per_span = spans.groupBy("store_id", "product_id", "_span").agg(
            F.count_if(F.col("units_sold") < 0).alias("_neg"),
            *[F.count_if(F.col("_place") == i).alias(c) for i, c in enumerate(counts)],
        )
        repeated = sum(((F.col(c) > 1).cast("bigint") for c in counts), F.lit(0))
        stats = per_span.agg(
            F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("negative_units"),
            F.coalesce(F.sum(repeated), F.lit(0)).cast("bigint").alias("duplicate_keys"),
        )
    rows = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("missing_columns").alias("check_name"), F.lit(len(missing)).cast("bigint").alias("violations")),
                F.struct(F.lit("negative_units").alias("check_name"), F.col("negative_units").alias("violations")),
                F.struct(F.lit("duplicate_keys").alias("check_name"), F.col("duplicate_keys").alias("violations")),
            )
        )
    )
    return rows.withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))


def assert_canonical(panel: DataFrame) -> None:
    """Raise on the first failed check, in the documented order."""
    missing = [c for c in REQUIRED_PANEL_COLUMNS if c not in panel.columns]
    if missing:
        raise MissingColumnsError(f"panel lacks required columns: {', '.join(missing)}")
    result = {r["check_name"]: r["violations"] for r in canonical_checks(panel).collect()}
    if result["negative_units"]:
        raise ValidationError(f"panel has {result['negative_units']} rows with negative units_sold")
    if result["duplicate_keys"]:
        raise ValidationError(f"panel has {result['duplicate_keys']} repeated (date, store_id, product_id) keys")


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel to a new folder as Parquet, partitioned by store.

    Spark rebalances the rows by store: a store with a large share of all rows
    is written by many tasks, a small one to a single file.  Rows are sorted by
    day within a file, so Parquet row-group statistics let later day-range
    filters skip most of it.
    """
    panel.hint("rebalance", "store_id").sortWithinPartitions("store_id", "day_num").write.partitionBy("store_id").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def publish_panel(spark: SparkSession, panel: DataFrame, table: str) -> DataFrame:
    """Write the panel once, check what was written, and publish it.

    Returns the written rows.  A failed check raises its own error; earlier
    output then stays the one that readers find."""
    missing = [c for c in REQUIRED_PANEL_COLUMNS if c not in panel.columns]
    if missing:
        raise MissingColumnsError(f"panel lacks required columns: {', '.join(missing)}")
    version = new_version(table)
    write_panel(panel, version)
    written = read_panel(spark, version)
    assert_canonical(written)
    publish(spark, table, version)
    return written


# --------------------------------------------------------------------------
# Clean build with quarantine
# --------------------------------------------------------------------------

QUARANTINE_COLUMNS = [
    "reason",
    "store_id",
    "product_id",
    "department_id",
    "category_id",
    "state_id",
    "day_id",
    "units_sold",
    "week_id",
    "sell_price",
]


# Largest key set (rows) that is broadcast; bigger sets use a shuffle join.
BROADCAST_KEY_LIMIT = 1_000_000


def _small_keys(keys: DataFrame) -> DataFrame:
    """Materialise a key set and hint a broadcast only when its measured row
    count is within ``BROADCAST_KEY_LIMIT``; otherwise leave the join to a
    shuffle."""
    checkpoint_folder(keys.sparkSession)  # raises if there is none
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEY_LIMIT else keys


def _resolve_copies(packed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """De-duplicate packed rows of series that appear more than once in the export.

    Returns (kept packed rows, packed rows of series whose copies disagree).

    The set of series with several wide rows comes from a two-column scan
    with partial aggregation, and is broadcast only after a size check.
    Series with one wide row pass straight through.  Rows of repeated series
    are grouped with partial aggregation, so many exact copies of a hot series
    collapse map-side; a series whose copies differ on any day (units or
    NULL-ness) or in an id column is set aside whole.
    """
    repeated = _small_keys(
        packed.groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select("store_id", "product_id")
    )
    keys = ["store_id", "product_id"]
    single = packed.join(repeated, keys, "left_anti")
    multi = packed.join(repeated, keys, "left_semi")
    content = F.struct(*[c for c in packed.columns if c not in keys])
    per_series = multi.groupBy(*keys).agg(F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    resolved = per_series.filter(same).select(*keys, "_lo.*")
    conflicting = multi.join(per_series.filter(~same).select(*keys), keys, "left_semi")
    return single.unionByName(resolved), conflicting


def resolved_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One price per (store, item, week); keys with two or more different
    non-NULL prices get a NULL price and their rows are set aside."""
    clean = prices.withColumn("sell_price", F.nanvl("sell_price", _null_double()))
    per_key = by_price_key(clean).groupBy(*PRICE_KEY).agg(
        F.min("sell_price").alias("_lo"), F.max("sell_price").alias("_hi")
    )
    conflict = per_key["_lo"] != per_key["_hi"]
    resolved = per_key.select(
        *PRICE_KEY,
        F.when(conflict, _null_double()).otherwise(F.col("_lo")).alias("sell_price"),
    )
    bad_keys = per_key.filter(conflict).select(*PRICE_KEY)
    rejected = clean.join(bad_keys, PRICE_KEY, "left_semi").distinct()
    return resolved, rejected


def clean_panel_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean panel and the quarantine table, both lazy.

    Only the packed sales are written at once, to the checkpoint folder.  The
    two tables scan them six times, and a scan of the wide export costs the
    driver and each task far more, as it plans thousands of columns.

    Kept rows: one per (store_id, product_id, day_num); units are NULL or at
    least 0; store ids are compared exactly.  Quarantine rows carry a reason:
    ``duplicate_series``, ``negative_units`` or ``conflicting_price``.
    """
    sales = read_sales_wide(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    prices, rejected_prices = resolved_prices(read_prices(spark, data_dir))
    days = day_columns(sales)
    packed, conflicting = _resolve_copies(materialize(pack_days(sales.withColumnRenamed("id", "_id")), "packed-sales"))
    negative = F.coalesce(F.col("units_sold") < 0, F.lit(False))
    panel = dated_panel(packed, days, calendar, prices).filter(~negative).select(*PANEL_COLUMNS)

    with_negative = packed.filter(F.array_min("day_units") < 0)
    neg_rows = dated_panel(with_negative, days, calendar, prices).filter(negative).withColumn("reason", F.lit("negative_units"))
    dup_rows = unpack_days(conflicting, days).drop("_id").dropDuplicates().join(
        F.broadcast(calendar.select("d", F.col("wm_yr_wk").alias("week_id"))),
        F.col("day_id") == F.col("d"),
        "inner",
    ).withColumns({"reason": F.lit("duplicate_series"), "sell_price": _null_double()})
    price_rows = rejected_prices.select(
        F.lit("conflicting_price").alias("reason"),
        "store_id",
        F.col("item_id").alias("product_id"),
        F.lit(None).cast("string").alias("department_id"),
        F.lit(None).cast("string").alias("category_id"),
        F.lit(None).cast("string").alias("state_id"),
        F.lit(None).cast("string").alias("day_id"),
        F.lit(None).cast("int").alias("units_sold"),
        F.col("wm_yr_wk").alias("week_id"),
        "sell_price",
    )
    quarantine = (
        dup_rows.select(*QUARANTINE_COLUMNS)
        .unionByName(neg_rows.select(*QUARANTINE_COLUMNS))
        .unionByName(price_rows)
    )
    return panel, quarantine


def write_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean panel and the quarantine table of a data folder; returns the written panel."""
    return publish_clean_panel(spark, *clean_panel_parts(spark, data_dir), data_dir)


def publish_clean_panel(spark: SparkSession, panel: DataFrame, quarantine: DataFrame, data_dir: str) -> DataFrame:
    written = publish_panel(spark, panel, place(spark, data_dir, "clean_panel"))
    table = place(spark, data_dir, "quarantine")
    version = new_version(table)
    quarantine.write.parquet(version)
    publish(spark, table, version)
    return written


# --------------------------------------------------------------------------
# Panel store: the clean panel written once per session and input folder
# --------------------------------------------------------------------------

_STORE: dict[tuple, DataFrame] = {}


def store_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the session and the exact input files of the panel, so that
    changed files are never mistaken for those already worked on.  Spark lists
    the files, wherever they are, without reading them."""
    paths = [table_path(data_dir, name) for name in ("sales_wide", "calendar_days", "sell_prices")]
    files = spark.read.format("binaryFile").load(paths)
    stamp = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return (id(spark.sparkContext._jsc), data_dir, checkpoint_folder(spark), *stamp)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel over days 1..1941 (and any later days in the export).

    The panel is written to the shared checkpoint folder once (partitioned by
    store, sorted by series and day) and read back, which cuts lineage for
    every job that follows and lets Parquet statistics prune day ranges.
    """
    key = store_key(spark, data_dir)
    if key not in _STORE:
        _STORE[key] = write_clean_panel(spark, data_dir)
    return _STORE[key]


def development_panel(spark: SparkSession, data_dir: str, last_day: int = DEV_LAST_DAY) -> DataFrame:
    """The clean panel without the protected holdout (day_num <= last_day)."""
    return clean_panel(spark, data_dir).filter(F.col("day_num") <= last_day)


def panel_series(panel: DataFrame) -> DataFrame:
    """Distinct series with their hierarchy columns."""
    return panel.select("store_id", "product_id", "department_id", "category_id", "state_id").distinct()
