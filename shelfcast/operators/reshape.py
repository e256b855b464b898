"""Reshaping and enrichment of the sales data.

``pack_days`` turns the day columns of the wide export into one array per
wide row; ``wide_to_long`` spreads that array over rows, and ``dated_panel``
over weeks first, so that weekly prices are joined once a week, not once a
day.  The day id and day number of each array position are plan-time literals
taken from the column names, so no per-row parsing is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import MissingColumnsError, ValidationError
from shelfcast.sources.tables import DAY_COLUMN, day_columns

WIDE_RENAMES = {"item_id": "product_id", "dept_id": "department_id", "cat_id": "category_id"}
LONG_ID_COLUMNS = ["product_id", "department_id", "category_id", "store_id", "state_id"]


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _texts(days: list[str]) -> str:
    return "array(" + ", ".join("'" + c + "'" for c in days) + ")"


def _numbers(days: list[str]) -> str:
    return "array(" + ", ".join(str(int(DAY_COLUMN.match(c).group(1))) for c in days) + ")"


def pack_days(sales: DataFrame, spread: bool = True) -> DataFrame:
    """The wide export with its ``d_N`` columns as one array ``day_units``, in
    ascending day order; columns that start with ``_`` are kept.

    Spark compiles steps over the few packed columns, which it doesn't do for
    thousands of day columns.  When the input arrives in fewer partitions than
    the cluster has cores (one large file), rows are spread round-robin.
    """
    _require(sales, ["item_id", "dept_id", "cat_id", "store_id", "state_id"], "sales export")
    days = day_columns(sales)
    if not days:
        raise MissingColumnsError("sales export has no d_N day columns")
    packed = sales.selectExpr(
        "item_id AS product_id",
        "dept_id AS department_id",
        "cat_id AS category_id",
        "store_id",
        "state_id",
        *[c for c in sales.columns if c.startswith("_")],
        "CAST(array(" + ", ".join(_sql_name(c) for c in days) + ") AS ARRAY<INT>) AS day_units",
    )
    if spread:
        cores = sales.sparkSession.sparkContext.defaultParallelism
        if packed.rdd.getNumPartitions() < cores:
            packed = packed.repartition(cores)
    return packed


def unpack_days(packed: DataFrame, days: list[str], with_day_num: bool = False) -> DataFrame:
    """One row per packed row and day: ``(day_id, units_sold)`` beside the ids."""
    keep = [c for c in packed.columns if c.startswith("_")]
    out = [*LONG_ID_COLUMNS, f"element_at({_texts(days)}, _pos + 1) AS day_id", "units_sold"]
    if with_day_num:
        out.append(f"element_at({_numbers(days)}, _pos + 1) AS day_num")
    exploded = packed.selectExpr(*LONG_ID_COLUMNS, *keep, "posexplode(day_units) AS (_pos, units_sold)")
    return exploded.selectExpr(*out, *keep)


def wide_to_long(sales: DataFrame, with_day_num: bool = False, spread: bool = True) -> DataFrame:
    """Melt every ``d_N`` column into rows of ``(day_id, units_sold)``.

    Zeros, NULLs and negative cells are all kept; item, department and
    category ids are renamed; ``id`` is dropped.  Rows = wide rows x days.
    """
    return unpack_days(pack_days(sales, spread), day_columns(sales), with_day_num)


def dated_panel(packed: DataFrame, days: list[str], calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily rows of packed sales with their date, week and weekly price.

    The same rows as ``attach_prices(attach_calendar(long, calendar), prices)``.
    Each packed row is first cut into weeks, which meet the prices, and only
    then into days: the join moves a seventh of the rows.
    """
    _require(calendar, ["d", "date"], "calendar")
    spark = packed.sparkSession
    listed = spark.range(1).selectExpr(f"posexplode({_texts(days)}) AS (pos, day_id)")
    numbered = listed.selectExpr("pos", "day_id", f"element_at({_numbers(days)}, pos + 1) AS day_num")
    # One row per week of the trading history, sorted so that each use sees the same order.
    weeks = F.broadcast(
        attach_calendar(numbered, calendar)
        .groupBy("week_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "day_id", "day_num", "date"))).alias("_days"))
    )
    blocks = packed.crossJoin(weeks).selectExpr(
        *LONG_ID_COLUMNS, "week_id", "transform(_days.pos, p -> day_units[p]) AS _units"
    )
    dated = weeks.withColumnRenamed("week_id", "_week")
    priced = attach_prices(blocks, prices).join(F.broadcast(dated), F.col("week_id").eqNullSafe(F.col("_week")))
    exploded = priced.selectExpr(*LONG_ID_COLUMNS, "week_id", "sell_price", "_days", "posexplode(_units) AS (_at, units_sold)")
    return exploded.selectExpr(
        *LONG_ID_COLUMNS, "_days[_at].day_id AS day_id", "units_sold", "_days[_at].date AS date", "week_id", "sell_price", "_days[_at].day_num AS day_num"
    )


def day_number(col: Column | str) -> Column:
    """Integer N of a ``d_N`` id; NULL when the id does not have that form."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^d_(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def with_day_num(df: DataFrame, col: str = "day_id", out: str = "day_num") -> DataFrame:
    """Add the integer day number of ``d_N`` ids; NULL marks an unparsable id."""
    return df.withColumn(out, day_number(col))


def count_bad_day_ids(df: DataFrame, col: str = "day_id") -> int:
    """Number of ids that are not ``d_`` followed by digits (one small job)."""
    return df.filter(day_number(col).isNull()).count()


def assert_day_ids(df: DataFrame, col: str = "day_id") -> None:
    bad = count_bad_day_ids(df, col)
    if bad:
        raise ValidationError(f"{bad} day ids are not of the form d_N")


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Calendar with parsed date and day number; one row per calendar day."""
    _require(calendar, ["d", "date", "wm_yr_wk"], "calendar")
    return calendar.withColumns(
        {"date": F.to_date("date"), "day_num": day_number("d")}
    )


def attach_calendar(long: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join of long sales to the calendar on ``day_id = d``.

    Adds ``date`` and ``week_id``; days absent from the calendar vanish.  The
    calendar holds one row per day, so it is bounded by the number of days
    in the trading history (thousands of rows) and is broadcast.
    """
    _require(calendar, ["d", "date"], "calendar")
    cal = F.broadcast(
        calendar.select(
            F.col("d"),
            F.to_date("date").alias("date"),
            F.col("wm_yr_wk").cast("int").alias("week_id"),
        )
    )
    return long.join(cal, long["day_id"] == cal["d"], "inner").drop("d")


PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]


def by_price_key(prices: DataFrame) -> DataFrame:
    """Prices dealt out by store, item and week, ready to be grouped by them.

    Nearly every key is listed once, so grouping before a shuffle saves nothing,
    yet holds all keys of a file split in memory, and a small price file has
    tens of millions.  Here a task groups about a million.  Up to 200 parts,
    Spark writes a shuffle without holding its rows.
    """
    cores = prices.sparkSession.sparkContext.defaultParallelism
    return prices.repartition(min(200, max(cores, prices.count() // 1_000_000 + 1)), *PRICE_KEY)


def attach_prices(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join of weekly prices on store, product and week; NaN becomes NULL.

    Unmatched rows keep a NULL price.  Both sides grow with the data, so they
    are merged after a shuffle.  Left to itself, Spark goes by the size of the
    price files and broadcasts them when they are small, but repeating prices
    pack millions of rows into a few megabytes, which the driver then has to hold.
    """
    p = prices.select(
        F.col("store_id").alias("_p_store"),
        F.col("item_id").alias("_p_item"),
        F.col("wm_yr_wk").alias("_p_week"),
        F.nanvl(F.col("sell_price"), F.lit(None).cast("double")).alias("_p_price"),
    )
    joined = panel.join(
        p.hint("merge"),
        (panel["store_id"] == p["_p_store"])
        & (panel["product_id"] == p["_p_item"])
        & (panel["week_id"] == p["_p_week"]),
        "left",
    )
    return joined.drop("_p_store", "_p_item", "_p_week").withColumnRenamed("_p_price", "sell_price")


def long_to_wide(panel: DataFrame, days: list[int], id_expr: Column | None = None) -> DataFrame:
    """Pivot long rows back to one row per series with one ``d_N`` column per day.

    The pivot values are passed explicitly, so Spark needs no extra job to
    find them and the output schema is fixed.
    """
    ident = id_expr if id_expr is not None else F.concat_ws("_", "product_id", "store_id", F.lit("evaluation"))
    wide = (
        panel.withColumn("id", ident)
        .groupBy("id")
        .pivot("day_num", days)
        .agg(F.first("units_sold", ignorenulls=True))
    )
    return wide.select("id", *[F.col(str(d)).cast("int").alias(f"d_{d}") for d in days])
