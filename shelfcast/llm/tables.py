"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import scratch_path

#: 64-bit words of the filter that goes to every executor: 4 MB of bits, however large the tables are.
FILTER_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of every document; a null text becomes the empty text."""
    return read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a result to the session's shared checkpoint folder and read it
    back: later steps then neither repeat the work nor depend on executors
    that may be lost.  ``options`` are those of the Parquet writer."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_wanted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column "wanted", which is false only if ``keys`` lacks the row's ``key``.

    Rows that aren't wanted need no shuffle to meet ``keys``.  The filter has a
    fixed size: with more keys, more rows are marked that have no partner, so
    a join must follow, but no partner is ever missed."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))
    bits = (
        keys.select(place.alias("place"))
        .select(F.shiftright("place", 6).alias("filter_word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
        .groupBy("filter_word")
        .agg(F.bit_or("bit").alias("filter_bits"))
    )
    met = rows.withColumn("filter_word", F.shiftright(place, 6)).join(F.broadcast(bits), "filter_word", "left")
    wanted = F.coalesce(F.getbit("filter_bits", (place % 64).cast("int")) == 1, F.lit(False))
    return met.withColumn("wanted", wanted).drop("filter_word", "filter_bits")
