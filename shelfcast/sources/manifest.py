"""File manifest: SHA-256 of expected input files as a table.

Files are read with Spark's ``binaryFile`` source and hashed by executors
(``sha2`` of the content), so no file passes through the driver.  Each
file is read whole by one task; Spark refuses single files over 2 GB.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_manifest(spark: SparkSession, folder: str, expected: list[str]) -> DataFrame:
    """One row per expected name: sha256 (or MISSING) and size in bytes.

    A table stored as a folder of part files has the SHA-256 of its files'
    sorted hashes, joined by commas, and their total size."""
    names = spark.createDataFrame([(n,) for n in expected], "file_name string")
    absent = names.select("file_name", F.lit("MISSING").alias("sha256"), F.lit(None).cast("bigint").alias("size_bytes"))
    try:
        # a glob, unlike a list of paths, allows for names that do not exist
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{{{','.join(expected)}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return absent
    steps = F.split("path", "/")
    name = F.element_at(F.array_intersect(steps, F.array(*[F.lit(n) for n in expected])), -1)
    hashed = files.select(name.alias("file_name"), (F.element_at(steps, -1) == name).alias("single"), F.sha2("content", 256).alias("hash"), "length")
    found = hashed.groupBy("file_name").agg(
        F.when(F.bool_and("single"), F.max("hash")).otherwise(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ","), 256)).alias("sha256"),
        F.sum("length").alias("size_bytes"),
    )
    return names.join(found, "file_name", "left").select("file_name", F.coalesce("sha256", F.lit("MISSING")).alias("sha256"), "size_bytes")
