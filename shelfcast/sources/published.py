"""Tables that a job replaces as a whole, under a stable place.

Each version is a folder of its own.  A log beside them says which one counts:
publishing adds a line to it, so readers find either the old version or the
new one, and a job that fails before that leaves the old one as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_folder


def place(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the jobs of a data folder keep a table: the same place in every session."""
    folder = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex
    return f"{checkpoint_folder(spark).rstrip('/')}/shelfcast/published/{folder}/{name}"


def new_version(table: str) -> str:
    """A fresh folder to write the next version to."""
    return f"{table}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make a written version the one that readers find."""
    spark.createDataFrame([(version, time.time_ns())], "path string, published_ns long").write.mode("append").parquet(f"{table}/log")


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the version that counts, or None if none was published."""
    try:
        log = spark.read.schema("path string, published_ns long").parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return log.agg(F.max_by("path", "published_ns")).first()[0]
