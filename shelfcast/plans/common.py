"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it
    back, cutting lineage so several consumers reuse one computation and a
    lost executor does not replay the whole plan."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, name: str) -> str:
    """Write a result table to a fresh folder under the checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path
