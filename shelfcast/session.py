"""Session helpers: a local session for tools and tests, and the shared
checkpoint folder that jobs use to cut lineage.

On a cluster the session is created by the platform and names a shared
``spark.checkpoint.dir``; jobs read that setting and never invent a
machine-local folder.  ``local_session`` is for laptops and tests only and
sets a checkpoint folder only when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from shelfcast.errors import ShelfcastError

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app_name: str = "shelfcast",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Start (or reuse) a local session with settings suited to the panel jobs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "10g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir is None:
        active = SparkSession.getActiveSession()
        checkpoint_dir = checkpoint_folder(active) if active else tempfile.mkdtemp(prefix="shelfcast-ckpt-")
    spark = builder.config(_CHECKPOINT_KEY, checkpoint_dir).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When it is unset and the session runs in local mode, every task runs on
    this one machine, so a fresh local folder is set as the session's
    checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-ckpt-"))
        value = sc.getCheckpointDir()
    if not value:
        raise ShelfcastError("set spark.checkpoint.dir to a folder that all executors share")
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_folder(spark).rstrip('/')}/shelfcast/{name}-{uuid.uuid4().hex}"
