"""Spark session settings and the shared working folder.

Stage outputs, run tables and model folders live under one shared folder.
On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (a path every executor can reach); a caller may
also name another with ``lapse.work.dir``. Only local runs and tests set
these themselves, and only when they are unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_KEY = "lapse.work.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "lapse", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the checkpoint folder, setting one only when none is set.

    On a cluster the setting always comes from the cluster. A local run
    without one gets a fresh folder of its own under the system temporary
    folder (or ``fallback``).
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = fallback or tempfile.mkdtemp(prefix="lapse-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage outputs, run tables and saved models."""
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit
    return os.path.join(ensure_checkpoint_dir(spark).rstrip("/"), "lapse")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the working folder for one run of one job."""
    return os.path.join(work_dir(spark), name, uuid.uuid4().hex)


@contextmanager
def smaller_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python functions of what is computed inside get at most ``rows`` rows at a time, so that long ones take less memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), rows) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
