"""Reading the subscriber tables.

Tables are Parquet folders or files named after the table inside one base
folder. Reading goes through ``spark.read.parquet``, so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXTRACT = "churn_extract"
REQUESTS = "scoring_requests"
OUTCOMES = "churn_outcomes"
STORE = "prediction_store"
REGISTRY = "source_registry"
LANDED = "landed_files"
MANIFEST = "file_manifest"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def written(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to a new folder and read back from there."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
