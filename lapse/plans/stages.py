"""Pipeline stages that write their tables: clean, features and split, with
versioned stage folders and lineage records.

A stage folder holds exactly the rows of its last write, so any reader can
open it. New rows are written beside it (``<stage>.new-...``) and take its place
by renaming; the earlier rows stay beside it (``<stage>.old-...``), as nothing is
deleted. A write that fails leaves the folder alone. If a run ends between the
two renames, the next one that looks for the stage completes the second.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.contract import SEED, TELECOM, Contract
from lapse.functions.fingerprint import fingerprint
from lapse.operators import quality
from lapse.operators.cleaning import check_column_set, clean_table, engineer_features
from lapse.operators.split import split_sizes, stratified_split


class StageFailed(RuntimeError):
    """A stage stopped the run (for example a failed quality gate)."""


def clean_schema(contract: Contract = TELECOM) -> T.StructType:
    fields = []
    for f in contract.fields:
        if f.name == "SeniorCitizen":
            dtype = T.StringType()
        elif f.kind == "int":
            dtype = T.LongType()
        elif f.kind == "float":
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _turn(name: str) -> tuple[str, bool]:
    """When a folder beside a stage was set aside or written, and whether it is the new one."""
    kind, _, turn = name.rpartition(".")[2].partition("-")
    return turn, kind == "new"


def stage_folder(spark: SparkSession, stage_path: str) -> str | None:
    """The stage's folder, after completing a replacement that broke off; None if nothing was ever written."""
    fs, p = _fs(spark, stage_path)
    if fs.exists(p):
        return stage_path
    if not fs.exists(p.getParent()):
        return None
    whole = lambda s: fs.exists(_fs(spark, os.path.join(s.getPath().toString(), "_SUCCESS"))[1])
    beside = [s for s in fs.listStatus(p.getParent()) if s.getPath().getName().startswith((f"{p.getName()}.new-", f"{p.getName()}.old-")) and whole(s)]
    # Only a replacement moves the stage away. The rows that it was to bring are the newest.
    newest = max((s.getPath() for s in beside), key=lambda path: _turn(path.getName()), default=None)
    return stage_path if newest is not None and fs.rename(newest, p) else None


def write_stage_table(df: DataFrame, stage_path: str, partition_by=None) -> str:
    """Replace the stage's rows by ``df``; returns the stage's folder."""
    spark, turn = df.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    there = stage_folder(spark, stage_path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{stage_path}.new-{turn}")
    fs, p = _fs(spark, stage_path)
    if there and not fs.rename(p, _fs(spark, f"{stage_path}.old-{turn}")[1]):
        raise OSError(f"{stage_path} could not be moved aside")
    if not fs.rename(_fs(spark, f"{stage_path}.new-{turn}")[1], p):
        raise OSError(f"the new rows could not be moved to {stage_path}")
    return stage_path


def read_stage(spark: SparkSession, stage_path: str, schema: T.StructType | None = None) -> DataFrame:
    if stage_folder(spark, stage_path) is None:
        raise FileNotFoundError(f"no rows were ever written to {stage_path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(stage_path)


def write_stage(df: DataFrame, stage: str, root: str, schema: T.StructType | None = None, partition_by=None) -> DataFrame:
    """Replace a stage's table and confirm it by reading it back: one row
    with rows written, rows read, columns and whether the read-back rows
    equal the written ones as a multiset (equal fingerprints)."""
    spark = df.sparkSession
    stage_path = os.path.join(root, stage)
    written = fingerprint(df).first()
    write_stage_table(df, stage_path, partition_by)
    back = read_stage(spark, stage_path, schema).select(*df.columns)
    read = fingerprint(back).first()
    return spark.createDataFrame(
        [(stage, int(written["rows"]), int(read["rows"]), len(df.columns), written["fingerprint"] == read["fingerprint"])],
        "stage string, rows_written bigint, rows_read bigint, columns int, same boolean",
    )


LINEAGE_SCHEMA = (
    "stage string, input_fingerprint string, output_fingerprint string, input_rows bigint, "
    "output_rows bigint, output_columns int, seed int"
)


def lineage_row(stage: str, source: DataFrame, output: DataFrame, seed: int | None = None) -> DataFrame:
    """One lineage row: fingerprints and row counts of input and output, the
    output column count and the seed (null when the stage has none)."""
    spark = output.sparkSession
    src = fingerprint(source).first()
    out = fingerprint(output).first()
    return spark.createDataFrame(
        [(stage, src["fingerprint"], out["fingerprint"], int(src["rows"]), int(out["rows"]), len(output.columns), seed)],
        LINEAGE_SCHEMA,
    )


def record_lineage(row: DataFrame, root: str) -> None:
    row.write.mode("append").parquet(os.path.join(root, "lineage"))


def clean_stage(raw: DataFrame, root: str, contract: Contract = TELECOM) -> tuple[DataFrame, DataFrame]:
    """Gate the raw extract; only when every rule passes write the clean
    table and its lineage. Returns (gate results, clean rows or no rows).
    A failed gate raises ``StageFailed`` after writing the rule results."""
    spark = raw.sparkSession
    gate = quality.quality_gate(raw, contract)
    gate_rows = gate.collect()
    gate_df = spark.createDataFrame(gate_rows, gate.schema)
    gate_df.write.mode("append").parquet(os.path.join(root, "quality_gate"))
    failing = [r["rule"] for r in gate_rows if r["rule"] != "ALL" and not r["passed"]]
    if failing:
        raise StageFailed(f"quality gate failed: {', '.join(failing)}")
    clean = clean_table(raw, contract)
    write_stage_table(clean, os.path.join(root, "clean"))
    record_lineage(lineage_row("clean", raw, clean), root)
    return gate_df, read_stage(spark, os.path.join(root, "clean"), clean_schema(contract))


def feature_stage(clean_input: DataFrame, root: str, contract: Contract = TELECOM) -> DataFrame:
    """Derive features for every clean row (input columns must be exactly
    the contract's), write the feature table and its lineage."""
    check_column_set(clean_input, contract)
    clean = clean_table(clean_input.select(*contract.names), contract)
    features = engineer_features(clean, contract)
    write_stage_table(features, os.path.join(root, "features"))
    record_lineage(lineage_row("features", clean_input, features), root)
    return features


def split_stage(features: DataFrame, root: str, contract: Contract = TELECOM, seed: int = SEED) -> DataFrame:
    """Split labelled feature rows, write them partitioned by split, and
    write a partition log (seed, fractions, sizes, input fingerprint)."""
    spark = features.sparkSession
    rows = stratified_split(features, contract, seed)
    write_stage_table(rows, os.path.join(root, "split"), partition_by="split")
    sizes = split_sizes(rows, contract)
    src = fingerprint(features).first()["fingerprint"]
    log = sizes.select(
        F.lit(seed).alias("seed"),
        F.lit("0.70/0.15/0.15").alias("fractions"),
        "split",
        "rows",
        "positives",
        F.lit(src).alias("input_fingerprint"),
    )
    log.write.mode("append").parquet(os.path.join(root, "partition_log"))
    record_lineage(lineage_row("split", features, rows, seed), root)
    return sizes
