"""Landed export files: CSV scanning by each file's own header and
verification against the manifest.

Files arrive as whole binary contents (one row per file). Lines and fields
are split with built-in array functions and exploded, so each file is
parsed by the task that holds it and the rows are then spread by Spark like
any other table; nothing passes through Python.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.contract import INT, TELECOM, Contract
from lapse.functions.columns import numeric_value
from lapse.sources.tables import path_exists

#: The record of loaded files.
FILES = "sha256 string, path string, rows bigint, load string"
BOM = "﻿"


def _lines(content) -> "F.Column":
    """Lines of a UTF-8 content: a leading byte-order mark removed, split at
    line feeds, a final empty piece dropped, a trailing carriage return
    removed from each line. An empty content has no lines."""
    text = F.regexp_replace(content.cast("string"), "^" + BOM, "")
    pieces = F.split(text, "\n", -1)
    trimmed = F.when(
        (F.size(pieces) > 0) & (F.element_at(pieces, -1) == ""), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    return F.transform(trimmed, lambda line: F.regexp_replace(line, "\r$", ""))


def scan_csv(landed: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """One row per data line: path, line number (1 for the first data line)
    and the contract columns as text, each taken from the field whose header
    name equals it; missing fields and columns are null."""
    files = landed.select("path", _lines(F.col("content")).alias("lines")).where(F.size("lines") > 0)
    files = files.select("path", F.split(F.element_at("lines", 1), ",", -1).alias("header"), "lines")
    rows = files.select("path", "header", F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "text"))
    rows = rows.select("path", (F.col("pos") + 1).cast("bigint").alias("line"), "header", F.split("text", ",", -1).alias("fields"))
    cols = []
    for name in contract.names:
        idx = F.array_position(F.col("header"), name)
        value = F.when((idx > 0) & (idx <= F.size("fields")), F.element_at(F.col("fields"), idx.cast("int")))
        cols.append(value.alias(name))
    return rows.select("path", "line", *cols)


def file_shapes(landed: DataFrame) -> DataFrame:
    """Per landed file: path, lower-case SHA-256, data rows and header
    columns."""
    lines = _lines(F.col("content"))
    header = F.element_at(lines, 1)
    return landed.select(
        "path",
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.greatest(F.size(lines) - 1, F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.size(lines) > 0, F.size(F.split(header, ",", -1))).otherwise(F.lit(0)).cast("int").alias("columns"),
    )


def verify_source_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per path landed or listed, with digest and shape checks and
    a status: missing, unlisted, digest_mismatch, shape_mismatch or ok."""
    shapes = file_shapes(landed).withColumn("landed", F.lit(True))
    listed = manifest.select(
        "path",
        F.lower("sha256").alias("expected_sha256"),
        F.col("rows").alias("m_rows"),
        F.col("columns").alias("m_columns"),
        F.lit(True).alias("listed"),
    )
    both = shapes.join(listed, "path", "full_outer")
    landed_flag = F.coalesce("landed", F.lit(False))
    listed_flag = F.coalesce("listed", F.lit(False))
    status = (
        F.when(~landed_flag, F.lit("missing"))
        .when(~listed_flag, F.lit("unlisted"))
        .when(F.col("sha256") != F.col("expected_sha256"), F.lit("digest_mismatch"))
        .when((F.col("rows") != F.col("m_rows")) | (F.col("columns") != F.col("m_columns")), F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "path",
        landed_flag.alias("landed"),
        listed_flag.alias("listed"),
        "sha256",
        "expected_sha256",
        "rows",
        "columns",
        status.alias("status"),
    )


def typed_rows(scanned: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Scanned lines with numbers in the required numeric columns; what isn't
    a number of the right kind is null, and text stays as it was written."""
    cols = []
    for f in contract.fields:
        value = numeric_value(scanned, f.name)
        if f.kind == INT:
            value = F.when(value == F.floor(value), value.try_cast("bigint"))
        cols.append((value if f.is_numeric and not f.optional else F.col(f.name)).alias(f.name))
    return scanned.select(*[c for c in scanned.columns if c not in contract.names], *cols)


def ingest_exports(landed: DataFrame, manifest: DataFrame, root: str, contract: Contract = TELECOM) -> DataFrame:
    """Load new landed files into the raw table under ``root``; returns that table.

    Files that match the manifest are accepted, each content once, from its
    first path; others are written to ``quarantine`` with their status. Rows
    count only once ``files`` lists their load, so a load that breaks off and
    is run again leaves nothing twice."""
    spark, load = landed.sparkSession, uuid.uuid4().hex
    rows_path, files_path = os.path.join(root, "rows"), os.path.join(root, "files")
    files = spark.createDataFrame([], FILES)
    if path_exists(spark, files_path):
        files = spark.read.schema(FILES).parquet(files_path)
    checked = verify_source_files(landed, manifest).checkpoint()
    checked.where("status <> 'ok'").select("path", "sha256", "status").write.parquet(os.path.join(root, "quarantine", load))
    fresh = checked.where("status = 'ok'").join(files, "sha256", "left_anti").groupBy("sha256").agg(F.min_by(F.struct("path", "rows"), "path").alias("file"))
    accepted = fresh.select(F.col("sha256").alias("source_sha256"), "file.path", "file.rows").checkpoint()
    lines = typed_rows(scan_csv(landed.join(accepted.select("path"), "path", "left_semi"), contract), contract)
    columns = ["path", "line", "source_sha256", *contract.names]
    lines.join(accepted.select("path", "source_sha256"), "path").select(*columns, F.lit(load).alias("load")).write.mode("append").parquet(rows_path)
    accepted.select(F.col("source_sha256").alias("sha256"), "path", "rows", F.lit(load).alias("load")).write.mode("append").parquet(files_path)
    loads = spark.read.schema(FILES).parquet(files_path).select("load").distinct()
    return spark.read.parquet(rows_path).join(loads, "load", "left_semi").select(*columns)


class AcquisitionStopped(RuntimeError):
    """A listed export file is missing, corrupt or of the wrong shape."""


def require_listed_ok(verification: DataFrame) -> None:
    """Stop the acquisition when any listed file is not ok (collects only
    the failing paths)."""
    bad = verification.where(F.col("listed") & (F.col("status") != "ok")).select("path", "status").collect()
    if bad:
        raise AcquisitionStopped("; ".join(f"{r['path']}: {r['status']}" for r in bad))
