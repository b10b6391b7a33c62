"""Stage jobs: landed files, stage writes and lineage, the clean, feature and
split stages, the stage runner and the two combined reports."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.contract import PROFILED_NUMERICS, TELECOM
from lapse.jobs import monitoring, profiling, raw, training
from lapse.operators import profile
from lapse.operators.cleaning import clean_table
from lapse.plans import stages
from lapse.session import run_dir, work_dir
from lapse.sources import landed
from lapse.sources.tables import EXTRACT, LANDED, MANIFEST, read_table


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed.scan_csv(read_table(spark, base_dir, LANDED), TELECOM)


def ingest_exports(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The raw table under ``root`` (by default a new one) after loading all landed files that match the manifest."""
    return landed.ingest_exports(read_table(spark, base_dir, LANDED), read_table(spark, base_dir, MANIFEST), root or run_dir(spark, "raw_exports"))


def verify_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verification table of landed files against the manifest, written to
    the working folder."""
    table = landed.verify_source_files(read_table(spark, base_dir, LANDED), read_table(spark, base_dir, MANIFEST))
    path = run_dir(spark, "source_verification")
    table.write.parquet(path)
    return spark.read.parquet(path)


def acquire_exports(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Verify the landed files, and load them only if every listed one is as the manifest says.

    The verification table is written first; a bad file then stops the run."""
    landed.require_listed_ok(verify_source_files(spark, base_dir))
    return ingest_exports(spark, base_dir, root)


def write_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_table(read_table(spark, base_dir, EXTRACT), TELECOM)
    return stages.write_stage(clean, "clean", run_dir(spark, "stages"), stages.clean_schema(TELECOM))


def stage_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    extract = read_table(spark, base_dir, EXTRACT)
    row = stages.lineage_row("clean", extract, clean_table(extract, TELECOM), None)
    stages.record_lineage(row, work_dir(spark))
    return row


def clean_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table when the gate passes; no rows when it fails.

    A failed gate is told in ``stage_log`` beside the rule results, with the failing rules, and as a warning."""
    extract, root = read_table(spark, base_dir, EXTRACT), run_dir(spark, "stages")
    try:
        _, clean = stages.clean_stage(extract, root, TELECOM)
        return clean
    except stages.StageFailed as failure:
        warnings.warn(str(failure), stacklevel=2)
        _log(spark, root, [("clean", "failed", None, str(failure))])
        return spark.createDataFrame([], stages.clean_schema(TELECOM))


def feature_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return stages.feature_stage(read_table(spark, base_dir, EXTRACT), run_dir(spark, "stages"), TELECOM)


def split_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return stages.split_stage(profiling.feature_rows(spark, base_dir), run_dir(spark, "stages"), TELECOM)


def _log(spark: SparkSession, root: str, rows: list[tuple]) -> DataFrame:
    out = spark.createDataFrame(rows, "stage string, status string, rows bigint, error string")
    out.write.mode("append").parquet(os.path.join(root, "stage_log"))
    return out


CANONICAL_ORDER = ("clean", "features", "split", "train", "select", "adopt", "explain", "predict")


def run_named_stages(spark: SparkSession, base_dir: str, names=None, resume_from: str | None = None, root: str | None = None) -> DataFrame:
    """Run stages in canonical order (all, or the named ones), optionally
    resuming from a named stage, on what earlier stages wrote under ``root``.

    A stage that fails stops every later one; an unknown stage name fails at
    once. Returns one row per stage: stage, status (ok, failed, skipped), the
    result's row count and the error of a failed stage. The same rows are
    appended to ``stage_log``."""
    unknown = {*(names or ()), *([resume_from] if resume_from else ())} - set(CANONICAL_ORDER)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}")
    chosen = [s for s in CANONICAL_ORDER if names is None or s in names]
    if resume_from is not None:
        chosen = [s for s in chosen if CANONICAL_ORDER.index(s) >= CANONICAL_ORDER.index(resume_from)]
    root = root or os.path.join(work_dir(spark), "stages")
    runners = {
        "clean": lambda: stages.clean_stage(read_table(spark, base_dir, EXTRACT), root, TELECOM)[1],
        "features": lambda: stages.feature_stage(stages.read_stage(spark, os.path.join(root, "clean")), root, TELECOM),
        "split": lambda: stages.split_stage(stages.read_stage(spark, os.path.join(root, "features")), root, TELECOM),
        # Model stages find each other's results by the fingerprint of the feature rows.
        "train": lambda: training.train_stage(spark, base_dir),
        "select": lambda: training.select_stage(spark, base_dir),
        "adopt": lambda: training.adopt_stage(spark, base_dir),
        "explain": lambda: training.explain_stage(spark, base_dir),
        "predict": lambda: training.predict_stage(spark, base_dir),
    }
    log = []
    for name in chosen:
        if log and log[-1][1] != "ok":
            log.append((name, "skipped", None, None))
            continue
        try:
            log.append((name, "ok", runners[name]().count(), None))
        except Exception as error:  # told in the log, and no later stage runs
            log.append((name, "failed", None, str(error)[:1000]))
    return _log(spark, root, log)


def run_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_named_stages(spark, base_dir)


def _section(name: str, df: DataFrame, key_cols) -> DataFrame:
    """Rows of one report section as ``(section, item, detail)`` with the
    row's values as JSON."""
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols]) if key_cols else F.lit("")
    return df.select(F.lit(name).alias("section"), key.alias("item"), F.to_json(F.struct(*df.columns)).alias("detail"))


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit section of the raw extract in one table."""
    parts = [
        _section("overview", raw.audit_overview(spark, base_dir), []),
        _section("types", raw.audit_types(spark, base_dir), ["column"]),
        _section("missing", raw.null_profile(spark, base_dir), ["column"]),
        _section("domains", raw.audit_domains(spark, base_dir), ["column"]),
        _section("cross_field", raw.audit_cross_field(spark, base_dir), ["check"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile section of the clean table in one table."""
    parts = [
        _section("class_balance", profiling.class_balance(spark, base_dir), ["churn"]),
        _section("category_frequencies", profiling.category_frequencies(spark, base_dir), ["column", "value"]),
        _section("numeric_summary", profiling.numeric_summary(spark, base_dir), ["column"]),
        _section("iqr_outliers", profiling.iqr_outliers(spark, base_dir), ["column"]),
        _section("rate_by_category", profiling.rate_by_category(spark, base_dir), ["column", "value"]),
        _section("target_correlation", profiling.target_correlation(spark, base_dir), ["column"]),
        _section("rate_by_quantile_bin", profiling.rate_by_quantile_bin(spark, base_dir), ["column", "bin"]),
        _section("rate_by_fixed_bin", profiling.rate_by_fixed_bin(spark, base_dir), ["tenure_bin"]),
        _section("segment_rates", profiling.segment_rates(spark, base_dir), ["segment"]),
        _section("pairwise_correlation", profiling.pairwise_correlation(spark, base_dir), ["column_a", "column_b"]),
        _section("histogram_by_class", profiling.histogram_by_class(spark, base_dir), ["column", "churn", "bin"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric summaries with approximate quartiles for the extract and for
    the current request population."""
    extract = profile.approx_numeric_summary(profiling.clean_extract(spark, base_dir), PROFILED_NUMERICS)
    requests = profile.approx_numeric_summary(monitoring.current_features(spark, base_dir), PROFILED_NUMERICS)
    return extract.select(F.lit("extract").alias("source"), "*").unionByName(requests.select(F.lit("requests").alias("source"), "*"))
