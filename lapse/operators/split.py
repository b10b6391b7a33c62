"""Seeded, exact, stratified train / validation / test split.

Each row gets an MD5 digest of ``seed:id``; per class, test takes the rows
with the smallest digests up to an exact quota, then validation does the
same among the rest with ``seed + 1``. Random splits would only meet the
fractions in expectation.

Picking the k smallest digests is done without sorting a class in one
task:

1. a histogram of the first four hex digits (65,536 buckets per class,
   a bounded table) finds the bucket holding the k-th digest;
2. inside that bucket a window over its distinct digests (about
   1/65,536 of the class) finds the cut digest and how many of its rows
   are still needed;
3. rows sharing the cut digest (one id may be repeated many times) are cut
   by a stable row id, using per-partition counts, so even an id holding a
   third of all rows never lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.contract import SEED, TELECOM, Contract

ROW_ID = "_row_id"
PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def largest_remainder(quota: int, sizes: dict, first: list) -> dict:
    """Share ``quota`` among classes in proportion to ``sizes``: floors
    first, then one more each to the largest fractional parts (ties go in
    the order of ``first``)."""
    total = sum(sizes.values())
    if total == 0:
        return {k: 0 for k in sizes}
    exact = {k: quota * sizes[k] / total for k in sizes}
    shares = {k: int(math.floor(v)) for k, v in exact.items()}
    rest = quota - sum(shares.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - shares[k]), first.index(k) if k in first else len(first)))
    for k in order[:rest]:
        shares[k] += 1
    return shares


def _digest(seed: int, id_col: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col), F.lit(""))))


def smallest_by_class(df: DataFrame, class_col: str, key_col: str, quotas: dict) -> Column:
    """Predicate selecting, per class, exactly ``quotas[class]`` rows with the
    smallest ``key_col`` (hex text). ``df`` must carry ``ROW_ID``."""
    bucket = F.substring(F.col(key_col), 1, 4)
    hist = df.groupBy(F.col(class_col).alias("c"), bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict = {}
    for r in hist:
        per_class.setdefault(r["c"], []).append((r["b"], r["n"]))
    clauses = []
    for cls, buckets in per_class.items():
        q = int(quotas.get(cls, 0))
        total = sum(n for _, n in buckets)
        in_class = F.col(class_col) == F.lit(cls)
        if q <= 0:
            continue
        if q >= total:
            clauses.append(in_class)
            continue
        buckets.sort()
        cum = 0
        for b, n in buckets:
            if cum + n >= q:
                cut_bucket, need = b, q - cum
                break
            cum += n
        # Cut digest inside the boundary bucket (a small slice of the class).
        inside = df.where(in_class & (bucket == cut_bucket)).groupBy(key_col).agg(F.count(F.lit(1)).alias("n"))
        w = Window.orderBy(key_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cut = (
            inside.withColumn("cum", F.sum("n").over(w))
            .where((F.col("cum") - F.col("n") < need) & (F.col("cum") >= need))
            .select(key_col, (F.lit(need) - (F.col("cum") - F.col("n"))).alias("take"))
            .first()
        )
        cut_key, take = cut[key_col], int(cut["take"])
        tied = in_class & (F.col(key_col) == F.lit(cut_key))
        cutoff = _kth_row_id(df.where(tied), take)
        clauses.append(in_class & ((F.col(key_col) < F.lit(cut_key)) | ((F.col(key_col) == F.lit(cut_key)) & (F.col(ROW_ID) <= F.lit(cutoff)))))
    if not clauses:
        return F.lit(False)
    out = clauses[0]
    for c in clauses[1:]:
        out = out | c
    return out


def _kth_row_id(rows: DataFrame, k: int) -> int:
    """The k-th smallest row id among ``rows``, found from per-partition
    counts so that no task sorts more than one input partition."""
    pid = F.shiftright(F.col(ROW_ID), PARTITION_SHIFT)
    counts = sorted((r["p"], r["n"]) for r in rows.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    cum = 0
    for p, n in counts:
        if cum + n >= k:
            within = k - cum
            ids = rows.where(pid == F.lit(p)).select(ROW_ID).orderBy(ROW_ID).limit(within)
            return int(ids.agg(F.max(ROW_ID)).first()[0])
        cum += n
    raise ValueError("fewer tied rows than requested")


def stratified_split(
    features: DataFrame,
    contract: Contract = TELECOM,
    seed: int = SEED,
    test_fraction: float = 0.15,
    validation_fraction: float = 0.15,
) -> DataFrame:
    """Labelled rows with a ``split`` column (train, validation, test).

    The labelled rows are checkpointed to the shared checkpoint folder first,
    so every pass over them sees the same rows and row ids, and lost
    executors recompute nothing upstream."""
    t = F.col(contract.target)
    labelled = features.where(t.isin(contract.positive, contract.negative)).withColumn(
        ROW_ID, F.monotonically_increasing_id()
    )
    labelled = labelled.withColumn("_d_test", _digest(seed, contract.id_column)).withColumn(
        "_d_val", _digest(seed + 1, contract.id_column)
    )
    labelled = labelled.checkpoint(eager=True)
    sizes = {r[0]: r[1] for r in labelled.groupBy(t).count().collect()}
    n = sum(sizes.values())
    first = [contract.positive, contract.negative]
    n_test = int(math.ceil(test_fraction * n))
    test_q = largest_remainder(n_test, sizes, first)
    is_test = smallest_by_class(labelled, contract.target, "_d_test", test_q)
    rest = labelled.where(~is_test)
    rest_sizes = {k: sizes[k] - test_q.get(k, 0) for k in sizes}
    m = sum(rest_sizes.values())
    n_val = int(math.ceil(m * (validation_fraction / (1.0 - test_fraction))))
    val_q = largest_remainder(n_val, rest_sizes, first)
    is_val = smallest_by_class(rest, contract.target, "_d_val", val_q)
    split = F.when(is_test, F.lit("test")).when(is_val, F.lit("validation")).otherwise(F.lit("train"))
    return labelled.withColumn("split", split).drop("_d_test", "_d_val", ROW_ID)


def split_sizes(split_rows: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Rows and positives per split."""
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(contract.target) == contract.positive, 1).otherwise(0)).cast("bigint").alias("positives"),
    )
