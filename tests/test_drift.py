import math

import pytest
from pyspark.sql import functions as F

from lapse.operators import drift


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def brute_psi(reference, current, bins=10):
    """Plain-Python PSI over reference quantile bins (outer edges open,
    bins closed on the left)."""
    ref = sorted(reference)

    def q(p):
        pos = p * (len(ref) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(ref) - 1)
        return ref[lo] + (ref[hi] - ref[lo]) * (pos - lo)

    edges = sorted(set(q(i / bins) for i in range(bins + 1)))
    if len(edges) == 1:
        return 0.0 if edges[0] == min(current) else 0.5
    inner = edges[1:-1]
    total = 0.0
    for b in range(len(edges) - 1):
        r = sum(1 for x in ref if sum(e <= x for e in inner) == b) / len(ref) + 1e-6
        c = sum(1 for x in current if sum(e <= x for e in inner) == b) / len(current) + 1e-6
        total += (r - c) * math.log(r / c)
    return total


def test_categorical_shift_example(spark):
    ref = one_col(spark, ["a", "a", "a", "b"], dtype="string")
    cur = one_col(spark, ["b", "b", "b", "a", None], dtype="string")
    r = drift.categorical_shift(ref, cur, ["x"]).first()
    assert r["shift"] == pytest.approx(0.5) and r["values"] == 2


def test_grading_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.25,)], "v double")
    got = [r[0] for r in df.select(drift.grade(F.col("v"), 0.1, 0.25)).collect()]
    assert got == ["ok", "warn", "alert"]


def test_overall_status_of_no_checks_is_ok(spark):
    empty = spark.createDataFrame([], "status string")
    r = drift.overall_status(empty).first()
    assert r["overall"] == "ok" and r["checks"] == 0
