from pyspark.sql import functions as F

from lapse.jobs.modeling import split_rows
from lapse.operators.split import largest_remainder


def test_published_sizes_follow_from_the_quota_rule():
    import math

    sizes = {"Yes": 1869, "No": 7043 - 1869}
    n_test = math.ceil(0.15 * 7043)
    test = largest_remainder(n_test, sizes, ["Yes", "No"])
    rest = {k: sizes[k] - test[k] for k in sizes}
    n_val = math.ceil(sum(rest.values()) * (0.15 / 0.85))
    val = largest_remainder(n_val, rest, ["Yes", "No"])
    assert (n_test, n_val) == (1057, 1057)
    assert test["Yes"] == 280 and val["Yes"] == 281
    assert 7043 - n_test - n_val == 4929


def test_ceil_in_double_arithmetic():
    import math

    # 0.15 * 100 is exactly 15.0 in double arithmetic; 0.15 * 7043 is not whole.
    assert math.ceil(0.15 * 100) == 15
    assert math.ceil(0.15 * 7043) == 1057


def test_split_is_exact_disjoint_and_repeatable(spark, sf001):
    a = split_rows(spark, sf001).select("customerID", "Churn", "split")
    rows = a.collect()
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r["split"]] = counts.get(r["split"], 0) + 1
    import math

    assert counts["test"] == math.ceil(0.15 * n)
    assert sum(counts.values()) == n
    b = split_rows(spark, sf001).select("customerID", "Churn", "split").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))
    labelled = spark.read.parquet(f"{sf001}/churn_extract.parquet").where(F.col("Churn").isin("Yes", "No")).count()
    assert n == labelled
