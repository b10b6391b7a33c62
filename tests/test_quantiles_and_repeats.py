"""Exact quantiles, row keys and fingerprints, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.functions.fingerprint import fingerprint
from lapse.operators.quality import duplicate_rows
from lapse.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("rows", [1, 2, 997])
def test_quantiles_equal_those_of_all_sorted_values(spark, rows):
    rng = np.random.default_rng(rows)
    values = {"wide": rng.normal(size=rows), "few": rng.integers(0, 3, rows).astype(float)}
    table = spark.createDataFrame([(k, float(v)) for k, own in values.items() for v in own] + [("few", None), ("none", None)], "name string, v double").repartition(5)
    found = {r["name"]: r["quantiles"] for r in exact_quantiles(table, "name", "v", SHARES).collect()}
    assert set(found) == {"wide", "few"}
    for name, own in values.items():
        assert found[name] == pytest.approx(np.quantile(own, SHARES), abs=1e-12)


def test_quantiles_of_counted_values(spark):
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 1)], "name string, v double, times int")
    assert exact_quantiles(counted, "name", "v", [0.5, 0.9], F.col("times")).first()["quantiles"] == pytest.approx([1.0, 3.8])


def test_repeats_are_told_apart_by_every_value(spark):
    rows = [(None, "a"), ("a", None), ("a", None), ("a", "a"), (None, None), (None, None), (None, None), ("", "a")]
    assert tuple(duplicate_rows(spark.createDataFrame(rows, "x string, y string")).first()) == (8, 3)
    numbers = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,)], "x double")
    assert duplicate_rows(numbers).first()["duplicate_rows"] == 2


def test_fingerprints_know_where_a_value_ends(spark):
    pairs = [("a␟=b", "c"), ("a", "b␟=c"), ("a1:b", ""), ("a", "1:b"), (None, "null"), ("null", None)]
    found = {fingerprint(spark.createDataFrame([p], "x string, y string")).first()["fingerprint"] for p in pairs}
    assert len(found) == len(pairs)
