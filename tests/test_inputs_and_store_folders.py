"""Model inputs with many category values, and loads that read only their own folders. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lapse.operators import store
from lapse.operators.preprocess import Preprocessing, fit_preprocessing


def test_vectors_hold_scaled_numbers_and_one_slot_per_category(spark):
    rows = [(1.0, "b", "x"), (3.0, 'a "quoted", text\\', None), (None, "b", None), (2.0, None, None)]
    train = spark.createDataFrame(rows, "n double, c string, d string")
    prep = fit_preprocessing(train, ["n"], ["c", "d"])
    assert prep.terms == ["n", 'c=a "quoted", text\\', "c=b", "d=x"]
    new = spark.createDataFrame([*rows, (2.0, "unseen", "B")], "n double, c string, d string")
    found = [r["features"] for r in Preprocessing.from_json(prep.to_json()).transform(new).collect()]
    assert [f[1:] for f in found] == [[0, 1, 1], [1, 0, 1], [0, 1, 1], [0, 1, 1], [0, 0, 0]]
    assert [f[0] for f in found] == pytest.approx([-(2**0.5), 2**0.5, 0, 0, 0])


def test_a_category_without_values_has_no_slot(spark):
    train = spark.createDataFrame([(1.0, None), (1.0, None)], "n double, c string")
    assert [r["features"] for r in fit_preprocessing(train, ["n"], ["c"]).transform(train).collect()] == [[0.0], [0.0]]


def test_ten_thousand_category_texts_plan_and_run(spark):
    rows = spark.range(10_000).select(F.col("id").cast("double").alias("n"), F.concat(F.lit("text "), "id").alias("c"))
    made = fit_preprocessing(rows, ["n"], ["c"]).transform(rows.where("n % 1000 = 0"))
    assert "from_json" not in made._jdf.queryExecution().optimizedPlan().toString().lower()
    found = made.select(F.size("features").alias("size"), F.aggregate(F.slice("features", 2, 10_000), F.lit(0.0), lambda a, b: a + b).alias("set")).collect()
    assert [tuple(r) for r in found] == [(10_001, 1.0)] * 10


def test_a_load_reads_only_the_folders_of_its_keys(spark, tmp_path):
    def predictions(ids):
        return ids.select(
            F.concat(F.lit("c"), "id").alias("customer_id"), F.lit(0.5).cast("decimal(8,6)").alias("churn_prob"), F.lit("Yes").alias("churn_class"),
            F.lit("m").alias("model"), F.lit("1").alias("model_version"), F.lit("ab").alias("source_sha256"), F.lit(0.5).cast("decimal(4,2)").alias("threshold"),
            F.current_timestamp().alias("predicted_at"), F.lit(True).alias("accepted"),
        )

    registry = spark.createDataFrame([], "sha256 string, path string, rows int, registered_at timestamp")
    target = store.PredictionStore(spark, str(tmp_path / "store"))
    target.initialise(predictions(spark.range(0)), registry)
    assert target.predictions().count() == 0
    assert target.load(predictions(spark.range(2000)), "ab", "p") == {"offered": 2000, "inserted": 2000}
    few = predictions(spark.range(1999, 2001))
    beside = target.stored_beside(few)
    assert 0 < beside.count() < 200 and "PartitionFilters: [bucket" in beside._jdf.queryExecution().toString().replace("isnotnull(bucket", "bucket")
    assert target.load(few, "ab", "p") == {"offered": 2, "inserted": 1}
    assert target.predictions().count() == 2001 and target.predictions().columns == list(store.PREDICTION_COLUMNS)
