"""Forests that are grown and scored over several tasks, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lapse.operators import forest, models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(1500, 2)).round(2), rng.integers(0, 2, (1500, 9))])
    label = ((x[:, 0] > 0) ^ (x[:, 4] > 0)) | (rng.random(1500) < 0.1)
    return spark.createDataFrame([(n, Vectors.dense(v), float(y)) for n, (v, y) in enumerate(zip(x.tolist(), label, strict=True))], ["id", "features_vec", "label"]).repartition(3, "id").checkpoint()


def scores(model, rows):
    return models.probability(model, rows).orderBy("id").toPandas()["churn_prob"].to_numpy()


def test_a_tree_is_the_same_from_one_task_and_from_many(rows, monkeypatch):
    exact = {"n_estimators": 1, "max_features": "all", "bootstrap": False, "max_depth": 9}
    whole = scores(models.fit(rows, "random_forest", exact)[0], rows)
    monkeypatch.setattr(forest, "TOGETHER", 200)
    assert scores(models.fit(rows, "random_forest", exact)[0], rows) == pytest.approx(whole, abs=1e-12)
    assert len(set(whole)) > 10


def test_a_forest_of_many_parts_learns_and_is_saved(rows, monkeypatch, tmp_path):
    monkeypatch.setattr(forest, "TOGETHER", 300)
    fitted, _ = models.fit(rows, "random_forest", {"n_estimators": 20})
    found, label = scores(fitted, rows), rows.orderBy("id").toPandas()["label"].to_numpy()
    assert ((found > 0.5) == (label == 1)).mean() > 0.85 and fitted.trees.count() == 20
    fitted.save(str(tmp_path / "model"))
    assert (scores(forest.Forest.load(str(tmp_path / "model")), rows) == found).all()


def test_every_value_of_an_input_with_few_has_a_bin(spark):
    values = spark.createDataFrame([([float(n == 0), float(n), float(n % 5)],) for n in range(200)], "x array<double>")
    rare, many, few = forest.find_bins(values).edges
    assert rare == [0.0] and few == [0.0, 1.0, 2.0, 3.0] and 25 < len(many) < forest.BINS
