"""Inputs and restarts that once gave wrong results."""

import os

import pytest
from pyspark.sql import functions as F

from lapse.functions.columns import count_if
from lapse.jobs import streams
from lapse.operators import models
from lapse.operators.cleaning import clean_table
from lapse.operators.scoring import S0
from lapse.sources.landed import scan_csv
from lapse.streaming.scoring import StreamScorer


def test_stream_reads_a_table_of_many_files_like_a_single_file(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet")).limit(300)
    requests.repartition(3).write.parquet(str(tmp_path / "many" / "scoring_requests.parquet"))
    (tmp_path / "one").mkdir()
    requests.coalesce(1).write.parquet(str(tmp_path / "part"))
    (part,) = (tmp_path / "part").glob("*.parquet")
    os.link(part, tmp_path / "one" / "scoring_requests.parquet")
    many, one = (sorted(map(tuple, streams.stream_scoring(spark, str(tmp_path / name)).collect())) for name in ("many", "one"))
    assert many == one and many


def test_stream_goes_on_after_a_first_write_that_broke_off(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet")).limit(100)
    (tmp_path / "seen" / "_temporary").mkdir(parents=True)
    scorer = StreamScorer(spark, str(tmp_path), S0)
    scorer.process(requests, 0)
    assert scorer.predictions().count() > 0


def test_counts_over_no_rows_are_zero(spark):
    assert spark.range(0).agg(count_if(F.col("id") > 0).alias("n")).first()["n"] == 0


def test_a_cut_character_does_not_stop_the_scan(spark):
    content = "customerID,gender\nA,Sí".encode()[:-1]  # the last letter lost its second byte
    (row,) = scan_csv(spark.createDataFrame([("f", bytearray(content))], "path string, content binary")).collect()
    assert row["customerID"] == "A" and row["gender"].startswith("S")


def test_settings_that_cannot_be_kept_are_refused():
    for family, setting in (("random_forest", {"max_depth": 40}), ("boosted", {"min_child_weight": 1.5}), ("boosted", {"min_child_weight": 0.5})):
        with pytest.raises(models.UnsupportedSetting):
            models.estimator(family, models.settings(family, setting), None, 1.0, 1)


def test_first_rounds_score_like_a_shorter_fit(spark):
    rows = [([float(i % 7), float(i % 5)], float(i % 7 > i % 5)) for i in range(200)]
    frame = spark.createDataFrame(rows, "features array<double>, label double")
    train = frame.select(F.monotonically_increasing_id().alias("customerID"), F.lit("train").alias("split"), "features", "label")
    train = models.training_frame(train)
    long, short = (models.fit(train, "boosted", {"n_estimators": n, "max_depth": 2, "subsample": 0.8})[0] for n in (6, 3))
    first, own = (models.probability(m, train).orderBy("customerID").toPandas()["churn_prob"] for m in (models.first_rounds(long, 3), short))
    assert abs(first - own).max() < 1e-9
