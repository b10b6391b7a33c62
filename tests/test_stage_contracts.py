"""What stages promise: replaced folders, stops, results in any order, lasting warnings. All rows are made up for the tests."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.jobs import stages as jobs
from lapse.operators import drift, models, trees
from lapse.operators.scoring import S0
from lapse.plans import stages
from lapse.sources.landed import AcquisitionStopped
from lapse.streaming.scoring import StreamScorer, batch_equivalent


def test_a_stage_folder_holds_the_last_rows_only(spark, tmp_path):
    for rows in (3, 1):
        told = stages.write_stage(spark.range(rows), "numbers", str(tmp_path)).first()
        assert (told["rows_written"], told["rows_read"], told["same"]) == (rows, rows, True)
        assert spark.read.parquet(str(tmp_path / "numbers")).count() == rows


def test_a_failed_write_leaves_the_earlier_rows(spark, tmp_path):
    stages.write_stage_table(spark.range(3), str(tmp_path / "numbers"))
    with pytest.raises(Exception, match="(?i)stopped here"):
        stages.write_stage_table(spark.range(3).select(F.raise_error(F.lit("stopped here")).alias("id")), str(tmp_path / "numbers"))
    assert stages.read_stage(spark, str(tmp_path / "numbers")).count() == 3


def test_a_replacement_that_broke_off_is_completed(spark, tmp_path):
    folder = tmp_path / "numbers"
    spark.range(3).write.parquet(f"{folder}.old-7-a")
    spark.range(5).write.parquet(f"{folder}.new-7-a")
    (tmp_path / "numbers.new-8-a").mkdir()  # never finished
    assert stages.read_stage(spark, str(folder)).count() == 5
    assert stages.stage_folder(spark, str(tmp_path / "other")) is None


def test_a_bad_file_stops_the_acquisition(spark, tmp_path):
    spark.createDataFrame([("a.csv", bytearray(b"x\n1\n"))], "path string, content binary").write.parquet(str(tmp_path / "landed_files.parquet"))
    spark.createDataFrame([("a.csv", "00", 1, 1)], "path string, sha256 string, rows int, columns int").write.parquet(str(tmp_path / "file_manifest.parquet"))
    with pytest.raises(AcquisitionStopped, match="a.csv: digest_mismatch"):
        jobs.acquire_exports(spark, str(tmp_path), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_batches_in_any_order_give_the_batch_result(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet"))
    repeated = requests.groupBy("request_id").agg(F.min("received_at").alias("first"), F.count_distinct("received_at").alias("n")).where("n > 1")
    both = requests.join(repeated, "request_id").select("*", (F.col("received_at") == F.col("first")).alias("is_first"))
    scorer = StreamScorer(spark, str(tmp_path), S0)
    for number, part in enumerate(("not is_first", "is_first")):  # later deliveries come first
        scorer.process(both.where(part).select(*requests.columns), number)
    expected = batch_equivalent(both.select(*requests.columns), S0).select(*scorer.predictions().columns)
    assert sorted(map(tuple, scorer.predictions().collect())) == sorted(map(tuple, expected.collect())) != []


def test_groups_are_compared_like_populations_of_their_own(spark):
    ref = spark.range(500).select((F.col("id") % 97).cast("double").alias("x"), F.when(F.col("id") % 3 == 0, "u").otherwise("v").alias("c"))
    cur = spark.range(300).select((F.col("id") % 61).cast("double").alias("x"), F.when(F.col("id") % 7 == 0, "w").otherwise("v").alias("c"), (F.col("id") % 2).alias("g"))
    for check, column in ((drift.psi, "x"), (drift.categorical_shift, "c")):
        together = {r["g"]: r[-1] for r in check(ref, cur, [column], by=["g"]).collect()}
        alone = {g: check(ref, cur.where(F.col("g") == g), [column]).first()[-1] for g in (0, 1)}
        assert together == pytest.approx(alone) and len(together) == 2


@pytest.mark.parametrize("family", ["random_forest", "boosted"])
def test_trees_learn_what_one_split_cannot(family):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 8, (1500, 6)).astype(np.uint8)
    label = ((bins[:, 0] > 3) ^ (bins[:, 1] > 3)).astype(int)
    params = models.settings(family, {"n_estimators": 30})
    fitted = trees.FITS[family](bins[:1000], label[:1000], params, 5)
    again = trees.FITS[family](bins[:1000], label[:1000], params, 5)
    values = fitted.values(bins[1000:])
    chance = values.mean(axis=1) - 0.5 if family == "random_forest" else values.sum(axis=1)
    assert ((chance > 0) == (label[1000:] == 1)).mean() > 0.9
    assert (again.values(bins[1000:]) == values).all() and len(fitted.roots) == 30


def test_a_single_tree_splits_where_the_classes_part():
    bins = np.arange(8, dtype=np.uint8)[:, None].repeat(10, axis=0)
    label = (bins[:, 0] > 4).astype(int)
    tree = trees.fit_forest(bins, label, models.settings("random_forest", {"n_estimators": 1, "bootstrap": False}), 1)
    assert (tree.feature[0], tree.cut[0], len(tree.feature)) == (0, 4, 3)
    assert (tree.values(bins)[:, 0] == label).all()
