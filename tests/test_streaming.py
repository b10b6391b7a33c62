import os

from pyspark.sql import functions as F

from lapse.operators.scoring import S0
from lapse.streaming.scoring import StreamScorer, batch_equivalent, request_stream


def test_stream_equals_batch_and_restart_repeats_nothing(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet"))
    source_dir = tmp_path / "source"
    # Two files so the stream sees two micro-batches.
    ids = requests.select("request_id").distinct().orderBy("request_id").collect()
    cut = ids[len(ids) // 2]["request_id"]
    requests.where(F.col("request_id") < cut).write.parquet(str(source_dir / "a"))
    requests.where(F.col("request_id") >= cut).write.parquet(str(source_dir / "b"))
    files = [str(p) for p in source_dir.rglob("*.parquet")]
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(sorted(files)):
        os.link(f, flat / f"part{i}.parquet")
    scorer = StreamScorer(spark, str(tmp_path / "out"), S0)
    q = scorer.start(request_stream(spark, str(flat), requests.schema, files_per_batch=1))
    q.awaitTermination()
    streamed = sorted(map(tuple, scorer.predictions().collect()))
    q2 = scorer.start(request_stream(spark, str(flat), requests.schema, files_per_batch=1))
    q2.awaitTermination()
    again = sorted(map(tuple, scorer.predictions().collect()))
    batch = sorted(map(tuple, batch_equivalent(requests, S0).select("request_id", "customerID", "received_at", "churn_prob", "churn_class").collect()))
    assert streamed == again
    assert len({r[0] for r in streamed}) == len(streamed)
    assert {r[0] for r in streamed} == {r[0] for r in batch}


def test_repeats_across_batches_are_dropped(spark, sf0001, tmp_path):
    requests = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet"))
    # Cut by arrival time, so repeats of a request delivered before the cut
    # arrive in the second micro-batch and must be found in the seen table.
    repeated = (
        requests.groupBy("request_id")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .where(F.col("first") < F.col("last"))
        .orderBy("request_id")
        .first()
    )
    assert repeated is not None
    cut = repeated["last"]
    early, late = requests.where(F.col("received_at") < F.lit(cut)), requests.where(F.col("received_at") >= F.lit(cut))
    crossing = early.select("request_id").intersect(late.select("request_id")).count()
    assert crossing > 0
    flat = tmp_path / "flat"
    early.coalesce(1).write.parquet(str(tmp_path / "a"))
    late.coalesce(1).write.parquet(str(tmp_path / "b"))
    flat.mkdir()
    for i, name in enumerate(["a", "b"]):
        (f,) = list((tmp_path / name).glob("*.parquet"))
        os.link(f, flat / f"part{i}.parquet")
    scorer = StreamScorer(spark, str(tmp_path / "out"), S0)
    scorer.start(request_stream(spark, str(flat), requests.schema, files_per_batch=1)).awaitTermination()
    streamed = sorted(map(tuple, scorer.predictions().collect()))
    batch = sorted(map(tuple, batch_equivalent(requests, S0).select("request_id", "customerID", "received_at", "churn_prob", "churn_class").collect()))
    assert streamed == batch
