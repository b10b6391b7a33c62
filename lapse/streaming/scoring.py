"""Streaming scoring of arriving requests with Structured Streaming.

Each micro-batch is validated; invalid deliveries go to a quarantine table
with their error fields. Only the first delivery of a request id counts, and
deliveries may reach the stream in any order. So every batch appends a verdict
on the earliest delivery it has of each request: its score, or that it is
invalid. Readers keep the earliest verdict of all batches, which makes the
result the same as that of one batch over all requests.

Every write of batch ``n`` goes to a ``batch=n`` folder in overwrite mode, so a
batch that is replayed after a failure rewrites exactly the same rows: a
restart from the checkpoint loses nothing and repeats nothing. The scorer is
created once per query run and captured by the batch function.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.contract import TELECOM, Contract
from lapse.operators.cleaning import clean_table, engineer_features
from lapse.sources.requests import first_deliveries, raw_rows, with_validation

KEYS = ("request_id", "received_at")


def score_batch(batch: DataFrame, scorer, threshold: float = 0.5, contract: Contract = TELECOM) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(invalid first deliveries' keys, scored valid first deliveries,
    quarantined invalid deliveries) of one batch of requests."""
    quarantine = with_validation(batch, "payload", contract).where(~F.col("valid")).select(
        "request_id", "received_at", "error_fields", "payload"
    )
    first = with_validation(first_deliveries(batch), "payload", contract)
    raw = raw_rows(first.where("valid"), contract, keep=KEYS)
    feats = engineer_features(clean_table(raw, contract, keep=KEYS), contract, keep=KEYS)
    scored = scorer.probability(feats).select(
        "request_id",
        F.col(contract.id_column),
        "received_at",
        "churn_prob",
        F.when(F.col("churn_prob") >= F.lit(threshold), F.lit("Yes")).otherwise(F.lit("No")).alias("churn_class"),
    )
    return first.where(~F.col("valid")).select(*KEYS), scored, quarantine


class StreamScorer:
    """Scores a stream of request rows into ``<root>/predictions``, with
    ``<root>/quarantine`` and ``<root>/checkpoint``."""

    def __init__(self, spark: SparkSession, root: str, scorer, threshold: float = 0.5, contract: Contract = TELECOM):
        self.spark = spark
        self.root = root
        self.scorer = scorer
        self.threshold = threshold
        self.contract = contract

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path(name), f"batch={batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        invalid, scored, quarantine = score_batch(batch, self.scorer, self.threshold, self.contract)
        verdicts = scored.withColumn("valid", F.lit(True)).unionByName(invalid.withColumn("valid", F.lit(False)), allowMissingColumns=True)
        self._write(verdicts, "predictions", batch_id)
        self._write(quarantine, "quarantine", batch_id)

    def start(self, source: DataFrame, trigger_once: bool = True):
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def predictions(self) -> DataFrame:
        """One row for each request whose earliest delivery so far is valid."""
        columns = [self.contract.id_column, "churn_prob", "churn_class"]
        earliest = F.min(F.struct("received_at", "valid", *columns)).alias("first")
        found = self.spark.read.parquet(self.path("predictions")).groupBy("request_id").agg(earliest).where("first.valid")
        return found.select("request_id", f"first.{columns[0]}", "first.received_at", "first.churn_prob", "first.churn_class")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine")).drop("batch")


def request_stream(spark: SparkSession, folder: str, schema, name_glob: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """Requests read as a stream from the Parquet files in ``folder`` whose
    names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_equivalent(requests: DataFrame, scorer, threshold: float = 0.5, contract: Contract = TELECOM) -> DataFrame:
    """The stream's final content computed as one batch over all requests."""
    _, scored, _ = score_batch(requests, scorer, threshold, contract)
    return scored
