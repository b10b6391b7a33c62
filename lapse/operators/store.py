"""The prediction store: typed prediction records, idempotent loads and
store verification.

The store is two Parquet tables in one folder: ``source_registry`` (keyed
by file digest) and ``predictions`` (keyed by customer id). A load appends
only rows whose key is absent (a left anti join against the stored keys),
registry first, so earlier rows never change and a repeated load adds
nothing. Predictions lie in folders by a hash of their key, and a load reads
only the folders that its own keys belong to. Parquet has no multi-table transaction: one writer per store is
assumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREDICTION_COLUMNS = (
    "customer_id",
    "churn_prob",
    "churn_class",
    "model",
    "model_version",
    "source_sha256",
    "threshold",
    "predicted_at",
)
PREDICTION_SCHEMA = (
    "customer_id string, churn_prob decimal(8,6), churn_class string, model string, model_version string, "
    "source_sha256 string, threshold decimal(4,2), predicted_at timestamp, bucket int"
)
MAX_ID_LENGTH = 20
#: Folders that the predictions of a store are dealt over. Stores on disk depend on it.
BUCKETS = 64


def prediction_records(
    scored: DataFrame,
    model: str,
    model_version: str,
    source_sha256: str,
    threshold: float,
    registry: DataFrame | None = None,
    registering: bool = True,
    id_col: str = "customerID",
) -> DataFrame:
    """Stamp scored rows with model, version, source digest, threshold and
    time, cast to the store's types, and flag rows the store accepts."""
    digest = source_sha256.lower()
    rows = scored.select(
        F.col(id_col).cast("string").alias("customer_id"),
        F.round(F.col("churn_prob").cast("double"), 6).cast("decimal(8,6)").alias("churn_prob"),
        F.col("churn_class"),
        F.lit(model).alias("model"),
        F.lit(model_version).alias("model_version"),
        F.lit(digest).alias("source_sha256"),
        F.lit(threshold).cast("decimal(4,2)").alias("threshold"),
        F.current_timestamp().alias("predicted_at"),
    )
    known = F.lit(True)
    if not registering and registry is not None:
        present = registry.where(F.col("sha256") == F.lit(digest)).limit(1).count() > 0
        known = F.lit(present)
    accepted = (
        F.col("churn_class").isin("Yes", "No")
        & (F.col("threshold") >= 0)
        & (F.col("threshold") <= 1)
        & (F.length("customer_id") >= 1)
        & (F.length("customer_id") <= MAX_ID_LENGTH)
        & F.col("churn_prob").isNotNull()
        & known
    )
    return rows.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def offered_rows(records: DataFrame) -> DataFrame:
    """Accepted batch rows, one per customer: the one with the largest
    probability (a partial aggregate, so a repeated id costs nothing extra)."""
    accepted = records.where("accepted").drop("accepted")
    others = [c for c in PREDICTION_COLUMNS if c not in ("customer_id", "churn_prob")]
    best = accepted.groupBy("customer_id").agg(F.max(F.struct("churn_prob", *others)).alias("r"))
    return best.select("customer_id", *[F.col(f"r.{c}").alias(c) for c in PREDICTION_COLUMNS if c != "customer_id"])


def new_predictions(store: DataFrame, offered: DataFrame) -> DataFrame:
    """Offered rows whose customer has no stored prediction yet."""
    return offered.join(store.select("customer_id"), "customer_id", "left_anti").select(*PREDICTION_COLUMNS)


def after_load(store: DataFrame, offered: DataFrame) -> DataFrame:
    """The prediction table after an insert-if-absent load."""
    return store.select(*PREDICTION_COLUMNS).unionByName(new_predictions(store, offered))


def registry_after(registry: DataFrame, digest: str, path: str, rows: int) -> DataFrame:
    """The source registry with the batch's source row added if absent."""
    spark = registry.sparkSession
    row = spark.createDataFrame([(digest.lower(), path, int(rows))], "sha256 string, path string, rows int").withColumn(
        "registered_at", F.current_timestamp()
    )
    return registry.unionByName(row.join(registry.select("sha256"), "sha256", "left_anti"))


def verify_store(store: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows, distinct ids, invalid classes, rows with a known source, rows per
    class and the probability range."""
    known = store.join(registry.select("sha256").distinct(), store["source_sha256"] == F.col("sha256"), "left_semi")
    counts = store.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("distinct_ids"),
        F.sum(F.when(F.coalesce(F.col("churn_class").isin("Yes", "No"), F.lit(False)), 0).otherwise(1)).alias("invalid_class"),
        F.sum(F.when(F.col("churn_class") == "Yes", 1).otherwise(0)).alias("yes_rows"),
        F.sum(F.when(F.col("churn_class") == "No", 1).otherwise(0)).alias("no_rows"),
        F.min("churn_prob").alias("min_prob"),
        F.max("churn_prob").alias("max_prob"),
    )
    with_known = known.agg(F.count(F.lit(1)).alias("with_known_source"))
    return counts.crossJoin(with_known).select(
        F.col("rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.coalesce("invalid_class", F.lit(0)).cast("bigint").alias("invalid_class"),
        F.col("with_known_source").cast("bigint"),
        F.coalesce("yes_rows", F.lit(0)).cast("bigint").alias("yes_rows"),
        F.coalesce("no_rows", F.lit(0)).cast("bigint").alias("no_rows"),
        F.col("min_prob").cast("decimal(8,6)"),
        F.col("max_prob").cast("decimal(8,6)"),
    )


def with_bucket(predictions: DataFrame) -> DataFrame:
    """Add the number of the folder that each customer's prediction belongs to."""
    return predictions.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int"))


class PredictionStore:
    """An append-only prediction store in a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def predictions_path(self) -> str:
        return os.path.join(self.root, "predictions")

    @property
    def registry_path(self) -> str:
        return os.path.join(self.root, "source_registry")

    def initialise(self, predictions: DataFrame, registry: DataFrame) -> None:
        """Create the store from existing tables (first use only)."""
        registry.select("sha256", "path", "rows", "registered_at").write.mode("errorifexists").parquet(self.registry_path)
        self._write(predictions, "errorifexists")

    def _write(self, predictions: DataFrame, mode: str) -> None:
        rows = with_bucket(predictions.select(*PREDICTION_COLUMNS)).to(StructType.fromDDL(PREDICTION_SCHEMA))
        rows.repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(self.predictions_path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(PREDICTION_SCHEMA).parquet(self.predictions_path)

    def predictions(self) -> DataFrame:
        return self._stored().select(*PREDICTION_COLUMNS)

    def stored_beside(self, offered: DataFrame) -> DataFrame:
        """Predictions in the folders that the customers of ``offered`` belong to; no other folder is read."""
        buckets = [r["bucket"] for r in with_bucket(offered.select("customer_id")).select("bucket").distinct().collect()]  # BUCKETS at most
        return self._stored().where(F.col("bucket").isin(buckets)).select(*PREDICTION_COLUMNS)

    def registry(self) -> DataFrame:
        return self.spark.read.parquet(self.registry_path)

    def load(self, records: DataFrame, digest: str, path: str) -> dict:
        """Insert-if-absent load of one scored batch: the source row is
        appended first, then the predictions of customers not yet stored.
        Returns rows offered and rows inserted."""
        records = records.checkpoint(eager=True)
        offered = offered_rows(records).checkpoint(eager=True)
        n_offered = offered.count()
        registry = self.registry()
        new_source = registry_after(registry, digest, path, records.count()).join(registry.select("sha256"), "sha256", "left_anti")
        new_source.write.mode("append").parquet(self.registry_path)
        fresh = new_predictions(self.stored_beside(offered), offered).checkpoint(eager=True)
        n_new = fresh.count()
        if n_new:
            self._write(fresh, "append")
        return {"offered": n_offered, "inserted": n_new}
