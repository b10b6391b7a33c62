"""Scorers and batch scoring.

A scorer turns feature rows into a churn probability column. Two kinds:

* ``LinearScorer``: a fixed linear logit over named input expressions,
  fully explainable and evaluated with built-in expressions;
* ``ModelScorer``: a fitted preprocessing plus a fitted model.

Both score batches and streams with the same projection and ship nothing
but coefficients or a model to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import sigmoid
from lapse.operators import models


@dataclass(frozen=True)
class LinearScorer:
    """``z = intercept + sum(weight * input)``, ``p = 1 / (1 + exp(-z))``.

    ``inputs`` holds ``(name, SQL expression, weight)`` triples."""

    name: str
    intercept: float
    inputs: tuple

    family = "linear"

    def input_columns(self):
        return [(n, F.expr(e).cast("double"), w) for n, e, w in self.inputs]

    def logit(self):
        z = F.lit(float(self.intercept))
        for _, x, w in self.input_columns():
            z = z + F.lit(float(w)) * x
        return z

    def probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("churn_prob", sigmoid(self.logit()))


# The fixed test scorer: a hand-set logit over three flags and two numbers
# (nulls count as 0), used wherever a job needs a scorer whose output can be
# stated exactly.
S0 = LinearScorer(
    name="S0",
    intercept=-1.5,
    inputs=(
        ("is_month_to_month", "CASE WHEN is_month_to_month = 'Yes' THEN 1.0 ELSE 0.0 END", 1.1),
        ("is_fiber_optic", "CASE WHEN is_fiber_optic = 'Yes' THEN 1.0 ELSE 0.0 END", 0.7),
        ("is_electronic_check", "CASE WHEN is_electronic_check = 'Yes' THEN 1.0 ELSE 0.0 END", 0.5),
        ("tenure", "coalesce(CAST(tenure AS DOUBLE), 0.0)", -0.035),
        ("MonthlyCharges", "coalesce(CAST(MonthlyCharges AS DOUBLE), 0.0)", 0.012),
    ),
)


@dataclass
class ModelScorer:
    """Preprocessing plus a fitted model of ``operators.models``."""

    name: str
    family: str
    preprocessing: object
    model: object

    def probability(self, df: DataFrame) -> DataFrame:
        vec = array_to_vector(self.preprocessing.vector())
        staged = df.withColumn("_features", vec)
        return models.probability(self.model, staged, "_features").drop("_features")


def batch_score(features: DataFrame, scorer, threshold: float = 0.5, id_col: str = "customerID", sort: bool = True) -> DataFrame:
    """Id, churn probability and class (``Yes`` when prob >= threshold)."""
    if id_col not in features.columns:
        raise ValueError(f"scoring needs the id column {id_col}")
    scored = scorer.probability(features).select(
        F.col(id_col),
        F.col("churn_prob"),
        F.when(F.col("churn_prob") >= F.lit(threshold), F.lit("Yes")).otherwise(F.lit("No")).alias("churn_class"),
    )
    return scored.orderBy(id_col) if sort else scored


def score_summary(predictions: DataFrame, model: str, threshold: float, input_fingerprint) -> DataFrame:
    """Rows scored, class counts and positive rate of a scoring run."""
    counts = predictions.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.sum(F.when(F.col("churn_class") == "Yes", 1).otherwise(0)).cast("bigint").alias("predicted_yes"),
        F.sum(F.when(F.col("churn_class") == "No", 1).otherwise(0)).cast("bigint").alias("predicted_no"),
    )
    return counts.crossJoin(input_fingerprint.select(F.col("fingerprint").alias("input_fingerprint"))).select(
        F.lit(model).alias("model"),
        F.lit(float(threshold)).alias("threshold"),
        "rows_scored",
        F.coalesce("predicted_yes", F.lit(0)).cast("bigint").alias("predicted_yes"),
        F.coalesce("predicted_no", F.lit(0)).cast("bigint").alias("predicted_no"),
        F.when(F.col("rows_scored") > 0, F.col("predicted_yes") / F.col("rows_scored")).alias("positive_rate"),
        "input_fingerprint",
    )
