"""Candidate model families: logistic regression and boosted trees on Spark
MLlib, random forests by ``operators.forest``.

Each family has default settings and a mapping from the settings a data
scientist names (``C``, ``n_estimators``, ``max_depth``...) to MLlib
parameters. Settings with no MLlib equivalent fail instead of being
silently ignored.

Logistic regression: MLlib minimises ``mean_w(logloss) + regParam * penalty``
while the stated objective is ``sum_w(logloss) + penalty / C``; dividing by
the total weight gives ``regParam = 1 / (C * sum of weights)``, with
standardisation off so the penalty applies to the coefficients as given.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.forest import Forest, fit_forest

FAMILIES = ("logistic", "random_forest", "boosted")
MAX_DEPTH = 30  # the deepest limit that can be asked for, as in MLlib

DEFAULTS = {
    "logistic": {"C": 1.0, "l1_ratio": 0.0, "max_iter": 2000, "class_weight": "balanced"},
    "random_forest": {
        "n_estimators": 300,
        "max_depth": None,
        "min_samples_leaf": 5,
        "max_features": "sqrt",
        "criterion": "gini",
        "bootstrap": True,
        "class_weight": "balanced",
    },
    "boosted": {
        "n_estimators": 300,
        "max_depth": 5,
        "learning_rate": 0.075,
        "subsample": 1.0,
        "colsample_bytree": 1.0,
        "min_child_weight": 1,
        "gamma": 0.0,
        "scale_pos_weight": None,
    },
}
UNSUPPORTED = {"random_forest": ("min_samples_split",), "boosted": ("reg_lambda",)}


class UnsupportedSetting(ValueError):
    pass


def settings(family: str, overrides: dict | None = None) -> dict:
    """Default settings of a family with overrides applied; unknown
    families and settings without an MLlib equivalent fail."""
    if family not in DEFAULTS:
        raise ValueError(f"unknown model family {family!r}")
    overrides = dict(overrides or {})
    for key in overrides:
        if key in UNSUPPORTED.get(family, ()):
            raise UnsupportedSetting(f"{family}: setting {key!r} has no equivalent")
        if key not in DEFAULTS[family]:
            raise ValueError(f"{family}: unknown setting {key!r}")
    merged = dict(DEFAULTS[family])
    merged.update(overrides)
    return merged


def value_text(setting: str, value) -> str:
    """A value as reports show it: no depth limit is ``unlimited``, other missing values are ``none``."""
    if value is None:
        return "unlimited" if setting == "max_depth" else "none"
    return str(value).lower() if isinstance(value, bool) else str(value) if isinstance(value, str) else f"{value:g}"


def settings_text(params: dict) -> dict:
    """Settings as a ``map<string,string>``."""
    return {k: value_text(k, v) for k, v in params.items()}


def training_frame(vectors: DataFrame, label: str = "label") -> DataFrame:
    """``features`` as an MLlib vector plus the label as a double."""
    return vectors.select(
        F.col("customerID"),
        F.col("split"),
        array_to_vector("features").alias("features_vec"),
        F.col(label).cast("double").alias("label"),
    )


def weighted(train: DataFrame, family: str, params: dict) -> tuple[DataFrame, str | None, float]:
    """Training rows with a ``weight`` column for the family's class
    weighting; returns (frame, weight column or None, sum of weights)."""
    counts = {int(r["label"]): int(r["n"]) for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if family == "boosted":
        spw = params.get("scale_pos_weight")
        scale = float(spw) if spw not in (None, "None", "none") else neg / max(pos, 1)
        frame = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(scale)).otherwise(F.lit(1.0)))
        return frame, "weight", neg + pos * scale
    if params.get("class_weight") in (None, "None", "none"):
        return train, None, float(n)
    w_pos = n / (2.0 * pos) if pos else 0.0
    w_neg = n / (2.0 * neg) if neg else 0.0
    frame = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    return frame, "weight", w_pos * pos + w_neg * neg


def _depth(value) -> int:
    if int(value) > MAX_DEPTH:
        raise UnsupportedSetting(f"trees of depth {value} can't be grown; the deepest have {MAX_DEPTH}")
    return int(value)


def _whole_rows(value) -> int:
    """The least child weight, which counts rows here and so has to be a whole number."""
    if float(value) < 1 or float(value) != int(value):
        raise UnsupportedSetting(f"min_child_weight {value} isn't a whole number of rows")
    return int(value)


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``rounds`` rounds."""
    if rounds == model.getNumTrees:
        return model
    java, context = model._java_obj, SparkContext._active_spark_context
    trees = context._gateway.new_array(context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    for k, tree in enumerate(list(java.trees())[:rounds]):
        trees[k] = tree
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for k, weight in enumerate(model.treeWeights[:rounds]):
        weights[k] = float(weight)
    shorter = GBTClassificationModel(context._jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"{model.uid}_{rounds}", trees, weights))
    return shorter.setFeaturesCol(model.getFeaturesCol())


class RandomForest:
    """Fits forests as MLlib's estimators fit their models."""

    def __init__(self, params: dict, seed: int):
        whole = {"n_estimators": int(params["n_estimators"]), "min_samples_leaf": int(params["min_samples_leaf"])}
        depth = None if params["max_depth"] in (None, "None") else _depth(params["max_depth"])
        self.params, self.seed, self.weight = params | whole | {"max_depth": depth, "bootstrap": params["bootstrap"] in (True, "True")}, seed, F.lit(1.0)

    def setWeightCol(self, name: str) -> None:
        self.weight = F.col(name)

    def fit(self, rows: DataFrame) -> Forest:
        weights = {int(r["label"]): r["weight"] for r in rows.groupBy("label").agg(F.max(self.weight).alias("weight")).collect()}
        return fit_forest(rows, self.params, (weights.get(0, 0.0), weights.get(1, 0.0)), self.seed)


def estimator(family: str, params: dict, weight_col: str | None, weight_sum: float, seed: int):
    if family == "logistic":
        est = LogisticRegression(
            featuresCol="features_vec",
            labelCol="label",
            regParam=1.0 / (float(params["C"]) * weight_sum),
            elasticNetParam=float(params["l1_ratio"]),
            maxIter=int(params["max_iter"]),
            standardization=False,
            fitIntercept=True,
            family="binomial",
            tol=1e-12,
        )
    elif family == "random_forest":
        est = RandomForest(params, seed)
    else:
        col = float(params["colsample_bytree"])
        est = GBTClassifier(
            featuresCol="features_vec",
            labelCol="label",
            maxIter=int(params["n_estimators"]),
            maxDepth=_depth(params["max_depth"]),
            stepSize=float(params["learning_rate"]),
            subsamplingRate=float(params["subsample"]),
            featureSubsetStrategy="all" if col >= 1.0 else str(col),
            minInstancesPerNode=_whole_rows(params["min_child_weight"]),
            minInfoGain=float(params["gamma"]),
            lossType="logistic",
            seed=seed,
        )
    if weight_col:
        est.setWeightCol(weight_col)
    return est


def probability(model, frame: DataFrame, features: str = "features_vec") -> DataFrame:
    """``frame`` with ``churn_prob``, the model's probability of class 1."""
    if isinstance(model, Forest):
        return model.probability(frame, features)
    m = model.copy().setFeaturesCol(features)
    m.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_prediction")
    out = m.transform(frame)
    return out.withColumn("churn_prob", vector_to_array("_probability")[1]).drop("_probability", "_raw", "_prediction")


def fit(train: DataFrame, family: str, overrides: dict | None = None, seed: int = 42):
    """Fit one family on training rows ``(features_vec, label)``; returns
    (model, settings used)."""
    params = settings(family, overrides)
    frame, weight_col, weight_sum = weighted(train, family, params)
    model = estimator(family, params, weight_col, weight_sum, seed).fit(frame)
    return model, params
