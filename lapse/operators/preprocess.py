"""Model-input preprocessing fitted on the training split only.

Numeric inputs: median imputation, then z-scores with the population
standard deviation. Categorical inputs: most-frequent imputation (ties to
the smallest value), then one slot per sorted training category.

The fit reduces the training rows to bounded statistics (one median, mean
and deviation per numeric input, one vocabulary per categorical input) with
single aggregations; only these reach the driver. The transform is a single
projection that builds the input vector with built-in expressions, so it
runs on batches and streams alike and never leaves the JVM. It has one
expression per input, however many values a dirty category has.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.contract import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from lapse.operators.quantiles import exact_quantiles


def _one_hot(own, values):
    return F.transform(values, lambda value: F.when(value == own, 1.0).otherwise(0.0))


@dataclass
class Preprocessing:
    numeric: tuple = NUMERIC_INPUTS
    categorical: tuple = CATEGORICAL_INPUTS
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    mode_rows: dict = field(default_factory=dict)
    vocabulary: dict = field(default_factory=dict)

    @property
    def slots(self) -> list[tuple[str, str, int]]:
        """(feature, value, slot) for every one-hot slot, numbered after the
        numeric inputs."""
        out = []
        k = len(self.numeric)
        for f in self.categorical:
            for v in self.vocabulary.get(f, []):
                out.append((f, v, k))
                k += 1
        return out

    @property
    def terms(self) -> list[str]:
        """Names of the vector entries: numeric inputs, then ``feature=value``."""
        return list(self.numeric) + [f"{f}={v}" for f, v, _ in self.slots]

    def imputed(self, name: str):
        if name in self.medians:
            return F.coalesce(F.col(name).cast("double"), F.lit(self.medians[name]))
        mode = self.modes.get(name)
        c = F.col(name).cast("string")
        return c if mode is None else F.coalesce(c, F.lit(mode))

    def vector(self):
        """The input vector as an ``array<double>`` column."""
        entries = []
        for n in self.numeric:
            mean = self.means.get(n)
            std = self.stds.get(n) or 1.0
            x = self.imputed(n)
            entries.append(((x - F.lit(mean)) / F.lit(std)) if mean is not None else x)
        blocks = [F.array(*[e.cast("double") for e in entries])]
        for f in self.categorical:
            values = self.vocabulary.get(f)
            if values:  # one literal that Spark parses once, when it plans
                blocks.append(_one_hot(self.imputed(f), F.from_json(F.lit(json.dumps(values)), "array<string>")))
        return F.concat(*blocks)

    def transform(self, df: DataFrame, keep=("customerID", "split")) -> DataFrame:
        keep = [k for k in keep if k in df.columns]
        return df.select(*[F.col(k) for k in keep], self.vector().alias("features"))

    # Saving and loading ------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric": list(self.numeric),
                "categorical": list(self.categorical),
                "medians": self.medians,
                "means": self.means,
                "stds": self.stds,
                "modes": self.modes,
                "mode_rows": self.mode_rows,
                "vocabulary": self.vocabulary,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Preprocessing":
        d = json.loads(text)
        return cls(
            numeric=tuple(d["numeric"]),
            categorical=tuple(d["categorical"]),
            medians=d["medians"],
            means=d["means"],
            stds=d["stds"],
            modes=d["modes"],
            mode_rows=d["mode_rows"],
            vocabulary=d["vocabulary"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics as one JSON text file (through Spark,
        so any shared file system works)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessing":
        return cls.from_json(spark.read.text(path).first()["value"])

    # Tables of the fitted statistics -----------------------------------

    def median_table(self, spark: SparkSession, filled: dict | None = None) -> DataFrame:
        rows = [(n, self.medians.get(n), int((filled or {}).get(n, 0))) for n in self.numeric]
        return spark.createDataFrame(rows, "feature string, median double, filled bigint")

    def mode_table(self, spark: SparkSession, filled: dict | None = None) -> DataFrame:
        rows = [(f, self.modes.get(f), self.mode_rows.get(f), int((filled or {}).get(f, 0))) for f in self.categorical]
        return spark.createDataFrame(rows, "feature string, mode string, mode_rows bigint, filled bigint")

    def scaling_table(self, spark: SparkSession) -> DataFrame:
        rows = [(n, self.means.get(n), self.stds.get(n)) for n in self.numeric]
        return spark.createDataFrame(rows, "feature string, mean double, std double")

    def slot_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slots, "feature string, value string, slot int")


def fit_preprocessing(train: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> Preprocessing:
    """Fit every statistic on ``train`` (the training rows only)."""
    numeric, categorical = tuple(numeric), tuple(categorical)
    model = Preprocessing(numeric=numeric, categorical=categorical)
    values = train.select(*[F.col(n).cast("double").alias(n) for n in numeric]).unpivot([], list(numeric), "feature", "value")
    middle = {r["feature"]: r["quantiles"][0] for r in exact_quantiles(values, "feature", "value", [0.5]).collect()}
    model.medians = {n: middle.get(n) for n in numeric}
    imputed = [
        (F.coalesce(F.col(n).cast("double"), F.lit(model.medians[n])) if model.medians[n] is not None else F.col(n).cast("double")).alias(n)
        for n in numeric
    ]
    scaled = train.select(*imputed).agg(
        *[F.avg(n).alias(f"{n}__m") for n in numeric], *[F.stddev_pop(n).alias(f"{n}__s") for n in numeric]
    ).first()
    model.means = {n: scaled[f"{n}__m"] for n in numeric}
    model.stds = {n: (scaled[f"{n}__s"] if scaled[f"{n}__s"] not in (None, 0.0) else 1.0) for n in numeric}
    long = train.select(*[F.col(c).cast("string").alias(c) for c in categorical]).unpivot([], list(categorical), "feature", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per (feature, category): the vocabulary, bounded by the
    # categories' cardinality, not by the rows.
    vocab = counts.collect()
    by_feature: dict = {}
    for r in vocab:
        by_feature.setdefault(r["feature"], []).append((r["value"], r["n"]))
    for f in categorical:
        items = by_feature.get(f, [])
        if items:
            best = sorted(items, key=lambda vn: (-vn[1], vn[0].encode("utf-8")))[0]
            model.modes[f], model.mode_rows[f] = best
        else:
            model.modes[f], model.mode_rows[f] = None, None
        model.vocabulary[f] = sorted((v for v, _ in items), key=lambda v: v.encode("utf-8"))
    return model


def null_counts(df: DataFrame, columns) -> dict:
    """Nulls per column across all rows, in one aggregation."""
    row = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in columns]).first()
    return {c: int(row[c] or 0) for c in columns}
