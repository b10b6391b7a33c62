"""Jobs that prepare model inputs: the split, the train-only preprocessing
fits, class weights and the prior baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.contract import CATEGORICAL_INPUTS, NUMERIC_INPUTS, TELECOM
from lapse.jobs.profiling import feature_rows
from lapse.jobs.sqlparts import SPLIT_CTE, metric_ctes
from lapse.operators import metrics
from lapse.operators.preprocess import fit_preprocessing, null_counts
from lapse.operators.split import stratified_split as _split


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature rows with their split (checkpointed once per call)."""
    return _split(feature_rows(spark, base_dir), TELECOM)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir).select("customerID", "Churn", "split")


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.when(F.col(TELECOM.target) == TELECOM.positive, 1).otherwise(0))


def _fitted(spark: SparkSession, base_dir: str):
    rows = split_rows(spark, base_dir)
    return rows, fit_preprocessing(rows.where(F.col("split") == "train"))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, prep = _fitted(spark, base_dir)
    nulls = null_counts(rows, NUMERIC_INPUTS)
    filled = {k: (v if prep.medians.get(k) is not None else 0) for k, v in nulls.items()}
    return prep.median_table(spark, filled)


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, prep = _fitted(spark, base_dir)
    nulls = null_counts(rows, CATEGORICAL_INPUTS)
    filled = {k: (v if prep.modes.get(k) is not None else 0) for k, v in nulls.items()}
    return prep.mode_table(spark, filled)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    _, prep = _fitted(spark, base_dir)
    return prep.scaling_table(spark)


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    _, prep = _fitted(spark, base_dir)
    return prep.slot_table(spark)


def preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, prep = _fitted(spark, base_dir)
    return prep.transform(rows)


def class_weight_table(train: DataFrame) -> DataFrame:
    """Balanced weight per label and the positive weight for boosting."""
    labelled = with_label(train)
    per = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    totals = per.agg(
        F.sum("rows").alias("_n"),
        F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("label") == 0, F.col("rows")).otherwise(0)).alias("_neg"),
    )
    return per.crossJoin(F.broadcast(totals)).select(
        F.col("label").cast("int"),
        F.col("rows").cast("bigint"),
        (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
        (F.col("_neg") / F.greatest(F.col("_pos"), F.lit(1))).cast("double").alias("scale_pos_weight"),
    )


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return class_weight_table(rows.where(F.col("split") == "train"))


def prior_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation metrics of a constant score equal to the training prevalence."""
    rows = with_label(split_rows(spark, base_dir))
    prior = rows.where(F.col("split") == "train").agg(F.avg("label").alias("prior"))
    val = rows.where(F.col("split") == "validation").crossJoin(F.broadcast(prior)).withColumn("churn_prob", F.col("prior"))
    evaluated = metrics.evaluate(val, "churn_prob", "label", 0.5)
    return prior.crossJoin(evaluated).select("prior", *metrics.METRIC_COLUMNS)


# Reference SQL (DuckDB) restating each result over the raw tables. -------

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE}\nSELECT customerID, Churn, split FROM splitrows"

SPLIT_SIZES_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE Churn = 'Yes') AS positives FROM splitrows GROUP BY 1"""

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
tr AS (SELECT CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM splitrows WHERE split = 'train'),
g AS (SELECT label, count(*) AS rows FROM tr GROUP BY 1),
a AS (SELECT sum(rows)::DOUBLE AS n, coalesce(sum(rows) FILTER (WHERE label = 1), 0)::DOUBLE AS pos,
             coalesce(sum(rows) FILTER (WHERE label = 0), 0)::DOUBLE AS neg FROM g)
SELECT CAST(label AS INTEGER) AS label, rows, n / (2.0 * rows) AS weight, neg / greatest(pos, 1.0) AS scale_pos_weight FROM g, a"""

PRIOR_BASELINE_SQL = f"""WITH {SPLIT_CTE},
pr AS (SELECT avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS prior FROM splitrows WHERE split = 'train'),
scored AS (SELECT pr.prior AS s, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS y FROM splitrows, pr WHERE split = 'validation'),
{metric_ctes('scored')}
SELECT pr.prior, auc_roc, auc_pr, recall_pos, precision_pos, f1_pos, accuracy,
       true_positive, false_positive, false_negative, true_negative
FROM pr, m_all"""

IMPUTE_MEDIAN_SQL = f"WITH {SPLIT_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{n}' AS feature, (SELECT quantile_cont({n}, 0.5) FROM splitrows WHERE split = 'train') AS median,
       CASE WHEN (SELECT quantile_cont({n}, 0.5) FROM splitrows WHERE split = 'train') IS NULL THEN 0
            ELSE (SELECT count(*) FROM splitrows WHERE {n} IS NULL) END AS filled"""
    for n in NUMERIC_INPUTS
)

STANDARDIZE_SQL = f"WITH {SPLIT_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{n}' AS feature, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS std
FROM (SELECT coalesce(CAST({n} AS DOUBLE), (SELECT quantile_cont({n}, 0.5) FROM splitrows WHERE split = 'train')) AS x
      FROM splitrows WHERE split = 'train')"""
    for n in NUMERIC_INPUTS
)

_CATS = ", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORICAL_INPUTS))
_CAT_LONG = "\n  UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, split FROM splitrows" for c in CATEGORICAL_INPUTS)

IMPUTE_MODE_SQL = f"""WITH {SPLIT_CTE},
cats(k, feature) AS (VALUES {_CATS}),
long AS ({_CAT_LONG}),
counts AS (SELECT feature, value, count(*) AS n FROM long WHERE split = 'train' AND value IS NOT NULL GROUP BY 1, 2),
best AS (SELECT feature, value, n FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) AS rk FROM counts) WHERE rk = 1),
nulls AS (SELECT feature, count(*) FILTER (WHERE value IS NULL) AS nn FROM long GROUP BY 1)
SELECT cats.feature, best.value AS mode, best.n AS mode_rows, CASE WHEN best.value IS NULL THEN 0 ELSE nulls.nn END AS filled
FROM cats LEFT JOIN best USING (feature) LEFT JOIN nulls USING (feature)"""

ONE_HOT_SQL = f"""WITH {SPLIT_CTE},
cats(k, feature) AS (VALUES {_CATS}),
long AS ({_CAT_LONG}),
vals AS (SELECT DISTINCT feature, value FROM long WHERE split = 'train' AND value IS NOT NULL)
SELECT feature, value, CAST(4 + row_number() OVER (ORDER BY k, value) AS INTEGER) AS slot FROM vals JOIN cats USING (feature)"""
