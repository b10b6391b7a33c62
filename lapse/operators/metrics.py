"""Classification metrics of scored rows.

Threshold metrics are four conditional counts in one aggregation. Ranking
metrics (ROC AUC and step-wise average precision) need running totals over
distinct scores in descending order; instead of one window over all scores
(which runs in a single task), the distinct-score groups are range
partitioned by score, each partition's totals give offsets (a table with
one row per partition), and the running sums are windows inside each
partition.

MLlib's ``areaUnderPR`` is a trapezoidal area and is not used: average
precision here is ``sum(pos * tp / (tp + fp)) / P``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import count_if
from lapse.session import ensure_checkpoint_dir

METRIC_COLUMNS = (
    "auc_roc",
    "auc_pr",
    "recall_pos",
    "precision_pos",
    "f1_pos",
    "accuracy",
    "true_positive",
    "false_positive",
    "false_negative",
    "true_negative",
)


def _zero_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_metrics(scored: DataFrame, score: str = "churn_prob", label: str = "label", threshold: float = 0.5, groups=()) -> DataFrame:
    """TP, FP, FN, TN, recall, precision, F1 and accuracy at
    ``score >= threshold``; zero denominators give 0."""
    pred = F.col(score).cast("double") >= F.lit(threshold)
    y = F.col(label) == 1
    counts = scored.groupBy(*groups).agg(
        count_if(pred & y).alias("true_positive"),
        count_if(pred & ~y).alias("false_positive"),
        count_if(~pred & y).alias("false_negative"),
        count_if(~pred & ~y).alias("true_negative"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("true_positive", "false_positive", "false_negative", "true_negative"))
    recall = _zero_div(tp, tp + fn)
    precision = _zero_div(tp, tp + fp)
    return counts.select(
        *groups,
        recall.alias("recall_pos"),
        precision.alias("precision_pos"),
        _zero_div(F.lit(2.0) * precision * recall, precision + recall).alias("f1_pos"),
        _zero_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        "true_positive",
        "false_positive",
        "false_negative",
        "true_negative",
    )


def ranking_metrics(scored: DataFrame, score: str = "churn_prob", label: str = "label", groups=(), partitions: int | None = None) -> DataFrame:
    """Rows, positives, ROC AUC (ties earn half) and average precision per
    group; null where a class is absent."""
    groups = list(groups)
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    y = F.col(label) == 1
    by_score = scored.groupBy(*[F.col(g) for g in groups], F.col(score).cast("double").alias("_s")).agg(
        count_if(y).alias("pos"), count_if(~y).alias("neg")
    )
    ranged = by_score.repartitionByRange(parts, *[F.col(g) for g in groups], F.col("_s").desc()).withColumn(
        "_p", F.spark_partition_id()
    ).checkpoint()  # both uses below have to see the same ranges
    totals = ranged.groupBy(*groups, "_p").agg(F.sum("pos").alias("ppos"), F.sum("neg").alias("pneg"))
    before = Window.partitionBy(*groups).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1) if groups else Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, partition): a bounded offsets table.
    offsets = totals.select(
        *groups,
        "_p",
        F.coalesce(F.sum("ppos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("pneg").over(before), F.lit(0)).alias("oneg"),
    )
    running = Window.partitionBy("_p", *groups).orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.join(F.broadcast(offsets), [*groups, "_p"]).select(
        *groups,
        "pos",
        "neg",
        (F.col("opos") + F.sum("pos").over(running)).alias("tp"),
        (F.col("oneg") + F.sum("neg").over(running)).alias("fp"),
    )
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("rows"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_roc"),
        F.sum(F.when(F.col("tp") + F.col("fp") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)).alias("_ap"),
    )
    return agg.select(
        *groups,
        "rows",
        "positives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_roc") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc_roc"),
        F.when(F.col("positives") > 0, F.col("_ap") / F.col("positives")).alias("auc_pr"),
    )


def evaluate(scored: DataFrame, score: str = "churn_prob", label: str = "label", threshold: float = 0.5, groups=()) -> DataFrame:
    """All metrics per group: ranking metrics joined to threshold metrics."""
    groups = list(groups)
    ranking = ranking_metrics(scored, score, label, groups)
    confusion = confusion_metrics(scored, score, label, threshold, groups)
    if groups:
        joined = ranking.join(confusion, groups)
    else:
        joined = ranking.crossJoin(confusion)
    return joined.select(*groups, *METRIC_COLUMNS, "rows", "positives")


def latest_outcomes(outcomes: DataFrame, id_col: str = "customerID") -> DataFrame:
    """Each customer's latest outcome with churned exactly 'Yes' or 'No'
    (latest observed_at, ties to the larger outcome_id), as ``label``.

    ``max`` over a struct is a partial aggregate, so a customer with a huge
    number of reports is reduced inside each task before the shuffle."""
    valid = outcomes.where(F.col("churned").isin("Yes", "No"))
    latest = valid.groupBy(id_col).agg(F.max(F.struct("observed_at", "outcome_id", "churned")).alias("o"))
    return latest.select(
        F.col(id_col),
        F.col("o.observed_at").alias("observed_at"),
        F.when(F.col("o.churned") == "Yes", 1).otherwise(0).alias("label"),
    )


def labelled_store(store: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored predictions joined to their customer's latest outcome."""
    latest = latest_outcomes(outcomes)
    return store.join(latest, store["customer_id"] == latest["customerID"], "inner").select(
        store["customer_id"], store["churn_prob"].cast("double").alias("churn_prob"), latest["label"]
    )
