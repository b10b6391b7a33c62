"""Exploratory profile of the clean table against the churn label.

Every operator here reads the table once. Categorical and numeric columns
are turned into long ``(column, value)`` rows with ``unpivot`` so one
grouped aggregation covers all columns; partial aggregation runs before the
shuffle, so a hot value costs no more than a rare one. Windows and
broadcasts only ever see aggregated rows whose count is bounded by the
number of columns, classes or bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.contract import PROFILED_NUMERICS, TELECOM, TENURE_LABELS, Contract
from lapse.functions.columns import count_if, pearson, safe_ratio, unstack
from lapse.operators.quantiles import exact_quantiles

QUANTILE_BINS = 8
HISTOGRAM_BINS = 40


def _long(df: DataFrame, columns, value_type: str, keep=()) -> DataFrame:
    """Rows ``(*keep, column, value)`` for each listed column."""
    keep = list(keep)
    cast = [F.col(c).cast(value_type).alias(c) for c in columns]
    return df.select(*[F.col(k) for k in keep], *cast).unpivot(keep, list(columns), "column", "value")


def _label(contract: Contract):
    return F.col(contract.target)


def class_balance(clean: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Rows and share per stored churn value, with the No/Yes ratio."""
    t = _label(contract)
    per_class = clean.where(t.isNotNull()).groupBy(t.alias("churn")).agg(F.count(F.lit(1)).alias("rows"))
    totals = per_class.agg(
        F.sum("rows").alias("_all"),
        F.sum(F.when(F.col("churn") == contract.negative, F.col("rows"))).alias("_neg"),
        F.sum(F.when(F.col("churn") == contract.positive, F.col("rows"))).alias("_pos"),
    )
    return per_class.crossJoin(F.broadcast(totals)).select(
        "churn",
        "rows",
        (F.lit(100.0) * F.col("rows") / F.col("_all")).alias("pct"),
        safe_ratio(F.coalesce(F.col("_neg"), F.lit(0)).cast("double"), F.col("_pos")).alias("neg_pos_ratio"),
    )


def category_frequencies(clean: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Rows, share and rank of every value (null included) per column."""
    cols = list(contract.profiled_categoricals)
    counts = _long(clean, cols, "string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_column = Window.partitionBy("column")
    ranked = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return counts.select(
        "column",
        "value",
        "rows",
        (F.lit(100.0) * F.col("rows") / F.sum("rows").over(per_column)).alias("pct"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def _summary_aggs(name: str):
    c = F.col(name).cast("double")
    return [
        F.count(c).alias(f"{name}__n"),
        F.avg(c).alias(f"{name}__mean"),
        F.stddev_samp(c).alias(f"{name}__std"),
        F.min(c).alias(f"{name}__min"),
        F.max(c).alias(f"{name}__max"),
    ]


def _summary_row(c: str, q):
    return [
        F.lit(c).alias("column"),
        F.col(f"{c}__n").cast("bigint").alias("n"),
        F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"),
        q.getItem(0).alias("p25"),
        q.getItem(1).alias("p50"),
        q.getItem(2).alias("p75"),
        F.col(f"{c}__max").alias("max"),
    ]


def numeric_summary(clean: DataFrame, columns=PROFILED_NUMERICS) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max per column."""
    wide = clean.agg(*[a for c in columns for a in _summary_aggs(c)])
    quartiles = exact_quantiles(_long(clean, columns, "double"), "column", "value", [0.25, 0.5, 0.75])
    found = quartiles.agg(F.map_from_entries(F.collect_list(F.struct("column", "quantiles"))).alias("_quartiles"))  # a row for each column
    return unstack(wide.crossJoin(found), [_summary_row(c, F.try_element_at("_quartiles", F.lit(c))) for c in columns])


def approx_numeric_summary(clean: DataFrame, columns=PROFILED_NUMERICS, relative_error: float = 0.001) -> DataFrame:
    """As ``numeric_summary`` but with Greenwald-Khanna quartiles whose rank
    error is at most ``relative_error * n``; memory stays bounded however
    many distinct values a column holds."""
    accuracy = int(round(1.0 / relative_error))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = clean.agg(*aggs)
    return unstack(wide, [_summary_row(c, F.col(f"{c}__q")) for c in columns])


def iqr_outliers(clean: DataFrame, columns=PROFILED_NUMERICS) -> DataFrame:
    """Quartile fences and the count of values strictly outside them."""
    summary = numeric_summary(clean, columns).select(
        "column",
        F.col("p25").alias("q1"),
        F.col("p75").alias("q3"),
    )
    fences = summary.select(
        "column",
        "q1",
        "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    long = _long(clean, columns, "double").where(F.col("value").isNotNull())
    # One row per profiled column: a proven, tiny broadcast.
    flagged = long.join(F.broadcast(fences), "column").groupBy("column").agg(
        count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers")
    )
    return fences.join(flagged, "column", "left").select(
        "column", "q1", "q3", "lower", "upper", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers")
    )


def rate_by_category(clean: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Rows, positives and churn percent per column and non-null value."""
    t = _label(contract)
    cols = list(contract.profiled_categoricals)
    long = _long(clean.withColumn("_t", t), cols, "string", keep=["_t"]).where(F.col("value").isNotNull())
    return (
        long.groupBy("column", "value")
        .agg(
            F.count("_t").alias("rows"),
            count_if(F.col("_t") == contract.positive).alias("positives"),
        )
        .select(
            "column",
            "value",
            "rows",
            "positives",
            safe_ratio(F.lit(100.0) * F.col("positives"), F.col("rows")).alias("rate_pct"),
        )
    )


def target_correlation(clean: DataFrame, contract: Contract = TELECOM, columns=PROFILED_NUMERICS) -> DataFrame:
    """Point-biserial r of each numeric column with the 0/1 label."""
    t = _label(contract)
    labelled = clean.where(t.isin(contract.positive, contract.negative)).withColumn(
        "_y", F.when(t == contract.positive, 1.0).otherwise(0.0)
    )
    aggs = []
    for c in columns:
        n, r = pearson(F.col(c).cast("double"), F.col("_y"))
        aggs += [n.alias(f"{c}__n"), r.alias(f"{c}__r")]
    wide = labelled.agg(*aggs)
    return unstack(wide, [[F.lit(c).alias("column"), F.col(f"{c}__n").cast("bigint").alias("n"), F.col(f"{c}__r").alias("r")] for c in columns])


def pairwise_correlation(features: DataFrame, columns) -> DataFrame:
    """Pearson r between every pair of the listed columns (in list order)."""
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        n, r = pearson(F.col(a).cast("double"), F.col(b).cast("double"))
        aggs += [n.alias(f"p{k}__n"), r.alias(f"p{k}__r")]
    wide = features.agg(*aggs)
    rows = [
        [F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"p{k}__n").cast("bigint").alias("n"), F.col(f"p{k}__r").alias("r")]
        for k, (a, b) in enumerate(pairs)
    ]
    return unstack(wide, rows)


def rate_by_quantile_bin(clean: DataFrame, contract: Contract = TELECOM, columns=PROFILED_NUMERICS, bins: int = QUANTILE_BINS) -> DataFrame:
    """Churn rate in up to ``bins`` equal-frequency bins per numeric column.

    Rows are first reduced to distinct ``(column, value)`` counts; edges,
    bin numbers and rates are then computed on that reduced table, so the
    work after the first aggregation follows the number of distinct values.
    """
    t = _label(contract)
    long = _long(clean.withColumn("_t", t), columns, "double", keep=["_t"]).where(F.col("value").isNotNull())
    values = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count("_t").alias("rows"),
        count_if(F.col("_t") == contract.positive).alias("positives"),
    )
    edges = exact_quantiles(values, "column", "value", [i / bins for i in range(bins + 1)], F.col("cnt"))
    stats = values.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"), F.sum("cnt").alias("n"))
    stats = stats.join(edges.select("column", F.array_distinct("quantiles").alias("edges")), "column")
    # One row per profiled column: a proven, tiny broadcast.
    joined = values.join(F.broadcast(stats), "column")
    each_value = (F.col("n_distinct") <= bins) | (F.col("n") <= bins)
    small = joined.where(each_value).select(
        "column",
        F.dense_rank().over(Window.partitionBy("column").orderBy("value")).alias("bin"),
        F.col("value").alias("lower"),
        F.col("value").alias("upper"),
        "rows",
        "positives",
    )
    below = F.size(F.filter(F.col("edges"), lambda e: e < F.col("value")))
    binned = joined.where(~each_value).withColumn("bin", F.greatest(F.lit(1), below))
    large = binned.select(
        "column",
        "bin",
        F.element_at("edges", F.col("bin")).alias("lower"),
        F.element_at("edges", F.col("bin") + 1).alias("upper"),
        "rows",
        "positives",
    )
    # ``small`` only holds columns with at most ``bins`` distinct values,
    # so its window partitions are tiny.
    out = small.unionByName(large).groupBy("column", "bin", "lower", "upper").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("positives").cast("bigint").alias("positives")
    )
    return out.select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        "rows",
        "positives",
        safe_ratio(F.lit(100.0) * F.col("positives"), F.col("rows")).alias("rate_pct"),
    )


def rate_by_fixed_bin(features: DataFrame, contract: Contract = TELECOM) -> DataFrame:
    """Churn rate per non-empty tenure band."""
    t = _label(contract)
    band = F.lit(None).cast("int")
    for i, lab in reversed(list(enumerate(TENURE_LABELS))):
        band = F.when(F.col("tenure_bin") == lab, F.lit(i + 1)).otherwise(band)
    return (
        features.where(F.col("tenure_bin").isNotNull())
        .groupBy("tenure_bin")
        .agg(F.count(t).alias("rows"), count_if(t == contract.positive).alias("positives"))
        .select(
            "tenure_bin",
            band.cast("int").alias("band"),
            "rows",
            "positives",
            safe_ratio(F.lit(100.0) * F.col("positives"), F.col("rows")).alias("rate_pct"),
        )
    )


# Named segments: the label is also the SQL predicate.
SEGMENT_PREDICATES = ("tenure <= 3", "tenure >= 60")


def segment_rates(clean: DataFrame, contract: Contract = TELECOM, predicates=SEGMENT_PREDICATES) -> DataFrame:
    """Rows and churn percent under named predicates and under
    ``COLUMN = VALUE`` for each value of the segment columns."""
    is_yes = F.coalesce(F.col(contract.target) == contract.positive, F.lit(False))
    aggs = []
    for k, pred in enumerate(predicates):
        hit = F.coalesce(F.expr(pred), F.lit(False))
        aggs += [count_if(hit).alias(f"s{k}__rows"), count_if(hit & is_yes).alias(f"s{k}__yes")]
    wide = clean.agg(*aggs)
    fixed = unstack(
        wide, [[F.lit(name).alias("segment"), F.col(f"s{k}__rows").alias("rows"), F.col(f"s{k}__yes").alias("yes")] for k, name in enumerate(predicates)]
    )
    long = _long(clean.withColumn("_yes", is_yes), contract.segment_columns, "string", keep=["_yes"]).where(
        F.col("value").isNotNull()
    )
    by_value = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), count_if(F.col("_yes")).alias("yes")
    ).select(F.concat(F.col("column"), F.lit(" = "), F.col("value")).alias("segment"), "rows", "yes")
    return fixed.unionByName(by_value).select(
        "segment",
        F.col("rows").cast("bigint").alias("rows"),
        safe_ratio(F.lit(100.0) * F.col("yes"), F.col("rows")).alias("rate_pct"),
    )


def histogram_by_class(clean: DataFrame, contract: Contract = TELECOM, columns=PROFILED_NUMERICS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per numeric column and class over the class's range."""
    t = _label(contract)
    long = _long(
        clean.where(t.isin(contract.positive, contract.negative)).withColumn("churn", t), columns, "double", keep=["churn"]
    ).where(F.col("value").isNotNull())
    ranges = long.groupBy("column", "churn").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # At most (columns x 2 classes) rows: a proven, tiny broadcast.
    joined = long.join(F.broadcast(ranges), ["column", "churn"]).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    bin_no = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    )
    counted = joined.withColumn("bin", bin_no.cast("int")).groupBy("column", "churn", "bin", "lo", "w").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(
        "column",
        "churn",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.col("rows").cast("bigint").alias("rows"),
    )
