"""Drift checks between a reference population and a current one.

All features are handled at once in long form ``(feature, value)``. Each side
is reduced to counts, per reference bin or per category, and only these small
tables meet. The current population may be split into groups, such as months,
which are all compared with the same reference in one pass. Checks are graded
with ``>=`` limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.operators.quantiles import exact_quantiles

EPSILON = 1e-6
DECILES = [i / 10 for i in range(11)]


def grade(value: Column, warn: float, alert: float) -> Column:
    """'alert' at or above ``alert``, 'warn' at or above ``warn``, else 'ok'."""
    return F.when(value >= alert, F.lit("alert")).when(value >= warn, F.lit("warn")).otherwise(F.lit("ok"))


def _long(df: DataFrame, columns, value_type: str, by=()) -> DataFrame:
    """Rows ``(*by, feature, value)`` without nulls and NaN."""
    cols = [F.col(c).cast(value_type).alias(c) for c in columns]
    out = df.select(*by, *cols).unpivot(list(by), list(columns), "feature", "value").where(F.col("value").isNotNull())
    return out.where(~F.isnan("value")) if value_type == "double" else out


def _groups(current: DataFrame, columns, by) -> DataFrame:
    """A row for each feature of each group of the current population."""
    if by:
        return current.select(*by).distinct().withColumn("feature", F.explode(F.array(*map(F.lit, columns))))
    return current.sparkSession.createDataFrame([(c,) for c in columns], "feature string")


def psi(reference: DataFrame, current: DataFrame, columns, bins: int = 10, by=()) -> DataFrame:
    """Population Stability Index per column, and per group of ``current`` if ``by`` names some, over reference quantile bins.

    Edges are the distinct reference quantiles at 0, 1/bins, ..., 1; the
    outer edges become infinite and bins are left-closed. Shares are
    ``count / total + 1e-6``. With a single distinct edge the index is 0
    when that edge equals the current minimum, else 0.5."""
    ref = _long(reference, columns, "double")
    edges = exact_quantiles(ref, "feature", "value", [i / bins for i in range(bins + 1)])
    edges = edges.select("feature", F.array_distinct("quantiles").alias("edges"))
    inner = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    bin_of = F.size(F.filter(inner, lambda e: e <= F.col("value"))).alias("bin")

    def counted(rows: DataFrame, groups) -> DataFrame:
        # One row per feature: a proven, tiny broadcast.
        return rows.join(F.broadcast(edges), "feature", "left").groupBy(*groups, "feature", bin_of).agg(F.count("*").alias("n"), F.min("value").alias("least"))

    ref_counts, cur_counts = counted(ref, []), counted(_long(current, columns, "double", by), by)
    ref_sizes = ref_counts.groupBy("feature").agg(F.sum("n").alias("reference_rows"))
    cur_sizes = cur_counts.groupBy(*by, "feature").agg(F.sum("n").alias("current_rows"), F.min("least").alias("cur_min"))
    stats = _groups(current, columns, by).join(edges, "feature", "left").join(ref_sizes, "feature", "left").join(cur_sizes, [*by, "feature"], "left")
    stats = stats.fillna(0, ["reference_rows", "current_rows"])
    each = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.size(inner))))
    each = each.join(ref_counts.select("feature", "bin", F.col("n").alias("r_n")), ["feature", "bin"], "left")
    each = each.join(cur_counts.select(*by, "feature", "bin", F.col("n").alias("c_n")), [*by, "feature", "bin"], "left")
    r, c = (F.coalesce(F.col(n) / F.nullif(F.col(rows), F.lit(0)), F.lit(0.0)) + EPSILON for n, rows in (("r_n", "reference_rows"), ("c_n", "current_rows")))
    summed = each.where("edges is not null").groupBy(*by, "feature").agg(F.sum((r - c) * F.log(r / c)).alias("psi_bins"))
    alone = F.when(F.col("edges")[0] == F.col("cur_min"), F.lit(0.0)).otherwise(F.lit(0.5))
    index = F.when(F.col("edges").isNull(), F.lit(None).cast("double")).when(F.size("edges") == 1, alone).otherwise(F.coalesce("psi_bins", F.lit(0.0)))
    return stats.join(summed, [*by, "feature"], "left").select(*by, "feature", "reference_rows", "current_rows", index.alias("psi"))


def categorical_shift(reference: DataFrame, current: DataFrame, columns, by=()) -> DataFrame:
    """Largest absolute change in a value's share per column, and per group of
    ``current`` if ``by`` names some, over the union of values (absent means
    share 0); 0 when both sides are empty."""

    def shares(rows: DataFrame, groups, name: str) -> DataFrame:
        counts = rows.groupBy(*groups, "feature", "value").agg(F.count("*").alias("n"))
        totals = counts.groupBy(*groups, "feature").agg(F.sum("n").alias("all"))
        return counts.join(totals, [*groups, "feature"]).select(*groups, "feature", "value", (F.col("n") / F.col("all")).alias(name))

    groups = _groups(current, columns, by)
    ref = groups.join(shares(_long(reference, columns, "string"), [], "r"), "feature")
    both = ref.join(shares(_long(current, columns, "string", by), by, "c"), [*by, "feature", "value"], "full")
    change = F.abs(F.coalesce("r", F.lit(0.0)) - F.coalesce("c", F.lit(0.0)))
    per = both.groupBy(*by, "feature").agg(F.count("*").cast("int").alias("values"), F.max(change).alias("shift"))
    return groups.join(per, [*by, "feature"], "left").select(
        *by, "feature", F.coalesce("values", F.lit(0)).cast("int").alias("values"), F.coalesce("shift", F.lit(0.0)).alias("shift")
    )


def check_rows(df: DataFrame, name: Column, metric: str, value: Column, warn: float, alert: float, reference=None, current=None, by=()) -> DataFrame:
    """Graded check rows ``(*by, name, metric, value, reference, current, status)``."""
    ref = reference if reference is not None else F.lit(None).cast("double")
    cur = current if current is not None else F.lit(None).cast("double")
    return df.select(
        *by,
        name.alias("name"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        ref.cast("double").alias("reference"),
        cur.cast("double").alias("current"),
        grade(value, warn, alert).alias("status"),
    )


STATUS_RANK = {"ok": 0, "warn": 1, "alert": 2}


def overall_status(checks: DataFrame) -> DataFrame:
    """Worst status ('ok' when there are no checks) and counts per status."""
    rank = F.when(F.col("status") == "alert", 2).when(F.col("status") == "warn", 1).otherwise(0)
    agg = checks.agg(
        F.max(rank).alias("worst"),
        F.count(F.lit(1)).alias("checks"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok"),
        F.sum(F.when(F.col("status") == "warn", 1).otherwise(0)).alias("warn"),
        F.sum(F.when(F.col("status") == "alert", 1).otherwise(0)).alias("alert"),
    )
    worst = F.when(F.col("worst") == 2, "alert").when(F.col("worst") == 1, "warn").otherwise("ok")
    return agg.select(
        worst.alias("overall"),
        F.col("checks").cast("bigint"),
        F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
        F.coalesce("warn", F.lit(0)).cast("bigint").alias("warn"),
        F.coalesce("alert", F.lit(0)).cast("bigint").alias("alert"),
    )


def escalated(checks: DataFrame) -> DataFrame:
    """``checks`` by ``month`` (its first day) with ``final_status``: a warning that follows a warning or an alert in the month before is an alert.

    Only the status counts, not whether that one was escalated."""
    before = checks.where(F.col("status").isin("warn", "alert")).select(F.add_months("month", 1).alias("month"), "name", "metric", F.lit(True).alias("lasts"))
    lasts = (F.col("status") == "warn") & F.coalesce("lasts", F.lit(False))
    return checks.join(before, ["month", "name", "metric"], "left").withColumn("final_status", F.when(lasts, "alert").otherwise(F.col("status"))).drop("lasts")
