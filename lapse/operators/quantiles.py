"""Exact quantiles of columns with any number of distinct values.

Spark's ``percentile`` keeps a counter for every distinct value in one task.
Here distinct values are counted, sorted into ranges over all tasks and given
their ranks with running sums inside each range, so a task holds no more than
its range. The rows of the wanted ranks are then picked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import ensure_checkpoint_dir


def exact_quantiles(rows: DataFrame, by: str, value: str, shares: list[float], count: Column | None = None) -> DataFrame:
    """One row for each ``by``: ``quantiles``, the values at ``shares`` (0 to 1) of its rows, interpolated.

    They equal Spark's ``percentile``. Null values don't count; NaN is above
    all others. ``count`` says how often a row counts, once by default.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(by).alias("by"), F.col(value).cast("double").alias("value")).agg(F.sum(F.lit(1) if count is None else count).alias("n"))
    ranged = counts.repartitionByRange(parts, "by", "value").withColumn("part", F.spark_partition_id()).checkpoint()  # both uses have to see the same ranges
    held = ranged.groupBy("by", "part").agg(F.sum("n").alias("rows"))  # a row for each column and range at most
    earlier = Window.partitionBy("by").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("by", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy("by")).alias("all"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("by", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranged.join(F.broadcast(offsets), ["by", "part"]).withColumn("upto", upto)
    at = [F.lit(float(s)) * (F.col("all") - 1) for s in shares]
    has = lambda rank: (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n"))
    ends = [F.max(F.when(has(edge(a)), F.col("value"))).alias(f"{name}{k}") for k, a in enumerate(at) for name, edge in (("low", F.floor), ("high", F.ceil))]
    found = ranked.groupBy("by").agg(F.first("all").alias("all"), *ends)
    between = [
        F.when(F.col(f"low{k}") == F.col(f"high{k}"), F.col(f"low{k}")).otherwise((F.ceil(a) - a) * F.col(f"low{k}") + (a - F.floor(a)) * F.col(f"high{k}"))
        for k, a in enumerate(at)
    ]
    return found.select(F.col("by").alias(by), F.array(*between).alias("quantiles"))
