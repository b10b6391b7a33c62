"""Helpers shared by the corpus operators: cutting lineage, and numbering or
adding up rows within groups of any size.

A window over a group puts the whole group into one task. The helpers here
deal each group over as many parts as a shuffle has partitions, number the
rows inside each part and add what earlier parts hold, so a group with a
third of all rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.session import ensure_checkpoint_dir, run_dir

#: A key is common if it has more than one in so many rows. So there are fewer common keys than this.
COMMON = 1000


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared working folder, for loops that join their own results.

    Checkpoints keep Spark's estimate of their size, which every join multiplies.
    After some rounds it has so many digits that planning takes minutes.
    A written table has its real size.
    """
    path = run_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(spark: SparkSession) -> int:
    """Over how many parts a group is dealt: the partitions of a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``: the sum over the rows before this one in its group.

    ``df`` is read twice, so keep it first when it is costly. Keys may not be
    null. The order within a group is by a hash of ``order`` and then by
    ``order`` itself: fixed for given rows, unrelated to their content and the
    same for any number of parts, as those are ranges of the hash.
    Rows equal in ``order`` follow each other in no set order.
    """
    spark = df.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(*order), 1)
    dealt = df.withColumn("_place", place).withColumn("_part", F.floor(F.col("_place") / 2.0**63 * parts(spark)).cast("int"))
    held = dealt.groupBy(*keys, "_part").agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in sums.items()))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(*keys, "_part", *(F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_from_{n}") for n in sums))
    before = Window.partitionBy(*keys, "_part").orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.join(offsets, [*keys, "_part"])
    columns = {n: F.col(f"_from_{n}") + F.coalesce(F.sum(c).over(before), F.lit(0)) for n, c in sums.items()}
    return placed.withColumns(columns).drop("_place", "_part", *(f"_from_{n}" for n in sums))


def with_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``groups``, which has a row per key and in ``n`` how many rows have it.

    Rows of common keys stay where they are, as what belongs to these keys is
    broadcast; the others are shuffled by key. ``rows`` is read twice, so keep
    it first when it is costly. ``n`` is not in the result.
    """
    groups = keep(groups)
    least = (groups.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, rare = (groups.where(c).drop("n") for c in (F.col("n") > least, F.col("n") <= least))
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(others.join(rare, key, how))
