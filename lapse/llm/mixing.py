"""Mixing sources to target weights over the course of training.

Each source gets a target: the words the mix takes from it. The training run
asks for a source at a rate that may change from phase to phase; the integral
of that rate is the source's cumulative demand. A document that starts so
many words into its source is needed when the demand gets there, which gives
every copy of every document its position between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.spread import keep, running
from lapse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: (end of the phase, rates of sources of each weight): light sources come later.
PHASES = ((0.5, (1.2, 1.0, 0.8)), (1.0, (0.8, 1.0, 1.2)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float, floor: float = 0.0) -> DataFrame:
    """Targets of the sources of ``sizes`` (source, size).

    All targets add up to ``share`` times all sizes. Each source first gets
    ``floor`` times its size; the rest is dealt out by weight, and what would
    take a source over ``limit`` times its size goes to the others by weight.
    Weights repeat over the sources in the order of their names, null last.
    The table has a row for each source, and only such tables are sorted here.
    """
    whole = Window.partitionBy()
    by_need = Window.orderBy(F.col("room") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("extra") - F.coalesce(F.sum("room").over(by_need), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0))
    )
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("kind", (F.col("place") % len(weights)).cast("int"))
        .withColumn("weight", F.get(F.lit([float(w) for w in weights]), F.col("kind")))
        .withColumn("room", (limit - floor) * F.col("source_size"))
        .withColumn("extra", (share - floor) * F.sum("source_size").over(whole))
        .withColumn("level", level)
        .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(whole))
        .withColumn("target", floor * F.col("source_size") + F.when(F.col("full"), F.col("room")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "place", "kind", "source_size", "target")
    )


def _needed_at(done: Column, kind: Column, phases: Sequence[tuple[float, Sequence[float]]]) -> Column:
    """When the cumulative demand of a source reaches the share ``done`` of its target."""
    rates = [F.get(F.lit([float(r) for r in rate]), kind) for _, rate in phases]
    begins = [0.0, *(end for end, _ in phases)]
    reached = [F.lit(0.0)]
    for k, rate in enumerate(rates):
        reached.append(reached[-1] + rate * (begins[k + 1] - begins[k]))
    demand = done * reached[-1]
    at = F.lit(begins[-2]) + (demand - reached[-2]) / rates[-1]
    for k in reversed(range(len(rates) - 1)):
        at = F.when(demand < reached[k + 1], F.lit(begins[k]) + (demand - reached[k]) / rates[k]).otherwise(at)
    return F.least(at, F.lit(1.0))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    floor: float = 0.0,
    phases: Sequence[tuple[float, Sequence[float]]] = PHASES,
) -> DataFrame:
    """Copies of documents that a training run takes, with their positions in it.

    ``docs`` has doc_id, text and source. Returns doc_id, source, size (words),
    source_size, target, copy (from 0), words (how many this copy gives) and
    position. A source is gone through in a fixed random order, again and again
    until its target is met, so only its last copy may give fewer words than it
    has. Documents that the mix does not take, and those without words, have
    one row with copy and position null and 0 words. Null sources are a source.
    """
    if any(len(rates) != len(weights) for _, rates in phases):
        raise ValueError(f"every phase needs a rate for each of the {len(weights)} weights")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = keep(docs.select("doc_id", "source", size.alias("size")))
    targets = source_targets(sizes, weights, share, limit, floor)
    known = (
        sizes.withColumn("key", F.struct("source")).join(targets.withColumn("key", F.struct("source")).drop("source"), "key").drop("key")
    )
    placed = running(known, ["place"], ["doc_id"], {"before": F.col("size")})
    due = F.round("target").cast("long")
    copies = F.when((F.col("size") > 0) & (due > F.col("before")), F.ceil((due - F.col("before")) / F.col("source_size")).cast("int"))
    begin = F.col("copy") * F.col("source_size") + F.col("before")
    return (
        placed.withColumn("copy", F.explode_outer(F.when(copies > 0, F.sequence(F.lit(0), copies - 1))))
        .withColumn("words", F.when(F.col("copy").isNull(), 0).otherwise(F.least("size", due - begin)))
        .withColumn("position", F.when(F.col("copy").isNotNull(), _needed_at(begin / F.col("target"), F.col("kind"), phases)))
        .select("doc_id", "source", "size", "source_size", "target", "copy", "words", "position")
    )


def in_order(copies: DataFrame) -> DataFrame:
    """Rows of ``mix`` sorted by position over all partitions, for writing in training order."""
    return copies.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id", "copy")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a run of 1.5 times the corpus takes."""
    copies = mix(read_table(spark, sf_dir, "documents"))
    return copies.groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("words").alias("taken"),
        F.min("position").alias("first_position"),
    )
