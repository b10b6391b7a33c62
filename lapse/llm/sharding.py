"""Sharding a corpus along its metadata into parts of near equal bytes.

A k-d tree over metadata coordinates: each node is cut at the weighted median
of its widest dimension, so documents alike in source, language or length stay
together, until every leaf is one shard. All nodes of a level are cut in the
same two passes over a narrow table: one adds up bytes by coordinate, the
other splits the documents that share the coordinate at the cut.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.llm.spread import keep, running
from lapse.sources.tables import read_table

#: Coordinates run from 0 to SPAN - 1, and ties are cut at one of as many places.
SPAN = 4096


@dataclass
class Tree:
    """Cuts by node, children of n being 2n + 1 and 2n + 2; a leaf has dimension -1."""

    shards: dict[int, int]
    dimension: list[int] = field(default_factory=list)
    value: list[int] = field(default_factory=list)
    tie: list[int] = field(default_factory=list)
    levels: int = 0

    def open(self) -> dict[int, int]:
        return {n: k for n, k in self.shards.items() if k > 1}

    def cut(self, node: int, dimension: int, value: int, tie: int) -> None:
        for held, none in ((self.dimension, -1), (self.value, 0), (self.tie, 0)):
            held.extend([none] * (node + 1 - len(held)))
        self.dimension[node], self.value[node], self.tie[node] = dimension, value, tie
        shards = self.shards.pop(node)
        self.shards |= {2 * node + 1: shards // 2, 2 * node + 2: shards - shards // 2}

    def node(self) -> Column:
        """The node of a document, following one cut per level from the root."""
        if not self.levels:
            return F.lit(0)
        dimension, value, tie = F.lit(self.dimension), F.lit(self.value), F.lit(self.tie)

        def below(node: Column, _: Column) -> Column:
            at = F.get("coordinates", F.get(dimension, node))
            left = (at < F.get(value, node)) | ((at == F.get(value, node)) & (F.col("tie") < F.get(tie, node)))
            return F.when(F.coalesce(F.get(dimension, node), F.lit(-1)) < 0, node).when(left, 2 * node + 1).otherwise(2 * node + 2)

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.levels)), F.lit(0), below)


def coordinate(docs: DataFrame, column: str) -> Column:
    """Where a document lies along a column: numbers on a log scale, other values by hash, null at 0."""
    if isinstance(docs.schema[column].dataType, T.NumericType):
        at = F.floor(F.log2(F.greatest(F.col(column).cast("double"), F.lit(0.0)) + 1) * (SPAN // 64))
    else:
        at = F.pmod(F.xxhash64(column), F.lit(SPAN))
    return F.coalesce(F.greatest(F.least(at, F.lit(SPAN - 1)), F.lit(0)), F.lit(0)).cast("int")


def _cut_point(weights: list[tuple[int, int]], wanted: float) -> tuple[int, float]:
    """The first place where the running weight reaches ``wanted``, and what is still wanted there."""
    for place, weight in weights:
        if weight >= wanted:
            return place, wanted
        wanted -= weight
    return weights[-1][0] + 1, 0.0


def _nearest(weights: list[tuple[int, int]], wanted: float) -> int:
    """The place before which the running weight comes nearest to ``wanted``."""
    best, least, held = 0, abs(wanted), 0
    for place, weight in weights:
        held += weight
        if abs(held - wanted) < least:
            best, least = place + 1, abs(held - wanted)
    return best


def shard(docs: DataFrame, shards: int, columns: tuple[str, ...] = ("source", "lang", "n_chars"), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8; a null text has
    none), ``text_crc32``, ``shard`` and ``slot``, the document's place in its
    shard, without gaps from 0. Null metadata is a value of its own. Rows with
    equal ids stay together. Shards can be empty when there are few rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    places = keep(docs.select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(*(coordinate(docs, c) for c in columns)).alias("coordinates"), F.pmod(F.xxhash64(id_col), F.lit(SPAN)).cast("int").alias("tie"),
    ))
    tree = Tree({0: shards})
    while open_nodes := tree.open():
        # Bounded by nodes x dimensions x SPAN, whatever the number of documents.
        located = places.withColumn("node", tree.node()).where(F.col("node").isin(list(open_nodes)))
        by_value = located.select("node", "size", F.posexplode("coordinates").alias("dimension", "at")).groupBy("node", "dimension", "at").agg(F.sum("size").alias("size"))
        held: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for row in by_value.orderBy("node", "dimension", "at").collect():
            held.setdefault(row["node"], {}).setdefault(row["dimension"], []).append((row["at"], row["size"]))
        cuts = {}
        for node, count in open_nodes.items():
            if node not in held:
                cuts[node] = (0, 0, 0, 0.0)
                continue
            total = sum(size for _, size in held[node][0])
            width = {d: _cut_point(w, 0.95 * total)[0] - _cut_point(w, 0.05 * total)[0] for d, w in held[node].items()}
            widest = max(width, key=lambda d: (width[d], -d))
            cuts[node] = (widest, *_cut_point(held[node][widest], total * (count // 2) / count), 0.0)
        at_cut = F.get("coordinates", F.get(F.lit([cuts.get(n, (0,))[0] for n in range(max(cuts) + 1)]), F.col("node")))
        on_cut = at_cut == F.get(F.lit([cuts.get(n, (0, -1))[1] for n in range(max(cuts) + 1)]), F.col("node"))
        ties: dict[int, list[tuple[int, int]]] = {}
        for row in located.where(on_cut).groupBy("node", "tie").agg(F.sum("size").alias("size")).orderBy("node", "tie").collect():
            ties.setdefault(row["node"], []).append((row["tie"], row["size"]))
        for node, (dimension, value, rest, _) in cuts.items():
            tree.cut(node, dimension, value, _nearest(ties.get(node, []), rest))
        tree.levels += 1
    leaves = sorted(tree.shards)
    number = F.get(F.lit([leaves.index(n) if n in tree.shards else 0 for n in range(max(leaves) + 1)]), F.col("node"))
    placed = places.withColumn("node", tree.node()).select(id_col, "size", "text_crc32", number.alias("shard"))
    return running(placed, ["shard"], [id_col], {"slot": F.lit(1)}).select(id_col, "size", "text_crc32", "shard", F.col("slot").cast("long"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = shard(read_table(spark, sf_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
