"""Random forests that grow with the table, each tree on all of its training rows.

A forest of unlimited depth has about as many nodes as there are training
rows, times its trees, so neither its rows nor its nodes are ever together in
one place:

1. rows are put into bins and packed, some thousands to a block;
2. while a node has more than ``TOGETHER`` rows, its split is found from sums
   that each task takes over its own blocks;
3. what is below goes to a task for each such node, which grows the rest;
4. a forest is a table with a row for each tree. Scoring pairs blocks of rows
   with groups of trees and adds up what these say.

Every tree draws its rows anew, each as often as a Poisson number with mean 1
says, which depends on the seed, the tree and the row's place in its block.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators.trees import BINS, Trees, best_splits, fill, forest_rules, grow, picker, positive_share, table_of
from lapse.session import run_dir
from lapse.sources.tables import written

#: Rows that one task grows a part of a tree from at most, rows of a block to learn from and of one to score.
TOGETHER, LEARNED, SCORED = 200_000, 10_000, 100_000
#: Bytes of trees that are scored with together.
GROUP = 16_000_000
NODE = np.dtype([("feature", "<i4"), ("cut", "u1"), ("child", "<i4"), ("value", "<f8")])
NODES = "tree int, part int, nodes binary"


def _write(trees: Trees) -> bytes:
    nodes = np.empty(len(trees.feature), NODE)
    for name in NODE.names:
        nodes[name] = getattr(trees, name)
    return nodes.tobytes()


def _read(nodes: bytes) -> Trees:
    held = np.frombuffer(nodes, NODE)
    return Trees(*(np.ascontiguousarray(held[name]) for name in NODE.names), np.zeros(1, np.int64))


@dataclass
class Bins:
    """The highest value of each bin but the last, for every input. Inputs with two bins take a bit of a packed row."""

    edges: list[list[float]]

    def __post_init__(self):
        self.flags = np.array([k for k, e in enumerate(self.edges) if len(e) < 2], int)
        self.wide = np.array([k for k, e in enumerate(self.edges) if len(e) > 1], int)
        self.width = len(self.wide) + -(-len(self.flags) // 8)

    def packed(self, vectors: pd.Series) -> np.ndarray:
        values = np.stack(vectors.to_numpy())
        bins = np.stack([np.searchsorted(e, values[:, k], "left") for k, e in enumerate(self.edges)], axis=1).astype(np.uint8)
        return np.hstack([bins[:, self.wide], np.packbits(bins[:, self.flags], axis=1)])

    def unpacked(self, rows: np.ndarray) -> np.ndarray:
        bins = np.empty((len(rows), len(self.edges)), np.uint8)
        bins[:, self.wide] = rows[:, : len(self.wide)]
        bins[:, self.flags] = np.unpackbits(rows[:, len(self.wide) :], axis=1, count=len(self.flags))
        return bins


def find_bins(rows: DataFrame) -> Bins:
    """A bin for each value of an input with few values, else bins with about as many rows each. ``rows`` has the array x."""
    values = rows.select(F.posexplode("x").alias("slot", "value"))
    first = Window.partitionBy("slot").orderBy("value")
    few = values.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= BINS + 1)
    edges = {r["slot"]: sorted(r["values"]) for r in few.groupBy("slot").agg(F.collect_list("value").alias("values")).collect()}
    many = [slot for slot, found in edges.items() if len(found) > BINS]
    steps = F.percentile_approx("value", [k / (BINS - 1) for k in range(1, BINS - 1)], 10_000).alias("steps")
    for r in values.where(F.col("slot").isin(many)).groupBy("slot").agg(steps).collect() if many else []:
        edges[r["slot"]] = sorted({edges[r["slot"]][0], *r["steps"]}) + [math.inf]
    return Bins([edges[slot][:-1] for slot in sorted(edges)])


def _blocks(rows: DataFrame, bins: Bins, size: int, beside: str, kind: type) -> DataFrame:
    """``rows`` in packed blocks of about ``size``, with the column ``beside``."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count, block = [], 0, TaskContext.get().partitionId() << 32

        def whole() -> pd.DataFrame:
            data, other = (np.concatenate(part) for part in zip(*held, strict=True))
            return pd.DataFrame({"block": [block], "data": [data.tobytes()], "beside": [other.tobytes()]})

        for batch in (b for b in batches if len(b)):
            for at in range(0, len(batch), size):
                part = batch.iloc[at : at + size]
                held.append((bins.packed(part["x"]), part[beside].to_numpy(kind)))
                count += len(part)
                if count >= size:
                    yield whole()
                    held, count, block = [], 0, block + 1
        if held:
            yield whole()

    return rows.select("x", beside).mapInPandas(packed, "block long, data binary, beside binary")


class _Sample:
    """What a tree learns from a block, and how. Counts are weighted after they are summed, so sums are exact in any order."""

    def __init__(self, bins: Bins, params: dict, weights: tuple[float, float], seed: int):
        self.bins, self.params, self.weights, self.seed = bins, params, np.array([*weights, 1.0])[:, None], seed
        self.width, self.rule = forest_rules(params, len(bins.edges))

    def drawn(self, tree: int, block: int, n: int) -> np.ndarray:
        return np.random.default_rng([self.seed, tree, block]).poisson(1.0, n).astype(np.uint8) if self.params["bootstrap"] else np.ones(n, np.uint8)

    def stats(self, times: np.ndarray, label: np.ndarray) -> np.ndarray:
        return np.stack([times * (label == 0), times * (label == 1), np.ones(len(label))], axis=1)

    def gain(self, left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return self.rule(left * self.weights, whole * self.weights)

    def value(self, total: np.ndarray) -> np.ndarray:
        return positive_share(total * self.weights)


def _find_splits(blocks: DataFrame, sample: _Sample, trees: dict[int, Trees], large: dict[int, list[int]], level: int) -> DataFrame:
    """The best split of each node in ``large``, from sums over all blocks."""
    bins, seed = sample.bins, sample.seed
    sizes = np.array([len(e) + 1 for e in bins.edges])

    def layout(tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = len(large[tree])
        picked = picker(np.random.default_rng([seed, tree, level, 1]), len(sizes), sample.width)(nodes)
        chosen = np.broadcast_to(picked, (nodes, picked.shape[1]))
        return chosen, *table_of(chosen, sizes)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict = {}
        for block, data, beside in (r for batch in batches for r in batch.itertuples(index=False)):
            own, label = bins.unpacked(np.frombuffer(data, np.uint8).reshape(-1, bins.width)), np.frombuffer(beside, np.uint8)
            for tree, nodes in large.items():
                times = sample.drawn(tree, block, len(label))
                row = np.flatnonzero(times)
                at = trees[tree].leaves(own[row])[:, 0]
                place = np.searchsorted(nodes, at).clip(max=len(nodes) - 1)
                inside = np.array(nodes)[place] == at
                row, place = row[inside], place[inside]
                chosen, begin, held = layout(tree)
                stats = sample.stats(times[row], label[row])
                total = np.stack([np.bincount(place, s, len(nodes)) for s in stats.T])
                tables[tree] = tables.get(tree, 0) + np.hstack([total, fill(own, row, place, stats, chosen, begin, int(held.sum()))])
        for tree, table in tables.items():
            yield pd.DataFrame({"tree": [tree], "sums": [table.tobytes()]})

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[0])
        nodes = large[tree]
        sums = sum(np.frombuffer(s).reshape(3, -1) for s in sorted(parts["sums"]))
        total, table = sums[:, : len(nodes)], sums[:, len(nodes) :]
        chosen, begin, held = layout(tree)
        feature, cut = best_splits(table, total, chosen, begin, held, sample.gain)
        own = begin[np.arange(len(nodes)), np.argmax(chosen == feature[:, None], axis=1)]
        left = np.array([table[2, b : b + c + 1].sum() for b, c in zip(own, cut, strict=True)])
        return pd.DataFrame({"tree": tree, "node": nodes, "feature": feature, "cut": cut, "value": sample.value(total), "left": left, "right": total[2] - left})

    return blocks.mapInPandas(summed, "tree int, sums binary").groupBy("tree").applyInPandas(split, "tree int, node int, feature int, cut int, value double, left double, right double")


def _split_large(blocks: DataFrame, sample: _Sample, rows: int) -> dict[int, tuple[Trees, dict[int, int]]]:
    """The top of each tree and the depths of its open leaves, which have ``TOGETHER`` rows at most."""
    deepest = sample.params["max_depth"]
    leaf = lambda: Trees(np.array([-1]), np.array([0]), np.array([0]), np.array([0.0]), np.zeros(1, np.int64))
    tops = {tree: (leaf(), {0: 0}) for tree in range(sample.params["n_estimators"])}
    large = {tree: [0] for tree in tops} if rows > TOGETHER else {}
    level = 0
    while large and (deepest is None or level < deepest):
        found = _find_splits(blocks, sample, {tree: tops[tree][0] for tree in large}, large, level).orderBy("tree", "node")
        large, level = {}, level + 1
        for r in found.collect():  # a row for each node of more than TOGETHER rows
            top, leaves = tops[r["tree"]]
            leaves.pop(r["node"])
            top.value[r["node"]] = r["value"]
            if r["feature"] < 0:
                continue
            child = len(top.feature)
            top.feature[r["node"]], top.cut[r["node"]], top.child[r["node"]] = r["feature"], r["cut"], child
            for name, new in (("feature", -1), ("cut", 0), ("child", 0), ("value", r["value"])):
                setattr(top, name, np.r_[getattr(top, name), [new, new]])
            for node, count in ((child, r["left"]), (child + 1, r["right"])):
                leaves[node] = level
                if count > TOGETHER:
                    large.setdefault(r["tree"], []).append(node)
    return tops


def fit_forest(rows: DataFrame, params: dict, weights: tuple[float, float], seed: int) -> Forest:
    """Fit a forest with the settings of ``operators.models``.

    ``rows`` has features_vec and label; ``weights`` are those of the labels 0 and 1."""
    spark = rows.sparkSession
    rows = rows.select(vector_to_array("features_vec").alias("x"), F.col("label").cast("int").alias("label"))
    bins = find_bins(rows)
    folder = run_dir(spark, "forests")
    blocks = written(_blocks(rows, bins, LEARNED, "label", np.uint8).repartition(spark.sparkContext.defaultParallelism), os.path.join(folder, "blocks"))
    blocks = blocks.repartition(spark.sparkContext.defaultParallelism)
    sample = _Sample(bins, params, weights, seed)
    tops = _split_large(blocks, sample, blocks.agg(F.sum(F.length("beside"))).first()[0])

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, data, beside in (r for batch in batches for r in batch.itertuples(index=False)):
            packed, label = np.frombuffer(data, np.uint8).reshape(-1, bins.width), np.frombuffer(beside, np.uint8)
            own = bins.unpacked(packed)
            for tree, (top, leaves) in tops.items():
                times = sample.drawn(tree, block, len(label))
                row = np.flatnonzero(times)
                at = top.leaves(own[row])[:, 0] if len(top.feature) > 1 else np.zeros(len(row), np.int64)
                order = np.argsort(at, kind="stable")
                row, at = row[order], at[order]
                learned = np.column_stack([packed[row], times[row], label[row]])
                ends = np.searchsorted(at, list(leaves), "right")
                begins = np.searchsorted(at, list(leaves), "left")
                parts = [(tree, leaf, block, learned[b:e].tobytes()) for leaf, b, e in zip(leaves, begins, ends, strict=True) if e > b]
                yield pd.DataFrame(parts, columns=["tree", "part", "block", "data"])

    def grown(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree, part = map(int, key)
        learned = np.frombuffer(b"".join(parts.sort_values("block")["data"]), np.uint8).reshape(-1, bins.width + 2)
        own, times, label = bins.unpacked(learned[:, :-2]), learned[:, -2], learned[:, -1]
        pick = picker(np.random.default_rng([seed, tree, part, 2]), len(bins.edges), sample.width)
        depth = None if params["max_depth"] is None else params["max_depth"] - tops[tree][1][part]
        found = grow(own, np.arange(len(own)), np.zeros(len(own), np.int64), sample.stats(times, label), depth, pick, sample.gain, sample.value)
        return pd.DataFrame({"tree": [tree], "part": [part], "nodes": [_write(found)]})

    def joined(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """The parts of a tree below its top."""
        top = tops[int(key[0])][0]
        nodes = [np.frombuffer(_write(top), NODE).copy()]
        size = len(nodes[0])
        for part, below in zip(parts["part"], parts["nodes"], strict=True):
            own = np.frombuffer(below, NODE).copy()
            own["child"] += size - 1  # the root takes the place of the top's leaf
            nodes[0][part] = own[0]
            nodes.append(own[1:])
            size += len(own) - 1
        return pd.DataFrame({"tree": [int(key[0])], "part": [0], "nodes": [np.concatenate(nodes).tobytes()]})

    parts = blocks.mapInPandas(dealt, "tree int, part int, block long, data binary").groupBy("tree", "part").applyInPandas(grown, NODES)
    trees = parts.groupBy("tree").applyInPandas(joined, NODES) if any(len(top.feature) > 1 for top, _ in tops.values()) else parts
    return Forest(bins, written(trees, os.path.join(folder, "trees")))


@dataclass
class Forest:
    """A fitted forest: the bins of its inputs and a table with the nodes of each tree."""

    bins: Bins
    trees: DataFrame

    def save(self, path: str) -> None:
        self.trees.write.parquet(os.path.join(path, "trees"))
        self.trees.sparkSession.createDataFrame([(json.dumps(self.bins.edges),)], "value string").write.parquet(os.path.join(path, "bins"))

    @classmethod
    def load(cls, path: str) -> Forest:
        spark = SparkSession.active()
        edges = spark.read.parquet(os.path.join(path, "bins")).first()["value"]
        return cls(Bins(json.loads(edges)), spark.read.schema(NODES).parquet(os.path.join(path, "trees")))

    def probability(self, frame: DataFrame, features: str = "features_vec") -> DataFrame:
        """``frame`` with ``churn_prob``, the mean over all trees of the share of class 1 in a row's leaf."""
        bins, spark = self.bins, frame.sparkSession
        rows = frame.withColumn("_row", F.monotonically_increasing_id()).checkpoint()  # numbers have to stay
        blocks = _blocks(rows.select(vector_to_array(features).alias("x"), "_row"), bins, SCORED, "_row", np.int64).checkpoint()
        count, size = self.trees.agg(F.count("*"), F.sum(F.length("nodes"))).first()
        groups = min(count, max(spark.sparkContext.defaultParallelism, size // GROUP + 1))

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block, own, total = None, None, None
            for at, data, nodes in (r for batch in batches for r in batch.itertuples(index=False)):
                if at != block:
                    if block is not None:
                        yield pd.DataFrame({"block": [block], "total": [total.tobytes()]})
                    block, own = at, np.frombuffer(data, np.uint8).reshape(-1, bins.width)
                    total = np.zeros(len(own))
                tree = _read(nodes)
                for begin in range(0, len(own), LEARNED):
                    total[begin : begin + LEARNED] += tree.values(bins.unpacked(own[begin : begin + LEARNED]))[:, 0]
            if block is not None:
                yield pd.DataFrame({"block": [block], "total": [total.tobytes()]})

        def mean(key: tuple, own: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([np.frombuffer(t) for t in sorted(sums["total"])], axis=0)  # in a fixed order, so that reruns agree to the last digit
            return pd.DataFrame({"_row": np.frombuffer(own["beside"].iloc[0], np.int64), "churn_prob": total / count})

        trees = self.trees.repartition(groups, "tree").select("nodes")
        pairs = blocks.select("block", "data").hint("shuffle_replicate_nl").crossJoin(trees)
        sums = pairs.mapInPandas(scored, "block long, total binary")
        means = blocks.select("block", "beside").groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(mean, "_row long, churn_prob double")
        return rows.join(means.checkpoint(), "_row").drop("_row")
