"""Fitting many tree models at once, for hyper-parameter searches.

A search tries dozens of forests and boosted models, each of hundreds of trees.
Growing each one over the whole cluster costs a Spark job for every level of
every tree. Here the cluster is shared out by model instead: each task fits
one, on a sample of the training rows that all tasks hold. The sample has a
bound (``ROWS``), which tables below it don't reach. All models are then judged
together, in one pass over all validation rows.

Values are put into at most ``BINS`` bins, as MLlib does, and trees grow level
by level from the sums of each bin.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training rows that a model of a search is fitted on at most, and bins of a feature.
ROWS, BINS = 20_000, 32
#: Cells of a table of (row, feature) that are looked at together.
CELLS = 4_000_000


@dataclass
class Trees:
    """Nodes of several trees: rows whose bin is over ``cut`` go to ``child`` + 1, others to ``child``; leaves have feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        node = np.broadcast_to(self.roots, (len(bins), len(self.roots))).copy()
        row, tree = np.nonzero(self.feature[node] >= 0)
        while len(row):
            at = node[row, tree]
            node[row, tree] = at = self.child[at] + (bins[row, self.feature[at]] > self.cut[at])
            inner = self.feature[at] >= 0
            row, tree = row[inner], tree[inner]
        return node

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Leaf value of each row in each tree."""
        return self.value[self.leaves(bins)]


def joined(parts: list[Trees]) -> Trees:
    begins = np.cumsum([0, *(len(t.feature) for t in parts)])
    moved = [(t.child + begin, t.roots + begin) for t, begin in zip(parts, begins, strict=False)]
    return Trees(*(np.concatenate([getattr(t, name) for t in parts]) for name in ("feature", "cut")), np.concatenate([c for c, _ in moved]), np.concatenate([t.value for t in parts]), np.concatenate([r for _, r in moved]))


def table_of(chosen: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node and feature that it may split on: where its bins begin in one long table, and how many there are."""
    held = sizes[chosen]
    return held.cumsum().reshape(held.shape) - held, held


def fill(bins: np.ndarray, row: np.ndarray, node: np.ndarray, stats: np.ndarray, chosen: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """The sums of ``stats`` in each bin of the table."""
    cells = (begin[node] + bins[row[:, None], chosen[node]]).ravel()
    return np.stack([np.bincount(cells, np.repeat(s, chosen.shape[1]), size) for s in stats.T])


def best_splits(table: np.ndarray, total: np.ndarray, chosen: np.ndarray, begin: np.ndarray, held: np.ndarray, gain: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The feature (-1: none) and highest bin of the left side that each node gains most from."""
    upto, cells = table.cumsum(axis=1), held.sum(axis=1)
    left = upto - np.repeat((upto - table)[:, begin.ravel()], held.ravel(), axis=1)
    gains = gain(left, np.repeat(total, cells, axis=1))
    most = np.maximum.reduceat(gains, begin[:, 0])
    hits = np.flatnonzero(gains == np.repeat(most, cells))
    best = hits[np.searchsorted(hits, begin[:, 0])]
    own = np.searchsorted(begin.ravel(), best, "right") - 1
    return np.where(most > 0, chosen.ravel()[own], -1), best - begin.ravel()[own]


def grow(bins: np.ndarray, row: np.ndarray, tree: np.ndarray, stats: np.ndarray, depth: int | None, pick: Callable, gain: Callable, value: Callable) -> Trees:
    """Grow trees together, level by level.

    ``row`` and ``tree`` say which rows each tree learns from, ``stats`` has
    what is summed over them. ``pick`` gives the features that each of so many
    nodes may split on (one row, if all may on the same), ``gain`` what a split gains from the sums of its left
    side and of the node (0 or less: no split), ``value`` that of a leaf.
    """
    levels, start, node, k = [], 0, tree, int(tree.max()) + 1
    roots, sizes = np.arange(k), bins.max(axis=0).astype(np.int64) + 1
    while True:
        total = np.stack([np.bincount(node, s, k) for s in stats.T])
        feature, cut, child = np.full(k, -1), np.zeros(k, np.int64), np.zeros(k, np.int64)
        levels.append((feature, cut, child, value(total)))
        if depth is not None and len(levels) > depth:
            break
        picked = pick(k)
        chosen = np.broadcast_to(picked, (k, picked.shape[1]))
        begin, held = table_of(chosen, sizes)
        table = fill(bins, row, node, stats, chosen, begin, int(held.sum()))
        feature[:], cut[:] = best_splits(table, total, chosen, begin, held, gain)
        split = feature >= 0
        if not split.any():
            break
        start += k
        child[split] = start + 2 * np.arange(split.sum())
        goes = split[node]
        row, stats, node = row[goes], stats[goes], node[goes]
        node, k = child[node] + (bins[row, feature[node]] > cut[node]) - start, 2 * int(split.sum())
    return Trees(*(np.concatenate(column) for column in zip(*levels, strict=True)), roots)


def _impurity(criterion: str) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """How pure a node is, times its weight."""

    def purity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        whole = np.maximum(a + b, 1e-300)
        if criterion == "gini":
            return (a * a + b * b) / whole
        return a * np.log2(np.maximum(a / whole, 1e-300)) + b * np.log2(np.maximum(b / whole, 1e-300))

    return purity


def forest_rules(p: dict, features: int) -> tuple[int, Callable]:
    """How many features a node of a forest may split on, and what a split gains."""
    width = {"sqrt": int(features**0.5), "log2": int(np.log2(features))}.get(p["max_features"], features) or 1
    purity, least = _impurity(p["criterion"]), p["min_samples_leaf"]

    def gain(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        right = whole - left
        gained = purity(left[0], left[1]) + purity(right[0], right[1]) - purity(whole[0], whole[1])
        return np.where((left[2] >= least) & (right[2] >= least), gained - 1e-9 * (whole[0] + whole[1]), -1.0)

    return width, gain


def positive_share(total: np.ndarray) -> np.ndarray:
    return total[1] / np.maximum(total[0] + total[1], 1e-300)


def picker(rng: np.random.Generator, features: int, width: int) -> Callable[[int], np.ndarray]:
    """Draws the features that each of so many nodes may split on."""
    return lambda k: rng.random((k, features)).argpartition(width - 1, axis=1)[:, :width] if width < features else np.arange(features)[None]


def fit_forest(bins: np.ndarray, label: np.ndarray, p: dict, seed: int) -> Trees:
    """A random forest with the settings of ``operators.models``."""
    rng, (n, features) = np.random.default_rng(seed), bins.shape
    width, gain = forest_rules(p, features)
    weight = np.ones(n) if p["class_weight"] is None else n / (2 * np.maximum(1, np.bincount(label, minlength=2)))[label]

    parts, together = [], max(1, CELLS // (n * width))
    for begin in range(0, p["n_estimators"], together):
        count = min(together, p["n_estimators"] - begin)
        drawn = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(count)]) if p["bootstrap"] else np.ones((count, n), np.int64)
        tree, row = np.nonzero(drawn)
        own = drawn[tree, row] * weight[row]
        stats = np.stack([own * (label[row] == 0), own * (label[row] == 1), np.ones(len(row))], axis=1)
        parts.append(grow(bins, row, tree, stats, p["max_depth"], picker(rng, features, width), gain, positive_share))
    return joined(parts)


def fit_boosted(bins: np.ndarray, label: np.ndarray, p: dict, seed: int) -> Trees:
    """Boosted trees for log loss by Newton steps, with a leaf penalty of 1. Leaf values have the learning rate in them."""
    rng, (n, features) = np.random.default_rng(seed), bins.shape
    positives = max(1, int(label.sum()))
    weight = np.where(label == 1, (n - positives) / positives if p["scale_pos_weight"] is None else p["scale_pos_weight"], 1.0)
    width = max(1, round(p["colsample_bytree"] * features))

    def gain(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        right = whole - left
        gained = 0.5 * sum(s * side[0] ** 2 / (side[1] + 1) for s, side in ((1, left), (1, right), (-1, whole)))
        return np.where((left[1] >= p["min_child_weight"]) & (right[1] >= p["min_child_weight"]), gained - p["gamma"] - 1e-9, -1.0)

    parts, margin = [], np.zeros(n)
    for _ in range(p["n_estimators"]):
        chance = 1 / (1 + np.exp(-margin))
        row = np.flatnonzero(rng.random(n) < p["subsample"]) if p["subsample"] < 1 else np.arange(n)
        row = row if len(row) else np.arange(n)
        stats = np.stack([weight * (label - chance), weight * chance * (1 - chance)], axis=1)[row]
        columns = np.sort(rng.permutation(features)[:width])
        pick = lambda k, columns=columns: columns[None]
        parts.append(grow(bins, row, np.zeros(len(row), np.int64), stats, p["max_depth"], pick, gain, lambda total: p["learning_rate"] * total[0] / (total[1] + 1)))
        margin += parts[-1].values(bins)[:, 0]
    return joined(parts)


FITS = {"random_forest": fit_forest, "boosted": fit_boosted}


def _edges(values: np.ndarray) -> np.ndarray:
    """The highest value of each bin but the last."""
    distinct = np.unique(values)
    return distinct[:-1] if len(distinct) <= BINS else np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))


def _binned(vectors: pd.Series, edges: list[np.ndarray]) -> np.ndarray:
    values = np.stack(vectors.to_numpy())
    return np.stack([np.searchsorted(e, values[:, k], "left") for k, e in enumerate(edges)], axis=1).astype(np.uint8)


def score_fits(train: DataFrame, validation: DataFrame, fits: list[tuple[str, dict, list[int]]], seed: int, rows: int = ROWS) -> DataFrame:
    """Fit tree models and score all validation rows with each.

    ``fits`` has the family, all settings and, for boosted models, the numbers
    of rounds at which to score them. Both tables have features_vec and label.
    Returns rows (fit, rounds, churn_prob, label); ``fit`` counts from 0, and
    ``rounds`` is 0 for forests. Over ``rows`` training rows, each model
    learns from a random sample of about so many.
    """
    spark = train.sparkSession
    share = min(1.0, rows / max(1, train.count()))
    sample = train.where(F.pmod(F.xxhash64("customerID", "features_vec"), F.lit(1_000_000)) < 1e6 * share)
    sample = sample.select("customerID", vector_to_array("features_vec").alias("x"), F.col("label").cast("int").alias("label")).toPandas()
    sample = sample.sort_values("customerID", kind="stable") if share == 1 else sample
    vectors, label = np.stack(sample["x"].to_numpy()), sample["label"].to_numpy(np.int64)
    edges = [_edges(vectors[:, k]) for k in range(vectors.shape[1])]
    held = _binned(sample["x"], edges)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fit in (int(k) for batch in batches for k in batch["fit"]):
            family, params, _ = fits[fit]
            yield pd.DataFrame({"fit": [fit], "model": [zlib.compress(pickle.dumps(FITS[family](held, label, params, seed)), 1)]})

    # One model comes through the driver at a time, on its way to all executors.
    models = spark.range(0, len(fits), 1, max(1, len(fits))).withColumnRenamed("id", "fit").mapInPandas(fitted, "fit long, model binary").checkpoint()
    sent = [(r["fit"], spark.sparkContext.broadcast(bytes(r["model"]))) for r in models.toLocalIterator()]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            bins = _binned(batch["x"], edges)
            for fit, model in sent:
                trees, rounds = pickle.loads(zlib.decompress(model.value)), fits[fit][2]
                found = [trees.values(bins[at : at + 1000]) for at in range(0, len(bins), 1000)]
                if not rounds:
                    yield pd.DataFrame({"fit": fit, "rounds": 0, "churn_prob": np.concatenate([v.mean(axis=1) for v in found]), "label": batch["label"]})
                for n in rounds:
                    yield pd.DataFrame({"fit": fit, "rounds": n, "churn_prob": 1 / (1 + np.exp(-np.concatenate([v[:, :n].sum(axis=1) for v in found]))), "label": batch["label"]})

    return validation.select(vector_to_array("features_vec").alias("x"), F.col("label").cast("int").alias("label")).mapInPandas(scored, "fit long, rounds int, churn_prob double, label int")
