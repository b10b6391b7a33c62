"""Exact top-k search by inner product, with MaxScore pruning.

Every dimension of a query is a term, and a shard of vectors holds its posting
list. What a term can add to a score at most is known from the range of its
values in the shard. Terms are taken in order of that bound. The essential
ones are added up for all vectors; once the terms left could no longer lift a
new vector into the best k, only vectors that still compete are looked up in
the others. Shards are searched on their own and their best k merged.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

#: Vectors of a shard, and queries that one task puts to it.
SHARD, QUERIES = 8192, 256
#: Terms looked up between two looks at who still competes.
STEP = 8


def best(postings: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors but ``own``, ties to the smaller id.

    ``postings`` has a row for each dimension, ``low`` and ``high`` its range.
    """
    least = np.minimum(query * low, query * high)
    bound = np.abs(query) * (high - low)
    terms = np.argsort(-bound, kind="stable")
    rest, floor = bound[terms].sum(), least.sum()
    rows = np.flatnonzero(ids != own)
    score = np.full(len(rows), floor)
    for at in range(0, len(terms), STEP):
        step = terms[at : at + STEP]
        score += query[step] @ postings[step][:, rows] - least[step].sum()
        rest -= bound[step].sum()
        if len(rows) > k:
            competing = score + rest >= np.partition(score, len(rows) - k)[len(rows) - k]
            rows, score = rows[competing], score[competing]
    order = np.lexsort((ids[rows], -score))[:k]
    return ids[rows[order]], score[order]


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Components x count as floor(scale * x), so scores are whole numbers; they
    have to fit 64 bits. Returns query_id, rank from 1, the id and score. Rows
    with a null id or vector, or a component that is null or not finite, take
    no part. Missing dimensions of shorter vectors count as 0. Rows that repeat
    an id are one candidate each.
    """
    usable = F.col(id_col).isNotNull() & F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    clean = keep(vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    sizes = clean.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = -(-sizes["n"] // SHARD) or 1, -(-sizes["queries"] // QUERIES) or 1
    dealt = F.xxhash64("id")
    candidates = clean.select(
        "id", "vector", F.lit(False).alias("asks"), F.pmod(dealt, F.lit(shards)).alias("shard"), _each(blocks).alias("block")
    )
    asked = clean.where("is_query").dropDuplicates(["id"]).select(
        "id", "vector", F.lit(True).alias("asks"), _each(shards).alias("shard"), F.pmod(dealt, F.lit(blocks)).alias("block")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["vector"]))
        matrix = np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in group["vector"]]).reshape(len(group), width)
        asks, ids = group["asks"].to_numpy(), group["id"].to_numpy()
        postings, held = np.ascontiguousarray(matrix[~asks].T), ids[~asks]
        if not len(held):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        low, high = postings.min(axis=1), postings.max(axis=1)
        found = [(own, *best(postings, low, high, held, query, own, k)) for own, query in zip(ids[asks], matrix[asks], strict=True)]
        return pd.DataFrame({
            "query_id": np.concatenate([np.full(len(i), own) for own, i, _ in found] or [[]]).astype(np.int64),
            "id": np.concatenate([i for _, i, _ in found] or [[]]).astype(np.int64),
            "score": np.concatenate([s for *_, s in found] or [[]]).astype(np.int64),
        })

    merged = candidates.unionByName(asked).groupBy("shard", "block").applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
