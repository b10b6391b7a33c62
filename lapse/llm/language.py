"""Language identification by the nearest of several centroids per language.

A text becomes a vector of character trigrams, weighted by TF-IDF and scaled
to length 1. The training texts of each language are clustered, so that prose,
lists and shouted lines may each have a centroid. The language of the nearest
centroid by cosine is the answer, unless the text lies too far from all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

#: Trigrams are hashed to so many places.
PLACES = 8192


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray | None:
    """Counts of the character trigrams of a whole text, or None if it has no letter.

    Letters are in lower case, and whatever stands between words is one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    stays = letter.copy()
    stays[1:] |= letter[:-1]
    codes = np.concatenate([[32], np.where(letter, codes, 32)[stays], [32]]).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return np.bincount(((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(51)).astype(np.int64), minlength=PLACES)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Model:
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def _clusters(x: np.ndarray, wanted: int) -> np.ndarray:
    """Centroids of unit vectors: k-means by cosine, each start the vector farthest from those before."""
    centres = [x.mean(axis=0)]
    while len(centres) < min(wanted, len(x)):
        centres.append(x[(x @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(10):
        own = (x @ centres.T).argmax(axis=1)
        centres = np.array([x[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit(labelled: DataFrame, rows: int = 1500, clusters: int = 4) -> Model:
    """Learn from (text, lang): a random sample of about ``rows`` texts per language.

    Rows with a null language or without letters don't count.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = usable.groupBy("lang").agg((F.lit(rows) / F.count("*") * 1_000_000).alias("share"))
    sample = keep(usable.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).drop("share"))

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        held, n = np.zeros(PLACES), 0
        for text in group["text"]:
            if (counts := trigrams(text)) is not None:
                held, n = held + (counts > 0), n + 1
        return pd.DataFrame({"n": [n], "held": [held]})

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        found = [c.astype(np.float32) for t in group["text"] if (c := trigrams(t)) is not None]
        centres = _clusters(_vectors(np.array(found), idf), clusters) if found else []
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres)})

    counted = sample.groupBy("lang").applyInPandas(spread, "n long, held array<double>").collect()  # a row per language
    n, held = sum(r["n"] for r in counted), sum((np.array(r["held"]) for r in counted), np.zeros(PLACES))
    idf = (np.log((1 + n) / (1 + held)) + 0.1).astype(np.float32)
    centres = sorted(sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>").collect())
    return Model([r["lang"] for r in centres], np.array([r["centre"] for r in centres], np.float32).reshape(-1, PLACES), idf)


def language(model: Model, farthest: float = 0.9) -> Column:
    """(nearest, similarity, lang) of the whole text of a row.

    ``nearest`` is the language of the nearest centroid and ``similarity``
    their cosine, from 0 to 1. ``lang`` is the same, or ``und`` where the cosine
    distance is over ``farthest``. A null text, or one without letters, is ``und``
    with similarity 0, and so is every text if no language was learned.
    """

    @F.pandas_udf("nearest string, similarity double, lang string")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, "und"], dtype=object)
        for texts in batches:
            best, near = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for at in range(0, len(texts), 256):
                found = {at + k: c for k, t in enumerate(texts.iloc[at : at + 256]) if (c := trigrams(t)) is not None}
                if found and model.languages:
                    cosine = _vectors(np.array(list(found.values())), model.idf) @ model.centroids.T
                    best[list(found)], near[list(found)] = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1)
            yield pd.DataFrame({"nearest": names[best], "similarity": near, "lang": np.where(1 - near > farthest, "und", names[best])})

    return identify("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two in three of those that name theirs."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), F.col("found.similarity").alias("score"))
