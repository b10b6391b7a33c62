"""Vector codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found exactly, without a distance to every entry. The
coordinates of all entries are sorted in each dimension, and every place in
that order has a bitmask of the entries before it. A first radius comes from
the closest of a few neighbours; entries within it in one dimension are those
of a range, whose mask is the difference of two prefix masks. The masks of all
dimensions, ANDed, leave the entries in a box around the vector, which holds
the nearest one and all that tie with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

#: Parts whose candidates are looked at together.
ROWS = 2048
#: Whole-number components have to stay below this, so that sums of squares fit 64 bits.
LARGEST = 2**26


class Slices:
    """A codebook, ready to find the entries in a box around a vector."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, width = entries.shape
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        words = -(-n // 64)
        self.before = np.zeros((width, n + 1, words), np.uint64)
        for d in range(width):
            own = np.zeros((n, words), np.uint64)
            own[np.arange(n), self.order[:, d] // 64] = np.uint64(1) << (self.order[:, d] % 64).astype(np.uint64)
            self.before[d, 1:] = np.bitwise_or.accumulate(own, axis=0)

    def _radius(self, parts: np.ndarray) -> np.ndarray:
        """Distance to the closest of the entries that are next to a part in some dimension."""
        least = np.full(len(parts), np.iinfo(np.int64).max)
        for d in range(parts.shape[1]):
            place = np.minimum(np.searchsorted(self.sorted[:, d], parts[:, d]), len(self.entries) - 1)
            least = np.minimum(least, ((parts - self.entries[self.order[place, d]]) ** 2).sum(axis=1))
        return np.sqrt(least.astype(float)).astype(np.int64) + 1

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        radius, inside = self._radius(parts), None
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            within = self.before[d, high] & ~self.before[d, low]
            inside = within if inside is None else inside & within
        row, entry = np.nonzero(np.unpackbits(inside.astype("<u8").view(np.uint8), axis=1, bitorder="little"))
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        begins = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, begins)
        ties = np.flatnonzero(distance == least[row])
        return entry[ties[np.searchsorted(row[ties], np.arange(len(parts)))]], least

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part, ties to the lower one, and its squared distance."""
        found = [self._nearest(parts[at : at + ROWS]) for at in range(0, len(parts), ROWS)]
        return np.concatenate([i for i, _ in found]), np.concatenate([d for _, d in found])


def whole_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows (id, label, vector) with components x as floor(``scale`` * x).

    Vectors that are null or hold a component that is null or not finite are
    left out. All others have to be equally long.
    """
    usable = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), whole.alias("vector"))


def _matrix(vectors: pd.Series, parts: int) -> np.ndarray:
    """Shape: parts, rows, components of a part."""
    return np.stack(vectors.to_numpy()).astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _check(whole: DataFrame, parts: int) -> None:
    seen = whole.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if seen[1] is not None and (seen[0] != seen[1] or not seen[1] or seen[1] % parts):
        raise ValueError(f"vectors need one length that can be cut into {parts} equal parts; they have {seen[0]} to {seen[1]} components")
    if seen[1] is not None and max(-seen[2], seen[3]) >= LARGEST:
        raise ValueError(f"scaled components have to stay below {LARGEST}")


def fit(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part position, from all rows of ``whole_vectors``.

    Codebooks start as the parts of the vectors with the smallest ids (of equal
    ids, the smaller vector). Each round assigns all parts and moves every
    entry to the mean of its parts, rounded down; entries without parts stay.
    With fewer vectors than ``entries`` the codebooks are as small.
    """
    _check(whole, parts)
    first = whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toPandas()
    if first.empty:
        return []
    books = list(_matrix(first["vector"], parts))
    width = books[0].shape[1]
    for _ in range(rounds):
        slices = [Slices(book) for book in books]

        def assigned(batches: Iterator[pd.DataFrame], slices: list[Slices] = slices) -> Iterator[pd.DataFrame]:
            counts = np.zeros((parts, len(slices[0].entries)), np.int64)
            sums = np.zeros((*counts.shape, width), np.int64)
            for batch in batches:
                for p, rows in enumerate(_matrix(batch["vector"], parts) if len(batch) else ()):
                    entry, _ = slices[p].nearest(rows)
                    np.add.at(sums[p], entry, rows)
                    counts[p] += np.bincount(entry, minlength=counts.shape[1])
            part, entry = np.nonzero(counts)
            if len(part):
                yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

        total = whole.select("vector").mapInPandas(assigned, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
        total = total.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(width))).alias("sums"))
        for r in total.collect():  # a row for each entry at most
            books[r["part"]][r["entry"]] = np.array(r["sums"]) // r["n"]
    return books


def encode(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Add ``code`` (a byte for each part; two for codebooks of over 256 entries) and ``error``, the squared distance to what it stands for."""
    slices = [Slices(book) for book in books]
    kind = ">u1" if not books or len(books[0]) <= 256 else ">u2"

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [s.nearest(rows) for s, rows in zip(slices, _matrix(batch["vector"], len(slices)), strict=True)]
                code = np.stack([entry for entry, _ in found], axis=1).astype(kind)
                yield batch.assign(id=batch["id"].astype("Int64"), code=[c.tobytes() for c in code], error=sum(distance for _, distance in found))

    label = whole.schema["label"].dataType.simpleString()
    return whole.mapInPandas(codes, f"id long, label {label}, vector array<long>, code binary, error long")


def decoder(books: list[np.ndarray]) -> Callable[[bytes], np.ndarray]:
    """A function from a code to the vector of whole numbers that it stands for."""
    kind = ">u1" if len(books[0]) <= 256 else ">u2"
    return lambda code: np.concatenate([book[k] for book, k in zip(books, np.frombuffer(code, kind), strict=True)])


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their error and that of all vectors of the same label."""
    whole = keep(whole_vectors(read_table(spark, sf_dir, "embeddings")))
    books = fit(whole)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = keep(encode(whole, books).drop("vector"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
