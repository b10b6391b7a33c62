"""Near-duplicate documents: signatures, banding, exact verification, union-find.

Documents are compared by their sets of word shingles. Equal sets are merged
first, so copies cost nothing further. Each distinct set gets a SuperMinHash
signature: every shingle ranks all slots of the signature by a permutation of
its own, and a slot keeps the smallest rank it was given, with a random
fraction to break ties. Because the ranks of one shingle differ in all slots,
the signature varies less than independent hashes would, and no rank beyond
the largest one kept needs to be looked at, so long texts stop after a few.

Sets that agree in any band of their signatures belong to one family. It is
dealt over blocks of bounded size. The sets of a block are compared with each
other and with the head of the family, which joins most large families at
once. Only sets that this leaves apart from the head then meet the other
blocks, so a large group of near copies costs no more than its rows. Sets are
compared by signature, with a margin of six standard deviations, and then in
full. What a task returns is a spanning forest of the links it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lapse.llm.components import components
from lapse.llm.spread import keep, with_groups
from lapse.sources.tables import read_table

#: Bands and rows per band: sets of similarity 0.8 share no band once in 130,000 times.
BANDS, ROWS = 50, 7
#: Slots of a signature: a prime, so that every step through the slots is a permutation.
SLOTS = 353
#: Sets of one family that a task compares with as many others.
BLOCK = 256


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text with fewer words is one run; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)]
    return np.unique(np.fromiter(map(xxh3_64_intdigest, runs), np.uint64))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signature(hashes: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of a set that isn't empty, one 64-bit value per slot."""
    kept = np.full(SLOTS, np.iinfo(np.int64).max)
    first = (hashes % np.uint64(SLOTS)).astype(np.int64)
    stride = (hashes // np.uint64(SLOTS) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    at_once = max(1, 4096 // len(hashes))
    for begin in range(0, SLOTS, at_once):
        if kept.max() < begin << 32:
            break
        rank = np.arange(begin, min(SLOTS, begin + at_once))[:, None]
        fraction = _scramble(hashes + rank.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        np.minimum.at(kept, ((first + rank * stride) % SLOTS).ravel(), ((rank << 32) | fraction.astype(np.int64)).ravel())
    return kept


def _bands(kept: np.ndarray) -> np.ndarray:
    rows = kept[: BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = _scramble(key + rows[:, k])
    return key.astype(np.int64)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _forest(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what is linked, between the two sides or on the only one, and not ``known`` to be joined."""
    marks = np.array([signature(s) for s in sets]).astype(np.uint16)
    sizes = np.array([len(s) for s in sets])
    share = percent / 100
    margin = share - 6 * (share * (1 - share) / SLOTS) ** 0.5
    root, links = known.copy(), []
    for i in range(len(ids)):
        others = np.arange(i + 1, len(ids))
        if side.any() and not side.all():
            others = others[side[others] != side[i]]
        others = others[(root[others] != root[i]) & (np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i]))]
        if len(others):
            others = others[(marks[others] == marks[i]).mean(axis=1) >= margin]
        for j in others:
            if root[j] != root[i] and _linked(sets[i], sets[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id that can be reached over links, the document's own
    included) and ``kept``, true for that document. A null or blank text has
    no shingles and is linked with nothing. Rows that repeat an id count as
    one document, and each gets its result. A null id stays in the result as
    a document of its own, kept, without component. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "set_key": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [_bands(signature(s)) if len(s) else None for s in sets],
            })

    sketched = keep(source.mapInPandas(sketch, "id long, n_shingles long, set_key binary, bands array<long>"))
    usable = sketched.where("id is not null and set_key is not null")
    firsts = keep(usable.groupBy("set_key").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"), F.count("*").alias("n")))

    banded = firsts.select("first", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = components(with_groups(banded, heads, "band", "inner").select("first", "head"), "first", "head").withColumnRenamed("node", "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        sets = [shingles(t, words) for t in group["text"]]
        side = (group["own"] == group["high"]).to_numpy()
        links = _forest(group["id"].to_numpy(), sets, side, group["known"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(large=bool(group["large"].any()))

    def compared(dealt: DataFrame) -> DataFrame:
        # One text per set is enough.
        return keep(source.join(dealt, "id").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long, large boolean"))

    sizes = keep(families.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).alias("blocks")))
    placed = with_groups(families, sizes, "component", "inner").withColumn("large", F.col("blocks") > 1)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    large = sizes.where("blocks > 1")
    everywhere = large.select(F.col("component").alias("id"), "component", F.lit(True).alias("large"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("own"))
    inside = placed.select("id", "component", "large", block.alias("own")).unionByName(everywhere)
    links = compared(inside.select("*", F.col("own").alias("low"), F.col("own").alias("high"), F.col("id").alias("known")))

    if not large.isEmpty():
        # The head has the smallest id of its family, so what is joined with it has the family's name.
        joined = components(links.where("large")).select(F.col("node").alias("id"), F.col("component").alias("known"))
        members = keep(placed.where("large").select("id", "component").join(joined, "id", "left").withColumn("known", F.coalesce("known", "id")))
        apart = F.col("known") != F.col("component")
        counts = members.groupBy("component").agg(
            F.count("*").alias("n"), F.ceil(F.count_if(~apart) / BLOCK).alias("near"), F.ceil(F.count_if(apart) / BLOCK).alias("far")
        )
        own = F.when(apart, F.col("near") + F.pmod(F.xxhash64("id"), F.col("far"))).otherwise(F.pmod(F.xxhash64("id"), F.col("near")))
        met = F.sequence(F.when(apart, F.lit(0)).otherwise(F.col("near")), F.col("near") + F.col("far") - 1)
        across = with_groups(members, counts.where("far > 0"), "component", "inner").withColumn("own", own).withColumn("other", F.explode(met))
        links = links.unionByName(compared(across.select(
            "id", "component", "known", "own", F.lit(True).alias("large"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
        )))
    linked = components(links).withColumnsRenamed({"node": "first", "component": "top"})

    grouped = firsts.select("set_key", "first", "n").join(linked, "first", "left").select("set_key", F.coalesce("top", "first").alias("top"), "n")
    return with_groups(sketched.select("id", "n_shingles", "set_key"), grouped, "set_key").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("top", "id").alias("component_id"),
        F.coalesce(F.coalesce("top", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=2)
