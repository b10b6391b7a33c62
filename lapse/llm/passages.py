"""Dropping passages that an earlier document already has, found by windows of doubling length.

A window of words that comes again somewhere else comes again with everything
in it. So short windows are compared first, and only where one of them is in
two documents are the windows of twice its length around it compared, until
the wanted length is reached or none is left. Of the short windows inside a
long one, the one with the smallest hash stands for it; neighbours mostly
share it, and copies of the long window always choose the same.

Before a shuffle, each task settles what repeats among the documents it reads
together. It sends one row for each window, however common that window is.
Whole texts that come again are found along with the first windows, and their
windows need no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lapse.sources.tables import read_table

#: Characters of the documents that a task reads together; a longer one is read alone.
TOGETHER = 8_000_000


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _scramble(a * np.uint64(0x9E3779B97F4A7C15) + b)


def _joined_again(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _scramble(a * np.uint64(0xC2B2AE3D27D4EB4F) ^ b)


def _over(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over each run of ``width`` values, from runs of half that length."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = join(values[: max(0, len(values) - step)], values[step:])
        size += step
    return values


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _text_key(words: list[bytes]) -> bytes:
    return xxh3_128_digest(b" ".join(words))


def _together(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    ends = batch["text"].str.len().fillna(0).cumsum()
    for _, part in batch.groupby((ends // TOGETHER).to_numpy()):
        yield part.reset_index(drop=True)


class Windows:
    """Windows of ``length`` words of some texts, none of which crosses from one text into the next."""

    def __init__(self, texts: list[list[bytes]], length: int):
        sizes = [len(words) for words in texts]
        self.words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, sum(sizes))
        row, self.length = np.repeat(np.arange(len(texts)), sizes), length
        inside = row[: max(0, len(row) - length + 1)] == row[length - 1 :]
        self.at, self.row = np.flatnonzero(inside), row[: len(inside)][inside]

    def short(self, size: int) -> np.ndarray:
        """For each window, the smallest hash of the shorter windows of ``size`` words in it."""
        return _over(_over(self.words, size, _joined), self.length - size + 1, np.minimum)[self.at]


def _lengths(longest: int, shortest: int) -> list[int]:
    found = [longest]
    while found[0] > shortest:
        found.insert(0, -(-found[0] // 2))
    return found


def _sent(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray, text: bool) -> pd.DataFrame:
    """Each window or whole text of each document once: its first document speaks for all that are read with it."""
    order = np.lexsort((ids, hashes))
    hashes, checks, ids = hashes[order], checks[order], ids[order]
    same = np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)]
    once = ~(same & np.r_[False, ids[1:] == ids[:-1]][: len(ids)])
    first = np.flatnonzero(~same)
    head = ids[first][np.cumsum(~same) - 1]
    later = ids != head
    shared = np.logical_or.reduceat(later, first)[np.cumsum(~same) - 1] if len(ids) else later
    # A later one needs no answer. Its second hash is its own, which takes it to any task.
    checks = np.where(later, _scramble(ids.astype(np.uint64)) >> np.uint64(32), checks)
    return pd.DataFrame({"hash": hashes.view(np.int64), "check": checks.view(np.int64), "id": ids, "later": later, "shared": shared, "text": text})[once]


def repeated_windows(docs: DataFrame, words: int = 13, shortest: int = 7) -> DataFrame:
    """What documents of ``docs`` (id, text) have in common with one that has a smaller id.

    Rows (id, windows, copies): hashes of windows of ``words`` words, and keys
    of whole texts, whose windows are not listed.
    """
    marks = None
    lengths = _lengths(words, min(shortest, words))
    for before, length in zip([None, *lengths], lengths, strict=False):

        def compared(batches: Iterator[pd.DataFrame], before: int | None = before, length: int = length) -> Iterator[pd.DataFrame]:
            for part in (p for batch in batches for p in _together(batch)):
                part = part[part["id"].notna()]
                texts, ids = [_split(t) for t in part["text"]], part["id"].to_numpy(np.int64)
                keys = np.frombuffer(b"".join(map(_text_key, texts)), np.uint64).reshape(-1, 2)
                if before is None:
                    yield _sent(keys[:, 0], keys[:, 1] >> np.uint64(32), ids, text=True)
                else:
                    copy = np.array([held is not None and key in held for key, held in zip(keys[:, 0].view(np.int64), part["copies"], strict=True)], bool)
                    again = _sent(keys[copy, 0], keys[copy, 1], ids[copy], text=True)
                    yield again.assign(later=True)
                    texts, ids, part = [t for t, c in zip(texts, copy, strict=True) if not c], ids[~copy], part[~copy]
                found = Windows(texts, words)
                hashes, row = found.short(length), found.row
                checks = _over(found.words, words, _joined_again)[found.at] >> np.uint64(32) if length == words else np.zeros_like(hashes)
                if before:  # what two documents share in one text of this part they share in all
                    known = np.unique(np.concatenate([np.empty(0, np.int64), *part["windows"].dropna()]))
                    alive = np.isin(found.short(before).view(np.int64), known)
                    hashes, checks, row = hashes[alive], checks[alive], row[alive]
                new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(hashes)]
                yield _sent(hashes[new], checks[new], ids[row[new]], text=False)

        # The order of rows has to be the same whenever a task runs again, as it decides who speaks for whom.
        source = docs if marks is None else docs.join(marks, "id", "left").sortWithinPartitions("id", F.xxhash64("text"))
        sent = source.mapInPandas(compared, "hash long, check long, id long, later boolean, shared boolean, text boolean")
        same = Window.partitionBy("hash", "check")
        repeats = F.col("later") | (F.col("id") > F.min("id").over(same))
        if length < words:
            repeats = F.when(F.col("text"), repeats).otherwise(F.max("shared").over(same) | (F.min("id").over(same) != F.max("id").over(same)))
        marks = sent.select("id", "hash", "text", repeats.alias("repeats")).where("repeats").groupBy("id").agg(
            F.collect_list(F.when(~F.col("text"), F.col("hash"))).alias("windows"), F.collect_list(F.when(F.col("text"), F.col("hash"))).alias("copies")
        )
    return marks


def drop_repeats(docs: DataFrame, words: int = 13, shortest: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take the words out that a window of ``words`` words covers which also starts in a document with a smaller id.

    Words are what stands between ASCII white space. Returns one row per input
    row: the id, ``n_words``, ``n_removed`` and ``kept``, the words left with a
    space between two. Windows are judged on the texts as they are, not on
    what is left of them. A null text has no words. Rows that repeat an id are
    the same document. A row without an id stays whole and has no effect on
    others. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in _together(batch)):
            rows = []
            for doc, text, windows, copies in zip(part["id"], part["text"], part["windows"], part["copies"], strict=True):
                left = _split(text)
                size = len(left)
                if copies is not None and np.frombuffer(_text_key(left), np.int64)[0] in copies:
                    left = left if size < words else []
                elif windows is not None and len(windows):
                    found = Windows([left], words)
                    edges = np.zeros(size + 1, np.int64)
                    hit = found.at[np.isin(found.short(words).view(np.int64), windows)]
                    edges[hit] += 1
                    np.subtract.at(edges, hit + words, 1)
                    left = [w for w, covered in zip(left, np.cumsum(edges)[:-1], strict=True) if not covered]
                rows.append((doc, size, size - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"]).astype({"id": "Int64"})

    marked = source.join(repeated_windows(source, words, shortest), "id", "left")
    return marked.mapInPandas(cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 words that an earlier one has."""
    kept = drop_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
