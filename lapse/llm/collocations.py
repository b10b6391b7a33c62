"""Phrases whose words come together more often than apart, counted in directly addressed tiles.

Words are numbered by frequency, most frequent first. A pair of neighbours is
a cell of a square of word by word, which is split into tiles. The tiles of
frequent words are full enough to be counted in a dense array, where a pair's
place needs no search; pairs in the other tiles are sorted and counted. Pairs
that are frequent themselves are then numbered in the same way and paired with
the word after them, which gives phrases of three words, and so on.

Numbers are given to a bounded count of the most frequent words and phrases,
so that every task can hold them. What is rarer but may still count is
counted as text, so no phrase is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

#: Words along each side of a tile, and pairs in a tile that make a dense array worth its zeros.
SIDE, DENSE = 1024, 1024 * 1024 // 32
#: Bytes of text that are counted together.
TOGETHER = 8_000_000
#: Phrases that are written out as text together.
WRITTEN = 50_000
#: Stands for the end of a piece; no UTF-8 text has this byte.
END = 0xFF
_ENDS = bytes(END if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


def read_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words and, for each place in the texts, which word is there; -1 where a piece ends.

    A-Z is read as a-z. Pieces end at ``.,;:!?`` and line ends, words at spaces and tabs.
    """
    raw = np.frombuffer(bytes([END]).join(t.encode("utf-8", "surrogatepass") for t in texts).lower().translate(_ENDS), np.uint8)
    blank, ends = raw == 32, raw == END
    starts = ~blank & (np.r_[True, blank[:-1] | ends[:-1]][: len(raw)] | ends)
    solid = raw[~blank]
    offsets = np.r_[np.flatnonzero(starts[~blank]), len(solid)].astype(np.int64)
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(solid)]).dictionary_encode()
    at, found = coded.indices.to_numpy(), coded.dictionary
    end = pc.index(found, pa.scalar(bytes([END]), pa.large_binary())).as_py()
    return found, np.where(at == end, -1, at)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as ``left`` * 2**32 + ``right``, and how often each comes."""
    tile = (left // SIDE << 32) | right // SIDE
    order = np.argsort(tile, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(tile[order]) != 0][: len(order)])
    sizes = np.diff(np.r_[begins, len(order)])
    pairs, counts, sparse = [], [], np.ones(len(order), bool)
    for begin, size in zip(begins[sizes >= DENSE], sizes[sizes >= DENSE], strict=True):
        own, sparse[begin : begin + size] = order[begin : begin + size], False
        cells = np.bincount(left[own] % SIDE * SIDE + right[own] % SIDE, minlength=SIDE * SIDE)
        held = np.flatnonzero(cells)
        pairs.append((left[own[0]] // SIDE * SIDE + held // SIDE << 32) | (right[own[0]] // SIDE * SIDE + held % SIDE))
        counts.append(cells[held])
    rest = order[sparse]
    found, often = np.unique((left[rest] << 32) | right[rest], return_counts=True)
    return np.concatenate([*pairs, found]), np.concatenate([*counts, often])


@dataclass
class Ranked:
    """The most frequent words and phrases, by number. ``whole``: everything without a number is too rare to count."""

    langs: list[str]
    lang_of: np.ndarray  # for each word, where its language is in ``langs``
    words: pa.Array
    phrases: list[np.ndarray]  # for each length from 2: (phrase before, last word) as one number, in the order of their numbers
    whole: bool

    def known_words(self, lang: str) -> tuple[pa.Array, np.ndarray]:
        number = np.flatnonzero(self.lang_of == self.langs.index(lang)) if lang in self.langs else np.empty(0, np.int64)
        return self.words.take(pa.array(number)), number

    def decoded(self, pairs: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Language and text of phrases that are one word longer than the longest ones with a number."""
        last = []
        for held in [*reversed(self.phrases), None]:
            last.insert(0, pairs & 0xFFFFFFFF)
            pairs = pairs >> 32 if held is None else held[pairs >> 32]
        columns = [self.words.take(pa.array(number)).to_pylist() for number in (pairs, *last)]
        return np.array(self.langs, object)[self.lang_of[pairs]], [b" ".join(words).decode("utf-8", "surrogatepass") for words in zip(*columns, strict=True)]


def _numbers(found: pa.Array, at: np.ndarray, words: pa.Array, number: np.ndarray) -> np.ndarray:
    """The number of the word at each place: -1 without one, -2 where a piece ends."""
    place = pc.fill_null(pc.index_in(found, value_set=words), -1).to_numpy()
    return np.r_[np.r_[number, -1][place], -2][at]


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, part in texts.groupby((texts.str.len().cumsum() // TOGETHER).to_numpy()):
                yield lang, part.tolist()


def _count_words(docs: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts in _by_language(batches):
            found, at = read_words(texts)
            n = np.bincount(at[at >= 0], minlength=len(found))
            held = np.flatnonzero(n)
            for part in (held[k : k + WRITTEN] for k in range(0, len(held), WRITTEN)):
                words = [w.decode("utf-8", "surrogatepass") for w in found.take(pa.array(part)).to_pylist()]
                yield pd.DataFrame({"lang": lang, "phrase": words, "n": n[part]})

    return docs.mapInPandas(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _count_phrases(docs: DataFrame, size: int, ranked: Ranked, least: int) -> DataFrame:
    """Phrases of ``size`` words that come ``least`` times: pair, the phrase before and its last word in one number, or else lang and phrase."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, sorted_phrases = {}, [(held[order], order) for held in ranked.phrases for order in [np.argsort(held)]]
        for lang, texts in _by_language(batches):
            if lang not in known:
                known[lang] = ranked.known_words(lang)
            found, at = read_words(texts)
            word = _numbers(found, at, *known[lang])
            phrase = word  # the number of the phrase that begins at each place, of one word, two words and so on
            for length, (held, number) in enumerate(sorted_phrases, 2):
                pairs = phrase[:-1] << 32 | word[length - 1 :]
                place = np.searchsorted(held, pairs).clip(max=max(0, len(held) - 1))
                fits = (phrase[:-1] >= 0) & (word[length - 1 :] >= 0) & (held[place] == pairs if len(held) else False)
                phrase = np.where(fits, number[place] if len(held) else -1, -1)
            use = (phrase[:-1] >= 0) & (word[size - 1 :] >= 0)
            if ranked.whole:
                use &= phrase[1:] >= 0
            pairs, n = count_pairs(phrase[:-1][use], word[size - 1 :][use])
            yield pd.DataFrame({"pair": pairs, "lang": None, "phrase": None, "n": n})
            if not ranked.whole:
                inside = np.logical_and.reduce([at[k : max(0, len(at) - size + 1) + k] >= 0 for k in range(size)])
                begins = np.flatnonzero(inside & ~use)
                code = at[begins].astype(np.int64)
                for k in range(1, size):
                    code = np.unique(code, return_inverse=True)[1] * len(found) + at[begins + k]
                _, first, n = np.unique(code, return_index=True, return_counts=True)
                for k in range(0, len(first), WRITTEN):
                    places = begins[first[k : k + WRITTEN]]
                    columns = [found.take(pa.array(at[places + j])).to_pylist() for j in range(size)]
                    rare = [b" ".join(words).decode("utf-8", "surrogatepass") for words in zip(*columns, strict=True)]
                    yield pd.DataFrame({"pair": None, "lang": lang, "phrase": rare, "n": n[k : k + WRITTEN]}).astype({"pair": "Int64"})

    found = docs.mapInPandas(counted, "pair long, lang string, phrase string, n long")
    keys = ["pair"] if ranked.whole else ["pair", "lang", "phrase"]
    return found.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, bool]:
    """Rows with the highest ``n``, not more than ``most``, and whether those are all."""
    level = F.floor(F.log2(F.col("n").cast("double")) * 8)
    held = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect()  # 500 levels at most
    fit = int((np.cumsum([r["rows"] for r in held]) <= most).sum())
    return counts.where(level >= (held[fit - 1]["level"] if fit else 1000)), fit == len(held)


def _texts(counts: DataFrame, ranked: Ranked) -> DataFrame:
    """Rows of ``_count_phrases`` as lang, phrase and n."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, phrases = ranked.decoded(batch["pair"].to_numpy(np.int64))
            yield pd.DataFrame({"lang": langs, "phrase": phrases, "n": batch["n"]})

    found = counts.where("pair is not null").select("pair", "n").mapInPandas(decoded, "lang string, phrase string, n long")
    return found if ranked.whole else found.unionByName(counts.where("pair is null").select("lang", "phrase", "n"))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, numbers: int = 2**20) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that come ``least`` times, and the number of words by language.

    ``docs`` has lang and text. The first table has lang, phrase, size (words)
    and n. ``numbers`` bounds how many words, and how many phrases of each
    length, have a number; it changes the effort and not the counts.
    """
    docs = docs.where("text is not null")
    every = keep(_count_words(docs))
    words = every.where(F.col("n") >= least)
    top, whole = _most_frequent(words, numbers)
    rows = top.toArrow().sort_by([("n", "descending"), ("lang", "ascending"), ("phrase", "ascending")])
    langs = rows["lang"].combine_chunks().dictionary_encode()
    ranked = Ranked(langs.dictionary.to_pylist(), langs.indices.to_numpy(), rows["phrase"].combine_chunks().cast(pa.large_string()).cast(pa.large_binary()), [], whole)
    found = words.withColumn("size", F.lit(1))
    for size in range(2, longest + 1):
        counts = keep(_count_phrases(docs, size, ranked, least))
        found = found.unionByName(_texts(counts, ranked).withColumn("size", F.lit(size)))
        if size < longest:
            top, whole = _most_frequent(counts.where("pair is not null"), numbers)
            pairs = top.select("pair", "n").toArrow().sort_by([("n", "descending"), ("pair", "ascending")])["pair"].to_numpy()
            ranked = replace(ranked, phrases=[*ranked.phrases, pairs], whole=ranked.whole and whole)
    return keep(found), every.groupBy("lang").agg(F.sum("n").alias("words"))


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(16,0)")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, most: int = 2000, numbers: int = 2**20) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase that comes a times, cut into parts that come l and r times, has
    the score floor(1000000 * a * a / (l * r)); the lowest cut counts, of equal
    ones the first. Phrases go that are part of a longer one which comes at
    least ``percent`` % as often. Returns lang, rank, phrase, a, l, r, n (words
    of the language) and score, the ``most`` best for each language. Rows
    without a language are ``und``; null and empty texts have no words.
    """
    source = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    phrases, sizes = phrase_counts(source, longest, least, numbers)
    longer = phrases.where("size > 1").withColumnRenamed("n", "a")
    first, rest = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    cuts = cuts.withColumn("over", _whole("a") * _whole("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", _whole("l") * _whole("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best"))

    inner = longer.where("size > 2").withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    inner = inner.select("lang", F.array_join(F.slice(F.split("phrase", " "), F.col("begin"), F.col("part")), " ").alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("words").alias("n"), "best.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))
