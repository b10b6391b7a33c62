"""Packing tokenized documents into training sequences with little padding.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, each into the packs that are shortest so far, if they have the room.
Packs that hold the same lengths are one pattern with a count, so the work
depends on the number of different lengths and not on that of documents.
Documents find their place by their rank among those of equal length.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapse.llm.spread import keep, running
from lapse.session import smaller_batches
from lapse.sources.tables import read_table

#: Words whose ids a task remembers before it starts to remember anew, and documents that it gets at a time.
REMEMBERED, BATCH = 500_000, 2_000
#: ASCII signs that may follow the letters of a word: all but the apostrophe, which the tokenizer takes apart.
SIGNS = string.punctuation.replace("'", "")


@dataclass
class Pattern:
    """So many packs that hold the same pieces: (length, offset of the first, how many)."""

    packs: int
    filled: int = 0
    pieces: list[tuple[int, int, int]] = field(default_factory=list)


def patterns(histogram: dict[int, int], limit: int) -> list[Pattern]:
    """Patterns that hold every piece of ``histogram`` (length: pieces), none over ``limit``."""
    by_fill: dict[int, list[Pattern]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for filled in sorted(f for f in by_fill if f + length <= limit):
            while left and by_fill[filled]:
                pattern = by_fill[filled].pop()
                times = min((limit - filled) // length, max(1, left // pattern.packs))
                if left < pattern.packs:
                    by_fill[filled].append(Pattern(pattern.packs - left, filled, list(pattern.pieces)))
                    pattern.packs = left
                left -= times * pattern.packs
                pattern.pieces.append((length, filled, times))
                pattern.filled += times * length
                by_fill.setdefault(pattern.filled, []).append(pattern)
            if not left:
                break
        if left:
            each = limit // length
            for times, packs in ((each, left // each), (left % each, 1)):
                if times and packs:
                    by_fill.setdefault(times * length, []).append(Pattern(packs, times * length, [(length, 0, times)]))
    return [p for filled in sorted(by_fill) for p in by_fill[filled]]


#: Words between Unicode white space, which the separators U+001C to U+001F are not.
SPACED = re.compile(r"[\S\x1c-\x1f]+")


class WordIds:
    """Ids of words without white space, as little-endian 32-bit numbers, each worked out once.

    Plain words are encoded many at a time and told apart by the mark that the
    tokenizer's vocabulary has on the last piece of a word.
    """

    def __init__(self, tokenizer: str):
        self.model, self.known = Tokenizer.from_file(tokenizer), {}
        mark, vocabulary = self.model.model.end_of_word_suffix, self.model.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if mark and piece.endswith(mark)]] = True
        self.added = [token.content for token in self.model.get_added_tokens_decoder().values()]

    def words(self, text: str | None) -> list[str]:
        """Words of a text, in lower case where the tokenizer gets the same ids from it.

        It composes letters before it lowers them, knows no form of sigma for
        word ends, and tells its added tokens by their case.
        """
        text = text or ""
        lower = text.lower()
        plain = text.isascii() or "\u03a3" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
        if plain and not any(token in lower for token in self.added):
            text = lower
        return SPACED.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, self.model.encode_batch_fast(words, add_special_tokens=False), strict=True)}

    def _encode_plain(self, words: list[str]) -> dict[str, bytes]:
        if not self.ends.any():
            return self._encode(words)
        found = {}
        for at in range(0, len(words), 512):
            part = words[at : at + 512]
            ids = np.array(self.model.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
            if len(cuts) != len(part) + 1:  # a letter that turns into a letter and a sign in lower case
                found |= self._encode(part)
                continue
            raw = ids.tobytes()
            found |= {w: raw[a:b] for w, a, b in zip(part, cuts[:-1], cuts[1:], strict=True)}
        return found

    def _unknown(self, words: set[str]) -> list[str]:
        """Looks up ``words`` only; a difference of sets would go through all known words each time."""
        return [w for w in words if w not in self.known]

    def learn(self, words: set[str]) -> None:
        """Make sure that ``known`` has these words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = self._unknown(words)
        split = {w: (letters, w[len(letters) :]) for w in fresh if (letters := w.rstrip(SIGNS)).isalpha()}
        plain = self._encode_plain(self._unknown({letters for letters, _ in split.values()}))
        other = self._encode(self._unknown({w for w in fresh if w not in split} | {signs for _, signs in split.values()}))
        self.known |= plain | other
        self.known |= {w: self.known[letters] + self.known[signs] for w, (letters, signs) in split.items()}


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words that this Python process has learned: Spark runs one task after another in it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, limit: int, id_col: str = "doc_id", text_col: str = "text", block_col: str | None = None, id_type: str = "<u4") -> DataFrame:
    """Token ids of every whole text and ``end_id``, cut into pieces of at most ``limit``.

    Returns the id, start, length, ids (numbers of ``id_type``, by default little-endian with
    32 bits), doc_tokens and the block, if any. Types too small for the vocabulary are refused. A
    null text is an empty one, whose only token is ``end_id``. The tokenizer
    has to ignore case and to end words at white space and between letters and
    signs, as those with marked word ends do: texts are taken apart there.
    """

    size = np.dtype(id_type).itemsize

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(tokenizer)
        if max(end_id, len(ids_of.ends) - 1) > np.iinfo(id_type).max:
            raise ValueError(f"the tokenizer has ids that don't fit {id_type}")
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                words = [ids_of.words(t) for t in part["text"]]
                ids_of.learn(set().union(*words))
                rows = []
                for doc, block, text in zip(part["id"], part["block"], words, strict=True):
                    ids = b"".join(map(ids_of.known.__getitem__, text)) + end
                    if id_type != "<u4":
                        ids = np.frombuffer(ids, "<u4").astype(id_type).tobytes()
                    cuts = [(k, ids[k : k + size * limit]) for k in range(0, len(ids), size * limit)]
                    rows += [(doc, k // size, len(cut) // size, cut, len(ids) // size, block) for k, cut in cuts]
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "block"]).astype({"id": "Int64"})

    block = F.col(block_col).cast("long") if block_col else F.lit(0).cast("long")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), block.alias("block"))
    found = source.mapInPandas(pieces, "id long, start long, length long, ids binary, doc_tokens long, block long").withColumnRenamed("id", id_col)
    return found.withColumnRenamed("block", block_col) if block_col else found.drop("block")


def pack(pieces: DataFrame, limit: int, id_col: str = "doc_id", block_col: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``limit`` tokens.

    Sequences are numbered from 0, and each is filled from offset 0 without
    gaps. Other columns of ``pieces`` stay. Rows may repeat. Blocks, numbered
    from 0, share no sequence, and those of earlier blocks come first.
    """
    with smaller_batches(pieces.sparkSession, BATCH):  # the pieces are often made from whole texts here
        pieces, base = keep(pieces), limit + 1
    kind = F.col(block_col) * base + F.col("length") if block_col else F.col("length")  # block and length in one number
    histogram = {r["kind"]: r["n"] for r in pieces.groupBy(kind.alias("kind")).agg(F.count("*").alias("n")).collect()}  # a row per block and length at most
    taken, sequence, spans = dict.fromkeys(histogram, 0), 0, []
    for block in sorted({k // base for k in histogram}):
        for pattern in patterns({k % base: n for k, n in histogram.items() if k // base == block}, limit):
            for length, offset, times in pattern.pieces:
                at = block * base + length
                spans.append((at, taken[at], pattern.packs, sequence, offset))
                taken[at] += times * pattern.packs
            sequence += pattern.packs
    spans.sort()
    kind_of, first_of, packs_of, sequence_of, offset_of = np.array(spans or [(0,) * 5], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out, order = np.empty((2, len(kind)), np.int64), np.argsort(kind.to_numpy(), kind="stable")
        values, begins = np.unique(kind.to_numpy()[order], return_index=True)
        for value, rows in zip(values, np.split(order, begins[1:]), strict=False):
            low, high = np.searchsorted(kind_of, [value, value + 1])
            ranks = rank.to_numpy()[rows]
            span = low + np.searchsorted(first_of[low:high], ranks, "right") - 1
            turn, pack_no = np.divmod(ranks - first_of[span], packs_of[span])
            out[:, rows] = sequence_of[span] + pack_no, offset_of[span] + turn * (value % base)
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = running(pieces.withColumn("_kind", kind), ["_kind"], [id_col, "start"], {"rank": F.lit(1)})
    return ranked.withColumn("at", place("_kind", "rank")).select(*pieces.columns, "at.sequence_id", "at.offset")


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, limit: int, block_col: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = tokenize(docs, tokenizer, end_id, limit, block_col=block_col)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), limit, block_col=block_col)


def document_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_texts(read_table(spark, sf_dir, "documents"), path, 2, 4096)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
