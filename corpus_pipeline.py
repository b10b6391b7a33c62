"""From raw documents to packed training sequences.

Toxic documents and all but one of each group of near duplicates go, secrets
are blanked out, sources are mixed to their target weights, and what is left
is packed. Every stage is written to the shared working folder and read again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.mixing import in_order, mix
from lapse.llm.near_duplicates import near_duplicates
from lapse.llm.packing import pack, tokenize
from lapse.llm.secrets import find_secrets
from lapse.llm.toxicity import fit, labelled_documents, toxicity
from lapse.session import run_dir
from lapse.sources.tables import read_table

BLANK = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by what the labels teach."""
    model = fit(labelled_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
    return docs.withColumn("_toxicity", toxicity(model)).where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles or more."""
    copies = near_duplicates(docs, words=5, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def _blank(text: str, spans: list) -> str:
    for start, length in sorted(((s["start"], s["length"]) for s in spans), reverse=True):
        text = text[:start] + BLANK + text[start + length :]
    return text


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with every secret replaced by a mark, and their length set anew."""

    @F.pandas_udf("string")
    def blanked(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _blank(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    spans = find_secrets(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", F.length("value").alias("length"))).alias("_spans"))
    found = docs.join(spans, "doc_id", "left").withColumn("text", blanked("text", "_spans"))
    return found.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of sources below their target again, in training order."""
    copies = mix(docs, floor=1.0).select("doc_id", "copy", "position").dropDuplicates(["doc_id", "copy"])
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # columns of documents may be called copy or position
    return in_order(rows.join(copies, "doc_id", "left")).select("row.*")


def in_blocks(docs: DataFrame, most: int = 32, least: int = 200) -> DataFrame:
    """Add ``block``: which of up to ``most`` consecutive parts of the written order a row is in.

    ``docs`` has to be read from files. Blocks have ``least`` rows or more, so
    that their sequences can be filled well. A column ``block`` of ``docs`` is replaced.
    """
    rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    in_turn = Window.orderBy(F.regexp_extract("_file", r"part-(\d+)[^/]*$", 1).try_cast("long"), "_file")
    files = rows.groupBy("_file").agg(F.count("*").alias("_rows")).select(  # a row per file
        "_file", (F.sum("_rows").over(in_turn) - F.col("_rows")).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all")
    )
    blocks = F.greatest(F.lit(1), F.least(F.lit(most), F.floor(F.col("_all") / least)))
    block = F.floor((F.col("_before") + F.col("_row")) * blocks / F.col("_all"))
    return rows.join(F.broadcast(files), "_file").select(*(c for c in docs.columns if c.lower() != "block"), block.alias("block"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 4096 tokens.

    Sequences keep the training order block by block. ``ids`` holds 16-bit
    little-endian numbers, so a sequence is its pieces' ids in the order of ``offset``.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(in_blocks(docs), tokenizer, 2, 4096, block_col="block", id_type="<u2"), 4096, block_col="block").drop("block")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
