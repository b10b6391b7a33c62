"""Mixing, packing and sharding give the same result for any number of shuffle partitions. Texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from lapse.llm import mixing, packing, sharding, toxicity


@pytest.fixture
def docs(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.col("id") % 40 + 1), lambda k: F.concat(F.lit("w"), (k * 7 + F.col("id")).cast("string"))))
    return spark.range(600).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.when(F.col("id") % 4 > 0, "hot").alias("source"), F.length(text).cast("long").alias("n_chars"))


def with_partitions(spark, number, made):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", number)
    try:
        return sorted(map(str, made().collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_partitions(spark, docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for made in (lambda: mixing.mix(docs), lambda: packing.pack_texts(docs, tokenizer, 2, 128), lambda: sharding.shard(docs, 5)):
        assert with_partitions(spark, 4, made) == with_partitions(spark, 7, made)


def test_every_weight_needs_a_rate(docs):
    with pytest.raises(ValueError, match="4 weights"):
        mixing.mix(docs, weights=(5, 2, 1, 1))


def test_long_texts_with_many_insults_are_read_once():
    # "gronk" stands for an insult; it is made up for the test.
    lexicon = toxicity.Lexicon({"gronk": 5.0}, {})
    finder = lexicon.finder()
    best, total = toxicity.clause_scores("gronk. " * 300_000, lexicon, finder)
    assert (best, total) == (5.0, 5.0 * 300_000)
