"""Groups that hold many of the rows, with blocks made small so that few rows fill several."""

import random

import pytest
from pyspark.sql import functions as F

from lapse.llm import near_duplicates as near
from lapse.llm.components import components
from lapse.llm.spread import with_groups
from lapse.llm.warc import archive, read_archives


def chain(n, step, seed):
    """Texts that share most words with their neighbours, and few with those further on."""
    rng = random.Random(seed)
    words = [f"{seed}w{rng.randrange(10**6)}" for _ in range(200 + n * step)]
    return [" ".join(words[k * step : k * step + 200]) for k in range(n)]


@pytest.mark.parametrize("block", [3, 256])
def test_families_over_many_blocks_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = chain(20, 12, 1) + chain(8, 40, 2) + chain(6, 1, 3) * 2
    random.Random(4).shuffle(texts)
    sets = [set(near.shingles(t, 5)) for t in texts]
    top = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 80 * len(one | other):
                    top[a] = min(top[a], top[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs).collect()}
    assert found == dict(enumerate(top)) and len(set(top)) == 10


def test_rows_of_common_and_rare_keys_find_their_group(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") < 3000, 0).when(F.col("id") < 5999, F.col("id")).alias("key"))
    groups = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = with_groups(rows, groups, "key")
    assert found.columns == ["key", "id", "last"] and found.count() == 6000
    assert found.where("last <=> case when key = 0 then 2999 else key end").count() == 6000
    assert with_groups(rows, groups, "key", "inner").count() == 5999


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(docs).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(archive(pages)).collect() == []


def test_long_chains_of_links_are_one_component(spark):
    ids = random.Random(1).sample(range(10**6), 3000)
    found = components(spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")).collect()
    assert {r["node"] for r in found} == set(ids) and {r["component"] for r in found} == {min(ids)}
