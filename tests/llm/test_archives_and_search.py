"""Archives as an exact round trip, and top-k search against all inner products."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lapse.llm import search, warc


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "<p>" + "same " * 50 + "</p>"
    pages = [(5, "http://a.example/ 5", long), (2, None, long), (9, "u", None), (10, "u", ""), (11, "u", "short"), (12, "u", "short"), (13, "u", "é\r\n\r\n" * 40_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.archive(table, warc.train_dictionary(table))
    for k, row in enumerate(archives.collect()):
        (tmp_path / f"{k}.warc.zst").write_bytes(row["content"])
    found = {r["page_id"]: r for r in warc.read_archives(spark.read.format("binaryFile").load(str(tmp_path))).collect()}
    for page_id, _, html in pages:
        body, r = (html or "").encode(), found[page_id]
        assert (r["payload_bytes"], r["payload_digest"], r["error"]) == (len(body), hashlib.sha256(body).hexdigest(), None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page_id == 5 else ("response", None))
        assert bytes(r["payload"]) == (b"" if page_id == 5 else body)


def test_dictionary_and_damage(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<html><body class='main'>"), F.sha2(F.col("id").cast("string"), 512), F.lit("</body></html>")).alias("html"))
    dictionary = warc.train_dictionary(pages, size=2048)
    content = bytes(warc.archive(pages.coalesce(1), dictionary).first()["content"])
    assert dictionary and len(list(warc.frames(content))) == 300
    files = spark.createDataFrame([("whole", bytearray(content)), ("cut", bytearray(content[:-9])), ("empty", bytearray())], "path string, content binary")
    found = warc.read_archives(files).groupBy("path").agg(F.count("page_id").alias("read"), F.count("error").alias("errors")).collect()
    assert {(r["path"], r["read"], r["errors"]) for r in found} == {("whole", 300, 0), ("cut", 299, 1)}


def test_top_k_equals_all_inner_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 24)).round(1)
    vectors[50:90] = vectors[7]  # copies, so that scores tie
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 24), (1003, [float("inf")] * 24)]
    found = search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=7)
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    expected = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:7]
        expected |= {(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
