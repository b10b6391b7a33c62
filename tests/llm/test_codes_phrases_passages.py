"""Vector codes, phrases and repeated passages against plain versions of the same work, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm import codes, collocations, passages


def plain_codes(vectors, entries=256, rounds=4):
    """Four parts, each assigned by its distance to every entry."""
    parts = vectors.reshape(len(vectors), 4, -1)
    books = [parts[:entries, p].copy() for p in range(4)]

    def nearest(p):
        distance = ((parts[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for p in range(4):
            entry, _ = nearest(p)
            for e in set(entry.tolist()):
                books[p][e] = parts[entry == e, p].sum(axis=0) // (entry == e).sum()
    return books, [nearest(p) for p in range(4)]


def test_codes_equal_those_by_all_distances(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 12)).round(1).astype(np.float32)
    vectors[300:340] = vectors[5]  # copies and ties
    rows = [(1000 - k, [float(x) for x in v], None if k % 7 == 0 else k % 3, "more") for k, v in enumerate(vectors)]
    odd = [(2000, None, 1, ""), (2001, [1.0] * 11 + [None], 1, ""), (2002, [float("nan")] * 12, None, ""), (2003, [float("-inf")] * 12, 0, "")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r["vec_id"]: r for r in codes.embedding_codes(spark, str(tmp_path)).collect()}
    order = np.argsort([r[0] for r in rows])
    books, parts = plain_codes(np.floor(1024 * vectors.astype(float)).astype(np.int64)[order])
    errors, labels = sum(d for _, d in parts), Counter()
    for k, i in enumerate(order):
        labels[rows[i][2]] += int(errors[k])
    assert len(found) == len(rows)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    for k, i in enumerate(order):
        r = found[rows[i][0]]
        assert r["code"] == "".join(f"{entry[k]:02x}" for entry, _ in parts)
        assert (r["error"], r["label_error"], r["codebooks_sha256"]) == (errors[k], labels[rows[i][2]], digest)


def test_small_and_uneven_tables_of_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    few = codes.whole_vectors(spark.createDataFrame([(3, [1.0, 2.0, 3.0, 4.0], "a"), (None, [0.5, 2.0, 3.0, 4.0], None)], schema))
    books = codes.fit(few)
    coded = codes.encode(few, books).collect()
    assert [len(b) for b in books] == [2] * 4 and {r["error"] for r in coded} == {0}
    assert all((codes.decoder(books)(bytes(r["code"])) == r["vector"]).all() for r in coded)
    none = codes.whole_vectors(spark.createDataFrame([], schema))
    assert codes.encode(none, codes.fit(none)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit(codes.whole_vectors(spark.createDataFrame([(1, [1.0] * 4, "a"), (2, [1.0] * 8, "a")], schema)))


def plain_phrases(rows, least, percent, most):
    often, size = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            often.update((lang or "und", tuple(words[k : k + n])) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    held, within, found = {k: n for k, n in often.items() if len(k[1]) > 1 and n >= least}, Counter(), defaultdict(list)
    for (lang, words), n in held.items():
        for part in (words[:2], words[1:]) if len(words) == 3 else ():
            within[lang, part] = max(within[lang, part], n)
    for (lang, words), a in held.items():
        if 100 * within[lang, words] < percent * a:
            score, cut = min((10**6 * a * a // (often[lang, words[:k]] * often[lang, words[k:]]), k) for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), often[lang, words[:cut]], often[lang, words[cut:]]))
    return {(lang, k + 1, p.decode(), -a, l, r, size[lang], -s) for lang, own in found.items() for k, (s, a, p, l, r) in enumerate(sorted(own)[:most])}


@pytest.mark.parametrize("numbers", [2**20, 12])
def test_phrases_equal_a_plain_count(spark, numbers):
    rng = random.Random(6)
    words = ["Sun", "sun", "rise", "é", "a b", "x\x1cy", "of", "the", "sea", "😀", "side"]
    text = lambda: "".join(rng.choice(words[: rng.randint(2, 11)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "!?"]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(300)] + [(None, "en"), ("", "en"), (" \t\n", None), ("a few words", "rare"), ("one", "de")]
    found = collocations.collocations(spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3), least=10, most=40, numbers=numbers)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 10, 50, 40)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_tiles_count_every_pair():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.002, 300_000), 2**20) for _ in range(2))
    pairs, n = collocations.count_pairs(left, right)
    assert dict(zip(pairs.tolist(), n.tolist(), strict=True)) == Counter(((left << 32) | right).tolist())


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(3 * 10**9, 4 * 10**9, 5 * 10**9)], "a long, l long, r long")
    over, under = collocations._whole("a") * collocations._whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), collocations._whole("l") * collocations._whole("r")
    assert row.select(over.alias("over"), under.alias("under")).selectExpr("over div under").first()[0] == 450_000


def plain_removal(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    for i, own in words.items():
        covered = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        yield i, (len(own), len(covered), " ".join(w for k, w in enumerate(own) if k not in covered))


@pytest.mark.parametrize(("size", "shortest"), [(13, 7), (13, 2), (5, 7), (1, 1)])
def test_repeated_passages_go_as_in_a_plain_search(spark, size, shortest, monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", 3_000)
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3)))
    shared = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 30, 80)]
    rows = [(k, "  ".join(rng.choice([rng.choice(shared), " ".join(word() for _ in range(rng.randint(0, 30)))]) for _ in range(4))) for k in range(-20, 100)]
    rows += [(200 + k, rows[5][1]) for k in range(30)] + [(300, None), (301, ""), (302, " \n"), (303, "same " * 5000), (304, "same " * 13), (305, "x\x1cy z " * 20)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, windows int").repartition(3)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in passages.drop_repeats(table, size, shortest).collect()}
    assert found == dict(plain_removal(rows, size))


def test_repeated_and_missing_ids_in_passages(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = [(1, text), (1, text), (None, text), (None, text), (2, "new " + text)]
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 20)]
    assert passages.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
