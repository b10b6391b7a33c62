"""Secrets in documents: candidate strings, and a random forest against false alarms.

Keys with a known layout, values that follow the name of a password or token,
and long strings with digits are candidates. Those whose form tells what they
are make the labelled findings: keys and assigned values on one side;
addresses, numbers and dates on the other. The forest learns from other
traits, so it can judge the strings without a form:
length, how usual their character transitions are, how much of them consists
of words, the path of the document and the neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

DIGITS = re.compile(r"\d+")
BODY = re.compile(r"[A-Za-z0-9+/_.@\-]*=*")
#: Length from which a string with digits is a candidate without further signs.
SHORTEST = 12
NEAR = 40

#: Layouts that only keys have.
KEYS = re.compile(r"(?:AKIA|ASIA)[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_\-]{35}|sk_live_[A-Za-z0-9]{16,}")
#: A private key in its armour, whose lines are one secret. One that is cut off is judged by its lines.
KEY_BLOCK = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----)[\s\S])*-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
NAMES = r"(?:password|passwd|pwd|secret|token|api_?key|auth)"
#: Every name has one of these; most texts have none, which is quick to see.
NAME_PARTS = ("passw", "pwd", "secret", "token", "apikey", "api_key", "auth")
ASSIGNED = re.compile(NAMES + r"\W{1,4}$", re.I)
#: With a sign between name and value, any value is a secret; without one, "secret recipe" looks the same.
SIGNED = re.compile(NAMES + r"[^\w\n]{0,3}[=:][^\w\n]{0,3}$", re.I)
#: After such a name even a number or what looks like a host name is a secret, but not an empty value or another name.
PASSWORD_SIGNED = re.compile(r"(?:password|passwd|pwd)[^\w\n]{0,3}[=:][^\w\n]{0,3}$", re.I)
NO_PASSWORD = re.compile(r"none|null|true|false|https?:\S*|(?:[a-z]+\.)+(?:password|passwd|pwd)", re.I)
#: A key as long as its layout says, and a value after a name: up to the closing quote, or else to a space or separator.
WHOLE_KEY = re.compile(f"(?:{KEYS.pattern})(?![A-Za-z0-9])")
VALUE = re.compile(NAMES + r"""(?:\W{0,3}(?P<quote>["'`])(?P<quoted>[^\s"'`](?:[^"'`\n]*[^\s"'`])?)(?P=quote)|\W{0,3}[^\w+/.@\-](?P<plain>[^\s"'`<>()\[\]{},;&|=:][^\s"'`<>()\[\]{},;&|]*))""", re.I)
#: Empty values, addresses, host names, numbers, dates and versions.
HARMLESS = re.compile(r"none|null|true|false|[^@]+@[^@]+\.[a-z]+|[\d.\-/+]+|v?\d+(?:\.\w+)+|(?:[a-z\-]+\.)+[a-z]{2,}(?:/\S*)?", re.I)
HINTS = re.compile(r"pass|pwd|secret|token|key|auth|credential|login", re.I)
TEST_PATH = re.compile(r"test|example|sample|doc|fixture|mock", re.I)

FEATURES = ["length", "transitions", "words", "digits", "upper", "kinds", "test_path", "hint_before", "hint_after", "assigned"]
CANDIDATE = "doc_id long, start int, value string, label int, " + ", ".join(f"{f} double" for f in FEATURES)


def language_model(docs: DataFrame, share: float = 2e-5) -> tuple[set[str], np.ndarray]:
    """Frequent words of each language, and log odds of a letter after another, from all documents.

    A word is frequent if it makes up ``share`` of the words of its language and
    comes twice, so a language has 1 / ``share`` of them at most. Every language
    has the same weight in the odds. Without a column ``lang`` there is one language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    # Letters next to digits are parts of keys and numbers, not words.
    found = docs.select(lang.alias("lang"), F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word"))
    found = found.where(F.length("word").between(3, 30) & ~F.col("word").rlike(r"\p{N}"))
    counts = keep(found.groupBy("lang", "word").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    often = counts.join(sizes, "lang").where((F.col("n") >= 2) & (F.col("n") >= share * F.col("size"))).select("word").distinct()
    plain = F.regexp_replace("word", "[^a-z]", "?")
    after = counts.select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substr(plain, k, F.lit(2)))).alias("pair"))
    after = after.groupBy("lang", "pair").agg(F.sum("n").alias("n"))
    weights = after.join(after.groupBy("lang").agg(F.sum("n").alias("size")), "lang").groupBy("pair").agg(F.sum(F.col("n") / F.col("size")).alias("weight"))
    pairs = np.ones((37, 37))
    held = {r["pair"]: r["weight"] for r in weights.collect()}  # 27 x 27 at most
    for pair, weight in held.items():
        pairs[tuple(_places(pair))] += 1e6 * weight / sum(held.values())
    return {r["word"] for r in often.collect()}, np.log(pairs / pairs.sum(axis=1, keepdims=True))


def _places(value: str) -> np.ndarray:
    code = np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8).astype(int)
    return np.where((code >= 97) & (code <= 122), code - 97, np.where((code >= 48) & (code <= 57), code - 48 + 26, 36))


def _covered(value: str, words: set[str]) -> float:
    """Share of the characters that the longest known words, from left to right, cover."""
    value, at, covered = value.lower(), 0, 0
    while at <= len(value) - 3:
        length = next((n for n in range(min(16, len(value) - at), 2, -1) if value[at : at + n] in words), 0)
        covered, at = covered + length, at + (length or 1)
    return covered / len(value)


def candidates(text: str) -> Iterator[tuple[int, str]]:
    """Strings of a whole text that may be secrets, with their start; none overlaps another.

    Values after a name, keys and whole key blocks count at any length, other strings if they
    have a digit and at least ``SHORTEST`` characters.
    """
    lower = text.lower()
    named = [m.span("quoted" if m["quoted"] else "plain") for m in VALUE.finditer(text)] if any(part in lower for part in NAME_PARTS) else []
    blocks = {m.span() for m in KEY_BLOCK.finditer(text)} if "-----BEGIN" in text else set()
    end = 0
    for start, stop in sorted([*blocks, *named, *(m.span() for m in WHOLE_KEY.finditer(text))], key=lambda span: (span[0], -span[1])):
        if start < end:
            continue
        value = text[start:stop] if (start, stop) in blocks else text[start:stop].rstrip(".-")
        if value:
            yield from _with_digits(text, end, start)
            yield start, value
            end = start + len(value)
    yield from _with_digits(text, end, len(text))


def _with_digits(text: str, end: int, stop: int) -> Iterator[tuple[int, str]]:
    """Long strings with a digit between two places of a text."""
    for digit in DIGITS.finditer(text, end, stop):
        if digit.start() < end:
            continue
        begin = digit.start()
        while begin > end and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "+/_.@-")):
            begin -= 1
        end = BODY.match(text, digit.start(), stop).end()
        value = text[begin:end].rstrip(".-=") if text[end - 1] != "=" else text[begin:end]
        if len(value) >= SHORTEST:
            yield begin, value


def form(value: str, before: str, after: str, words: set[str]) -> int | None:
    """1 for a secret and 0 for a harmless string, where the form or the name before it tells."""
    if KEYS.fullmatch(value) or KEY_BLOCK.match(value):
        return 1
    if after.startswith("("):  # a call is no value
        return 0
    if PASSWORD_SIGNED.search(before) and not NO_PASSWORD.fullmatch(value):
        return 1
    if HARMLESS.fullmatch(value):
        return 0
    if SIGNED.search(before) or len(value) >= SHORTEST and DIGITS.search(value) and ASSIGNED.search(before):
        return 1
    return 0 if value.lower() in words else None


def describe(text: str, start: int, value: str, path: str, words: set[str], pairs: np.ndarray) -> tuple:
    before, after = text[max(0, start - NEAR) : start], text[start + len(value) : start + len(value) + NEAR]
    at = _places(value)
    kinds = [any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit)]
    return (
        form(value, before, after, words), float(len(value)), float(pairs[at[:-1], at[1:]].mean()) if len(at) > 1 else 0.0, _covered(value, words), sum(map(str.isdigit, value)) / len(value),
        sum(map(str.isupper, value)) / len(value), float(sum(kinds)), float(bool(TEST_PATH.search(path))), float(bool(HINTS.search(before))),
        float(bool(HINTS.search(after))), float(before.rstrip("\"' ").endswith(("=", ":"))),
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text and a path) with its traits, and a label where its form gives one."""
    words, pairs = language_model(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, start, value, *describe(text, start, value, path or "", words, pairs))
                for doc, text, path in zip(batch["doc_id"], batch["text"], batch["path"], strict=True)
                for start, value in candidates(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "value", "label", *FEATURES]).astype({"doc_id": "Int64", "label": "Int64"})

    rows = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(path_col).cast("string").alias("path"))
    return rows.mapInPandas(scan, CANDIDATE)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path_col: str = "source", rows: int = 20_000, trees: int = 40) -> DataFrame:
    """Secrets in whole texts: doc_id, start (code points from 0), value and score.

    The forest is trained on about ``rows`` labelled findings at most, half of
    them for each label, as secrets may be very rare: rows of
    ``labelled``, which has ``FEATURES`` and ``label``, or else the candidates
    whose form tells, and then it judges only the others. Without findings of
    both kinds there is no forest, and the form alone decides. Null and empty texts have no secrets.
    """
    found = keep(find_candidates(docs, path_col))
    known = (labelled if labelled is not None else found).where("label is not null").withColumn("label", F.col("label").cast("double"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        scored = found.withColumn("score", F.coalesce(F.col("label").cast("double"), F.lit(0.0)))
    else:
        traits = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
        sample = known.sampleBy("label", {label: min(1.0, rows / 2 / n) for label, n in counts.items()}, seed=7)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7).fit(traits.transform(sample))
        scored = forest.transform(traits.transform(found)).withColumn("score", vector_to_array("probability")[1])
        if labelled is None:
            scored = scored.withColumn("score", F.coalesce(F.col("label").cast("double"), "score"))
    return scored.where("score >= 0.5").select("doc_id", "start", "value", "score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents; values are shown by their digest and ends only."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    shown = F.concat(F.substring("value", 1, 4), F.lit("..."), F.expr("right(value, 2)"))
    return found.select("doc_id", "start", F.length("value").alias("length"), shown.alias("shown"), F.sha2("value", 256).alias("value_sha256"), "score")
