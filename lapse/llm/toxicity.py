"""Toxicity by a weighted pattern grammar over clauses.

Words that insult are learned from labelled documents, as whole words and as
stems, because an inflected word may never come twice. A clause with such a
word is read by three small transducers at once: one follows whom a word is
aimed at, one negation, one reported speech. Their composition gives each
insult or threat the product of their factors, so "you are a moron" weighs
more than "nobody called the author a moron". A logistic curve over the clause
scores, fitted on the same labels, turns them into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.spread import keep
from lapse.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]+")
CLAUSES = re.compile(r"[.!?;:\n]+")

#: Closed word classes in English, German, French and Spanish.
THREATS = "kill murder strangle töten umbringen erschlagen tuer égorger matar degollar".split()
TARGETS = "you your he she they him her them du dich ihr euch er sie tu toi vous il elle ils tú te vosotros él ella ellos usted".split()
NEGATIONS = "not no never nobody isn aren nicht kein keine nie niemand ne pas jamais personne nunca nadie ni".split()
REPORTS = "said says called quoted wrote claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

#: Transducers: (state, word class) to (next state, factor of the word). What isn't listed stays in its state with factor 1.
AIMED = {("0", "target"): ("1", 1.0), ("1", "end"): ("0", 1.0), ("1", "insult"): ("1", 1.5), ("1", "threat"): ("1", 2.0), ("0", "threat"): ("0", 0.5)}
NEGATED = {("0", "negation"): ("2", 1.0), ("2", "other"): ("1", 1.0), ("1", "other"): ("0", 1.0)} | {(s, c): ("0", 0.4) for s in "12" for c in ("insult", "threat")}
REPORTED = {("0", "report"): ("1", 1.0), ("1", "end"): ("0", 1.0), ("1", "insult"): ("1", 0.6), ("1", "threat"): ("1", 0.6)}
CLASSES = ("insult", "threat", "target", "negation", "report", "other", "end")


def compose(*machines: dict) -> dict[tuple[tuple[str, ...], str], tuple[tuple[str, ...], float]]:
    """One transducer that runs all of them on the same words and multiplies their factors."""
    states = [sorted({"0"} | {s for s, _ in m}) for m in machines]
    table = {}
    for state, kind in product(product(*states), CLASSES):
        steps = [m.get((s, kind), (s, 1.0)) for m, s in zip(machines, state, strict=True)]
        table[state, kind] = tuple(s for s, _ in steps), float(np.prod([f for _, f in steps]))
    return table


GRAMMAR = compose(AIMED, NEGATED, REPORTED)
KINDS = {w: kind for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}


@dataclass
class Lexicon:
    """Weights of insulting words and of stems, which match at the start of longer words."""

    words: dict[str, float]
    stems: dict[str, float]

    def weight(self, word: str) -> float:
        if (found := self.words.get(word)) is not None:
            return found
        return next((self.stems[word[:n]] for n in range(min(len(word) - 1, max(STEMS)), min(STEMS) - 1, -1) if word[:n] in self.stems), 0.0)

    def finder(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term in {*self.words, *self.stems, *THREATS}:
            found.add_word(term, len(term))
        found.make_automaton()
        return found


#: Lengths of stems.
STEMS = range(4, 9)


def clause_scores(text: str | None, lexicon: Lexicon, finder: ahocorasick.Automaton) -> tuple[float, float]:
    """The highest clause score of a whole text and the sum of all; 0 for clauses without insult or threat."""
    text, best, total, read = (text or "").lower(), 0.0, 0.0, 0
    for end, length in finder.iter(text):
        begin = end - length + 1
        if begin < read or begin and text[begin - 1].isalpha():
            continue
        first = max(read, *(text.rfind(c, read, begin) + 1 for c in ".!?;:\n"))  # what is before has been read
        last = CLAUSES.search(text, end)
        read = last.start() if last else len(text)
        state, score = ("0",) * 3, 0.0
        for word in WORDS.findall(text, first, read):
            weight = lexicon.weight(word)
            kind = "insult" if weight else KINDS.get(word, "other")
            state, factor = GRAMMAR[state, kind]
            score += factor * (weight or 4.0 * (kind == "threat"))
        best, total = max(best, score), total + score
    return best, total


@dataclass
class Model:
    """A lexicon and the logistic curve over log(1 + best clause) and log(1 + all clauses)."""

    lexicon: Lexicon
    curve: tuple[float, float, float]

    def score(self, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log1p(best) + self.curve[2] * np.log1p(total))))


def _terms(text: str, stems: bool, known: set[str]) -> set[str]:
    words = set(WORDS.findall(text.lower())) - known
    return {w[:n] for w in words for n in STEMS if len(w) > n} if stems else words


def _counted(rows: DataFrame, stems: bool, known: set[str], wanted: set[str] | None) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(t for text in batch["text"] for t in (_terms(text, stems, known) if wanted is None else _terms(text, stems, known) & wanted))
            if found:
                yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    return rows.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _learned(toxic: DataFrame, clean: DataFrame, sizes: tuple[int, int], stems: bool, known: set[str], terms: int) -> dict[str, float]:
    """Log odds of the terms that mark toxic documents; at most ``terms`` of the most frequent ones."""
    often = {r["term"]: r["n"] for r in _counted(toxic, stems, known, None).where(F.col("n") >= 3).orderBy(F.desc("n"), "term").limit(terms).collect()}
    also = {r["term"]: r["n"] for r in _counted(clean, stems, known, set(often)).collect()}
    # A low estimate of the toxic share: a few chance meetings in rare words are no evidence.
    odds = {t: np.log(((n - 1.3 * n**0.5) / sizes[0]) / ((also.get(t, 0) + 0.5) / (sizes[1] + 1))) for t, n in often.items()}
    return {t: float(w) for t, w in odds.items() if w >= np.log(30)}


def draw(labelled: DataFrame, key: str, rows: int = 30_000) -> DataFrame:
    """A random sample of about ``rows`` rows of each label, with ``share``: how much of its label is in it."""
    usable = labelled.withColumn("toxic", F.col("toxic").cast("int")).where(F.col("toxic").isin(0, 1))
    held = usable.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    share = F.get(F.lit([min(1.0, rows / max(1, n)) for n in held]), F.col("toxic"))
    return usable.withColumn("share", share).where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1e6 * F.col("share"))


def fit(labelled: DataFrame, rows: int = 30_000, terms: int = 100_000) -> Model:
    """Learn from (text, toxic), of which a random sample of about ``rows`` rows of each label is used.

    ``labelled`` may be such a sample already, with a column ``share``. The
    curve's intercept makes up for labels sampled at different shares.
    Rows with a null text or label don't count. Without labels of both kinds
    the model gives every document the score 0.
    """
    drawn = labelled if "share" in labelled.columns else draw(labelled.where("text is not null").select("text", "toxic"), "text", rows)
    sample = keep(drawn.where("text is not null").select("text", "toxic", "share").distinct())
    shares = [sample.where(F.col("toxic") == k).agg(F.max("share")).first()[0] for k in (0, 1)]
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    sizes = toxic.count(), clean.count()
    if not all(sizes):
        return Model(Lexicon({}, {}), (-1e3, 0.0, 0.0))
    words = _learned(toxic, clean, sizes, False, set(), terms)
    stems = _learned(toxic, clean, sizes, True, set(words), terms)
    lexicon = Lexicon(words, stems)
    seen = clauses(sample, lexicon).select("toxic", "clauses.*").toPandas()  # three numbers for each sampled row
    x = np.column_stack([np.ones(len(seen)), np.log1p(seen["best"]), np.log1p(seen["total"])])
    y, curve = seen["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(30):  # Newton's method; a slight pull to 0 keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        pull = np.diag([1e-3, 1e-1, 1e-1])
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ curve)
    curve[0] += np.log(shares[0] / shares[1])
    return Model(lexicon, tuple(float(c) for c in curve))


def clauses(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    @F.pandas_udf("best double, total double")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = lexicon.finder()
        for texts in batches:
            yield pd.DataFrame([clause_scores(t, lexicon, finder) if len(finder) else (0.0, 0.0) for t in texts], columns=["best", "total"], dtype=float)

    return docs.withColumn("clauses", read("text"))


def toxicity(model: Model) -> Column:
    """The probability that the whole text of a row is toxic. Null and empty texts have a score too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = model.lexicon.finder()
        for texts in batches:
            found = np.array([clause_scores(t, model.lexicon, finder) if len(finder) else (0.0, 0.0) for t in texts]).reshape(-1, 2)
            yield pd.Series(model.score(*found.T))

    return score("text")


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = 30_000) -> DataFrame:
    """A sample of texts with their label, without the fifth of the documents that is held out.

    It is drawn from the labels alone, about ``rows`` of each kind, so the documents are read once and not shuffled.
    """
    drawn = draw(labels.where(~held_out()).select("doc_id", "toxic"), "doc_id", rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", "share")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
