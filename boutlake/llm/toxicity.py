"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A toxic document usually owes its label to a sentence or two.  Each sentence
gets a probability from its words, and a document is toxic unless all of its
sentences are harmless (noisy-or).  Training on document labels therefore
teaches the model which sentences are to blame, and it can point at them.
When a text is scored, every sentence to blame counts, and of the others only
the likeliest: a trace of doubt about each of a thousand harmless sentences
would otherwise add up, and any long text would count as toxic.

A word's weight is the sum of the weights of its letter sequences, so inflected
and compound forms of a word count too.  The model is fitted on at most
``TRAIN_PER_LABEL`` whole documents per label, chosen by a hash of their id;
every document is then scored whole.  Texts above ``TRAIN_CHARS`` characters are
not learned from, so the sample stays bounded.

Defined results: a null or empty text has no sentence and scores as one without
words.  Without labelled documents of both kinds every score is 0.  Rows with a
null id are scored but never learned from.  Labels that disagree about a
document count as toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import hashed_sample, id_hash_remainder, read, ship_library

TRAIN_PER_LABEL = 2000
TRAIN_CHARS = 200_000
#: Letter sequences the model may use, and the fewest toxic documents that
#: must hold one.
FEATURES = 2000
MIN_DOCUMENTS = 4
LENGTHS = (4, 5, 6)
STEPS = 300
SHRINK = 1e-4
#: Lowest probability of a sentence that is to blame.
OFFENDING = 0.5
PLACES = "array<struct<start:bigint,length:bigint,score:double>>"
#: Words whose weight a worker remembers; beyond it, it starts anew.
CACHE_WORDS = 1_000_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_EDGE = " \t\r\f\v,;:\"'()[]{}<>|#$%&*-_=+/\\"


def sentences(text: str | None) -> Iterator[re.Match]:
    return _SENTENCE.finditer(text or "")


def parts(word: str) -> set[str]:
    """The word itself, marked as whole, and its letter sequences."""
    word = word.strip(_EDGE)
    return {f"<{word}>", *(word[i : i + n] for n in LENGTHS for i in range(len(word) - n + 1))} if word else set()


class Model(dict):
    """Weight of every word met so far; new words are worked out on demand."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        found = sum(self.weights[p] for p in parts(word) if p in self.weights)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = found
        return found

    def __reduce__(self):
        return Model, (self.weights, self.bias)

    def sentence(self, text: str) -> float:
        z = self.bias + sum(map(self.__getitem__, text.lower().split()))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def document(self, text: str | None, least: float = OFFENDING) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and the place and probability
        of every sentence that reaches ``least``."""
        harmless, doubt = 1.0, 1 / (1 + math.exp(-self.bias))
        blamed = []
        for s in sentences(text):
            p = self.sentence(s.group())
            if p >= least:
                harmless *= 1 - p
                blamed.append({"start": s.start(), "length": s.end() - s.start(), "score": p})
            else:
                doubt = max(doubt, p)
        return 1 - harmless * (1 - doubt), blamed


def fit(texts: list[str], toxic: list[int]) -> Model | None:
    """Weights that make the document labels likeliest, by gradient ascent."""
    y = np.array(toxic, float)
    if not (0 < y.sum() < len(y)):
        return None
    # Letter sequences that toxic documents hold far more often than others.
    counts = {0: Counter(), 1: Counter()}
    known: dict[str, set[str]] = {}
    docs = []
    for text, label in zip(texts, toxic):
        docs.append([[known.setdefault(w, parts(w)) for w in s.group().lower().split()] for s in sentences(text)])
        counts[label].update({p for s in docs[-1] for w in s for p in w})
    rate = lambda p, label: (counts[label][p] + 0.5) / ((y == label).sum() + 1)
    gain = {p: n * math.log(rate(p, 1) / rate(p, 0)) for p, n in counts[1].items() if n >= MIN_DOCUMENTS}
    chosen = sorted((p for p in gain if rate(p, 1) > 3 * rate(p, 0)), key=lambda p: (-gain[p], p))[:FEATURES]
    slot = {p: i for i, p in enumerate(chosen)}
    rows = [(i, k, slot[p]) for i, doc in enumerate(docs) for k, s in enumerate(doc) for w in s for p in w if p in slot]
    first = np.concatenate([[0], np.cumsum([max(1, len(d)) for d in docs])])
    owner = np.repeat(np.arange(len(docs)), np.diff(first))
    at = np.array([first[i] + k for i, k, _ in rows], int)
    feature = np.array([f for _, _, f in rows], int)
    w, bias = np.zeros(len(chosen)), -4.0
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    balance = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(at, w[feature], first[-1]), -30, 30)))
        harmless = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(docs)))
        toward = np.where(y == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0) * balance
        g = toward[owner] * p / len(docs)
        gradient = np.append(np.bincount(feature, g[at], len(chosen)) - SHRINK * w, g.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = np.maximum(w + move[:-1], 0), bias + move[-1]
    return Model({p: float(x) for p, x in zip(chosen, w) if x > 1e-3}, float(bias))


def fit_on(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model of the labelled documents that are not held out."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & (id_hash_remainder(F.col("doc_id"), 5) != 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic = {r["doc_id"]: r["toxic"] for r in hashed_sample(usable, "toxic", ["doc_id"], TRAIN_PER_LABEL).collect()}
    if len(set(toxic.values())) < 2:
        return None
    rows = docs.filter(F.col("doc_id").isin(list(toxic)) & (F.length("text") <= TRAIN_CHARS)).groupBy("doc_id").agg(F.min("text").alias("text"))
    found = sorted(rows.collect(), key=lambda r: r["doc_id"])
    return fit([r["text"] for r in found], [toxic[r["doc_id"]] for r in found])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``score``, the probability that the document is toxic, and
    ``offending``: ``start``, ``length`` and ``score`` of every sentence whose
    own probability is at least ``OFFENDING``, in the order of the text."""
    ship_library(docs.sparkSession)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(PLACES).alias("offending"))

    @F.pandas_udf(f"score double, offending {PLACES}")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.document(t) for t in texts], columns=["score", "offending"])

    return docs.select("doc_id", toxicity("text").alias("found")).select("doc_id", "found.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, whether it was held out, and the places of
    its offending sentences."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on(docs, read(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", (id_hash_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
