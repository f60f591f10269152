"""Document quality from its lines, by a linear-chain conditional random field.

Every line with a visible character is good or bad.  What a line looks like
(length, capitals, symbols, repeated words, whether it stood in the text before)
speaks for one or the other, and so do the looks of the lines before and after
it.  Two more weights per pair of labels say how readily a good line follows a
bad one.  Forward-backward sums over all labellings of the text and gives each
line's probability of being good; their mean, weighted by the lines' lengths, is
the document's quality.

Only documents are labelled, so the field learns from lines that carry their
document's label.  It is fitted on at most ``TRAIN_PER_LABEL`` documents per
label, chosen by a hash of their id, of up to ``TRAIN_LINES`` lines each; longer
ones are not learned from.  Every document is then scored whole.

Defined results: a text without a visible character has no good line and scores
0.  Without labelled documents of both kinds every score is 0.5.  Rows with a
null id are scored but never learned from.  Labels that disagree about a
document count as bad, and of several texts under one id one is learned from.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import hashed_sample, id_hash_remainder, read, ship_library

TRAIN_PER_LABEL = 1500
TRAIN_LINES = 400
STEPS = 150
SHRINK = 1e-3
#: What ``look`` says about a line.
LOOKS = 8
#: Characters of a line that are counted at a time, so that memory stays bounded.
PIECE = 1 << 20

_kinds: np.ndarray | None = None


def _kind_of_characters() -> np.ndarray:
    """0 to 4 for every code point: white space and the rest, small and other
    letters, capitals, digits, and marks that are rare in prose."""
    global _kinds
    if _kinds is None:
        kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        for code in range(sys.maxunicode + 1):
            group = unicodedata.category(chr(code))
            kinds[code] = 2 if group == "Lu" else 1 if group[0] == "L" else 3 if group[0] == "N" else 4 if group[0] == "S" or chr(code) in "#*%&@!\\/_" else 0
        _kinds = kinds
    return _kinds


def look(line: str, seen: bool) -> list[float]:
    """Numbers from 0 to about 1 that describe a line."""
    counts = np.zeros(5, np.int64)
    for start in range(0, len(line), PIECE):
        codes = np.frombuffer(line[start : start + PIECE].encode("utf-32-le", "replace"), np.uint32)
        counts += np.bincount(_kind_of_characters()[codes], minlength=5)
    _, small, capitals, digits, marks = counts.tolist()
    words = line.split()
    # A few extra words keep one repeated word from saying much in a short line.
    return [
        1.0, min(1.0, math.log1p(len(line)) / 8), capitals / (small + capitals + 5), digits / (len(line) + 5), min(1.0, 4 * marks / (len(line) + 5)),
        1 - (len(set(words)) + 5) / (len(words) + 5), min(1.5, len(line) / (10 * (len(words) + 1))), float(seen),
    ]


def lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Looks and lengths of the lines that have a visible character."""
    seen: set[int] = set()
    looks, lengths = [], []
    for line in (text or "").split("\n"):
        if line and not line.isspace():
            key = hash(line)
            looks.append(look(line, key in seen))
            lengths.append(len(line))
            seen.add(key)
    return np.array(looks, np.float32).reshape(-1, LOOKS), np.array(lengths, float)


def with_neighbours(looks: np.ndarray) -> np.ndarray:
    """Each line's look beside those of the lines before and after it."""
    none = np.zeros((1, LOOKS), looks.dtype)
    return np.hstack([looks, np.vstack([none, looks[:-1]]), np.vstack([looks[1:], none])]) if len(looks) else np.zeros((0, 3 * LOOKS))


class Field:
    """Weights of a fitted field: ``look`` of the evidence for a good line, and
    ``follow[a][b]`` for a line of kind b after one of kind a (1 is good)."""

    def __init__(self, look: np.ndarray, follow: np.ndarray):
        self.look, self.follow = look, follow

    def good_lines(self, looks: np.ndarray) -> np.ndarray:
        """Probability of every line of a text to be good.  Both passes carry
        the ratio of the two labels' sums, which never overflows."""
        odds = np.exp(np.clip(with_neighbours(looks) @ self.look, -30, 30)).tolist()
        (bad_bad, bad_good), (good_bad, good_good) = np.exp(self.follow).tolist()
        forward, ratio = [], None
        for own in odds:
            ratio = own if ratio is None else own * (bad_good + ratio * good_good) / (bad_bad + ratio * good_bad)
            forward.append(ratio)
        found, after = [], 1.0
        for own, before in zip(reversed(odds), reversed(forward)):
            found.append(before * after / (1 + before * after))
            later = own * after
            after = (good_bad + later * good_good) / (bad_bad + later * bad_good)
        return np.array(found[::-1])

    def quality(self, text: str | None) -> float:
        looks, lengths = lines(text)
        return float(np.clip(self.good_lines(looks) @ lengths / lengths.sum(), 0, 1)) if len(looks) else 0.0


def fit(documents: list[np.ndarray], good: list[int]) -> Field | None:
    """The field under which the documents' labels are likeliest, by gradient
    ascent.  ``documents`` are the looks of their lines."""
    if len(set(good)) < 2:
        return None
    order = sorted((i for i in range(len(documents)) if len(documents[i])), key=lambda i: -len(documents[i]))
    x = np.vstack([with_neighbours(documents[i]) for i in order])
    y = np.array([good[i] for i in order], float)
    sizes = np.array([len(documents[i]) for i in order])
    first = np.cumsum(sizes) - sizes
    active = [int((sizes > t).sum()) for t in range(sizes[0])]  # documents that have a line t
    at = [first[:n] + t for t, n in enumerate(active)]
    # Both labels weigh the same, and so do all documents of a label.
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    line_weight = np.repeat(weight / sizes, sizes)
    label = np.repeat(y, sizes)
    look, follow = np.zeros(x.shape[1]), np.zeros((2, 2))
    m, v = np.zeros(len(look) + 4), np.zeros(len(look) + 4)
    for step in range(1, STEPS + 1):
        odds = np.exp(np.clip(x @ look, -30, 30))
        e = np.exp(follow)
        forward, after = odds.copy(), np.ones(len(odds))
        for t in range(1, len(at)):
            before = forward[at[t] - 1]
            forward[at[t]] *= (e[0, 1] + before * e[1, 1]) / (e[0, 0] + before * e[1, 0])
        for t in range(len(at) - 1, 0, -1):
            later = odds[at[t]] * after[at[t]]
            after[at[t] - 1] = (e[1, 0] + later * e[1, 1]) / (e[0, 0] + later * e[0, 1])
        p = forward * after / (1 + forward * after)
        slope = x.T @ (line_weight * (label - p)) - SHRINK * look
        # Expected and given pairs of neighbouring labels.
        pair = np.ones(len(x), bool)
        pair[first] = False
        second = np.flatnonzero(pair)
        before, later = forward[second - 1], odds[second] * after[second]
        joint = np.array([[np.full(len(second), e[0, 0]), e[0, 1] * later], [e[1, 0] * before, e[1, 1] * before * later]])
        joint /= joint.sum((0, 1))
        given = np.array([[1 - label[second], 0 * second], [0 * second, label[second]]])
        turn = ((given - joint) * line_weight[second]).sum(2) - SHRINK * follow
        gradient = np.append(slope, turn)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        look, follow = look + move[:-4], follow + move[-4:].reshape(2, 2)
    return Field(look, follow)


def fit_on(docs: DataFrame, labels: DataFrame) -> Field | None:
    """A field of the labelled documents that are not held out.  Looks are
    worked out where the texts are; only they come to the driver."""
    ship_library(docs.sparkSession)
    usable = labels.filter(F.col("quality").isin(0, 1) & (id_hash_remainder(F.col("doc_id"), 3) != 1))
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = {r["doc_id"]: r["quality"] for r in hashed_sample(usable, "quality", ["doc_id"], TRAIN_PER_LABEL).collect()}
    if len(set(good.values())) < 2:
        return None

    @F.pandas_udf("binary")
    def looks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([found.tobytes() if len(found) <= TRAIN_LINES else None for found in (lines(t)[0] for t in texts)], dtype=object)

    rows = docs.filter(F.col("doc_id").isin(list(good))).select("doc_id", looks("text").alias("looks")).filter("length(looks) > 0")
    found = sorted(rows.groupBy("doc_id").agg(F.min("looks").alias("looks")).collect(), key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["looks"], np.float32).reshape(-1, LOOKS) for r in found], [good[r["doc_id"]] for r in found])


def score(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id`` and ``score``, the share of the text in good lines."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([field.quality(t) for t in texts], dtype=float)

    return docs.select("doc_id", (F.lit(0.5) if field is None else quality("text")).alias("score"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it was held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_on(docs, read(spark, data_dir, "labels")))
    held_out = id_hash_remainder(F.col("doc_id"), 3) == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
