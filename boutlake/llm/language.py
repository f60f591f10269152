"""Language identification with a string kernel.

Two texts are alike when they share many character n-grams of two to four
letters (a blended spectrum), whatever the number of times each occurs.  A
few hundred labelled texts serve as Nyström landmarks; kernel ridge
regression on the landmark features gives one score per language, and the
highest score wins.

The kernel is linear in the vector of n-gram presences, so after fitting the
landmarks fold into one weight per n-gram and language, and texts are scored
by a matrix product per batch.  n-grams are hashed into ``BUCKETS`` slots.

The model is fitted on at most ``TRAIN_PER_LANGUAGE`` whole labelled texts per
language, chosen by a hash of their id; every text is then scored whole.

Defined results: a null text, or one without a letter, is ``und`` with score
0.  Rows with a null language or id are never learned from.  Without any
labelled text every document is ``und``.  Repeated rows are scored alike.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import boxed, hashed_sample, id_hash_remainder, read, ship_library

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
TRAIN_PER_LANGUAGE = 600
#: Longer texts are not learned from, so that the sample stays bounded.
TRAIN_CHARS = 200_000
LANDMARKS_PER_LANGUAGE = 80
RIDGE = 1.0
#: Texts in a matrix product.
BATCH = 64
#: n-gram slots whose weights are worked out at a time.
SLOTS = 1 << 12
#: Letters looked at in one piece, so that memory stays bounded for any text.
PIECE = 1 << 20

UNDETERMINED = "und"
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters[codes]


def mark_ngrams(text: str | None, row: np.ndarray) -> bool:
    """Set ``row`` to 1 at the slot of every n-gram of ``text``; whether it has
    a letter.  Case is ignored, and whatever is not a letter is a gap."""
    found = False
    overlap = max(ORDERS) - 1
    for start in range(0, len(text or ""), PIECE):
        piece = text[max(0, start - overlap) : start + PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        letter = _is_letter(codes)
        if not letter.any():
            continue
        found = True
        gap = ~letter
        codes = np.where(letter, codes, 32)[~(gap & np.roll(gap, 1))].astype(np.uint32)
        codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
        h = codes * np.uint32(2654435761)
        for n in range(2, max(ORDERS) + 1):
            if len(codes) < n:
                break
            h = (h[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(2654435761)
            if n in ORDERS:
                row[(h ^ (h >> np.uint32(15))) >> np.uint32(16)] = 1
    return found


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length presence vectors of ``texts``, and which texts have letters."""
    x = np.zeros((len(texts), BUCKETS), np.float32)
    found = np.array([mark_ngrams(t, x[i]) for i, t in enumerate(texts)], bool)
    x /= np.sqrt(np.maximum(1, x.sum(1, keepdims=True)))
    return x, found


def fit(texts: list[str], langs: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages, and one weight per n-gram slot and language."""
    names = sorted(set(langs))
    y = np.array([[1.0 if lang == name else -1.0 for name in names] for lang in langs])
    counts = dict.fromkeys(names, 0)
    marks = []
    for i, lang in enumerate(langs):
        if counts[lang] < LANDMARKS_PER_LANGUAGE:
            counts[lang] += 1
            marks.append(i)
    landmarks, _ = presence([texts[i] for i in marks])
    k = np.concatenate([presence(texts[i : i + BATCH])[0] @ landmarks.T for i in range(0, len(texts), BATCH)]).astype(float)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))  # Nyström: features whose products give the kernel
    z = k @ root
    # Every language weighs the same, however many texts it has.
    w = sum((y[:, c] > 0) / max(1, (y[:, c] > 0).sum()) for c in range(len(names))) * len(texts) / max(1, len(names))
    solved = np.linalg.solve((z * w[:, None]).T @ z + RIDGE * np.eye(z.shape[1]), (z * w[:, None]).T @ y)
    # A few slots at a time: a copy of all landmarks in double precision would be
    # the largest thing in memory.
    share, weights = root @ solved, np.empty((BUCKETS, len(names)), np.float32)
    for at in range(0, BUCKETS, SLOTS):
        weights[at : at + SLOTS] = landmarks[:, at : at + SLOTS].T.astype(float) @ share
    return names, weights


def training_rows(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages to learn from: a fixed number per language, lowest
    id hash first, out of the documents that are not held out."""
    usable = docs.filter(
        F.col("lang").isNotNull() & (F.length("text") <= TRAIN_CHARS) & (id_hash_remainder(F.col("doc_id"), 3) != 1)
    )
    ids = [r["doc_id"] for r in hashed_sample(usable, "lang", ["doc_id"], TRAIN_PER_LANGUAGE).collect()]
    rows = usable.filter(F.col("doc_id").isin(ids)).groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("r")).collect() if ids else []
    rows.sort(key=lambda r: r["doc_id"])
    return [r["r"]["text"] for r in rows], [r["r"]["lang"] for r in rows]


def classify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``row`` (the document), ``lang_pred`` and ``score`` (0 to 1)."""
    names, weights = model
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for i in range(0, len(texts), BATCH):
                x, found = presence(list(texts.iloc[i : i + BATCH]))
                f = x @ shared.value
                best = f.argmax(1)
                langs += [names[b] if ok else UNDETERMINED for b, ok in zip(best, found)]
                scores += list(np.where(found, np.clip((f.max(1) + 1) / 2, 0, 1), 0.0))
            yield pd.DataFrame({"lang_pred": langs, "score": np.array(scores, float)})

    if not names:
        return boxed(docs, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return boxed(docs, predict("text").alias("p")).select("row", "p.lang_pred", "p.score")


def fit_on(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    texts, langs = training_rows(docs)
    return fit(texts, langs) if texts else ([], np.zeros((BUCKETS, 0), np.float32))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their columns unchanged.
    Where no language could be learned, all texts with a letter stay."""
    model = fit_on(docs)
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return classify(docs, model).filter(F.col("lang_pred") != UNDETERMINED).select("row.*")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_hash_remainder(F.col("row.doc_id"), 3) == 1
    return classify(docs, fit_on(docs)).select("row.doc_id", held_out.alias("held_out"), "lang_pred", "score")
