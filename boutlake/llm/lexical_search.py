"""Ranked lexical search with hashed max-sketches.

A document's score for a query sums, over the query's terms, the term's weight
times its impact in the document.  Most documents share only common words with
a query and need no exact score.  So every document's impacts fold into a
sketch: its terms are hashed into ``SLOTS`` slots, and a slot keeps the highest
impact that fell into it.  Looking up a query's terms in a sketch can only give
too much, never too little, which makes the sum an upper bound.

Bounds of all queries come from one lookup per batch of documents.  Per query,
documents are then scored exactly in order of falling bound, until the bound
is below the worst score that still counts.  Every task keeps its best rows per
query; these meet in the end.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as a-z.

Queries are read in blocks of about ``BLOCK_CHARS`` characters, each of which
meets all documents.

Defined results: a text that is null or has no term is no document, and such a
query finds nothing.  Repeated documents are ranked one by one.  A query id that
stands on several rows stands for the first of their texts in text order.  Equal
scores go by id, null ids last.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library

SLOTS = 1 << 12
TOP = 10
BLOCK_CHARS = 400_000
#: Documents that are looked up together.
BATCH = 64
#: Percent of the length correction that depends on the document's length.
LENGTH_PERCENT = 90
#: Buckets that the tasks' best rows meet in before the final ranking.
MERGE_BUCKETS = 64

_TERM_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def slots(words: dict[bytes, int] | list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % SLOTS


def impact(count: np.ndarray | int, length_correction: int) -> np.ndarray | int:
    """What a term's occurrences are worth, in integers, rounded down."""
    return (1_000_000_000 * count) // (1000 * count + 8 * length_correction)


class Queries:
    """A block of queries, prepared for batched lookups."""

    def __init__(self, texts: list[str | None]):
        self.terms = [sorted(set(terms(t))) for t in texts]
        self.known = {t: i for i, t in enumerate(sorted({t for q in self.terms for t in q}))}
        self.weight: dict[bytes, int] = {}

    def weigh(self, holders: dict[int, int], documents: int, length: int) -> None:
        """Set the terms' weights from the number of documents holding each."""
        self.documents, self.length = documents, length
        self.weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for t, i in self.known.items()}
        self.asked = [i for i, q in enumerate(self.terms) if q]
        flat = [t for q in self.terms for t in q]
        self.slots = slots(flat)
        self.weights = np.array([self.weight[t] for t in flat], np.int64)
        self.starts = np.cumsum([0] + [len(self.terms[i]) for i in self.asked])[:-1]

    def correction(self, length: int) -> int:
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * self.documents // self.length

    def bounds(self, counts: list[Counter]) -> np.ndarray:
        """Upper bound of every document's score for every query with a term."""
        sketch = np.zeros((len(counts), SLOTS), np.int64)
        for row, found in zip(sketch, counts):
            worth = impact(np.fromiter(found.values(), np.int64, len(found)), self.correction(found.total()))
            np.maximum.at(row, slots(found), worth)
        return np.add.reduceat(sketch[:, self.slots] * self.weights, self.starts, axis=1)

    def score(self, query: int, found: Counter) -> int:
        m = self.correction(found.total())
        return sum(self.weight[t] * impact(found[t], m) for t in self.terms[query] if t in found)


def best_documents(queries: Queries, batches: Iterator[pd.DataFrame], top: int) -> Iterator[tuple[int, int | None, int]]:
    """``(query, doc_id, score)`` of a task's ``top`` documents per query."""
    best: list[list[tuple[int, float, int | None]]] = [[] for _ in queries.terms]
    worst = np.ones(len(queries.asked), np.int64)  # a bound must reach this to be looked at
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            part = batch.iloc[start : start + BATCH]
            counted = [(i, Counter(terms(t))) for i, t in zip(part["doc_id"], part["text"])]
            counted = [(None if pd.isna(i) else int(i), c) for i, c in counted if c]
            if not counted or not queries.asked:
                continue
            bounds = queries.bounds([c for _, c in counted])
            for k in np.flatnonzero((bounds >= worst).any(0)):
                query = queries.asked[k]
                heap = best[query]
                for d in np.argsort(-bounds[:, k], kind="stable"):
                    if bounds[d, k] < worst[k]:
                        break
                    doc_id, found = counted[d]
                    score = queries.score(query, found)
                    if score > 0:
                        entry = (score, -math.inf if doc_id is None else -doc_id, doc_id)
                        if len(heap) < top:
                            heapq.heappush(heap, entry)
                        elif entry[:2] > heap[0][:2]:
                            heapq.heapreplace(heap, entry)
                        if len(heap) == top:
                            worst[k] = heap[0][0]
    for query, heap in enumerate(best):
        yield from ((query, doc_id, score) for score, _, doc_id in heap)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``query`` (its number in the block), ``doc_id`` and ``score``: the best
    rows of every task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                holders.update(map(queries.known.__getitem__, queries.known.keys() & set(words)))
                documents += bool(words)
                length += len(words)
        # Term -1 stands for all documents, and -2 for all terms.
        yield pd.DataFrame({"term": [-1, -2, *holders], "n": [documents, length, *holders.values()]})

    counts = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holders = {r["term"]: r["n"] for r in counts.collect()}
    queries.weigh(holders, holders.get(-1, 0), max(1, holders.get(-2, 0)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(best_documents(queries, batches, top))
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype({"query": "int32", "doc_id": "Int64", "score": "int64"})

    return docs.select("doc_id", "text").mapInPandas(search, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every query: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``.  ``docs`` has ``doc_id`` and ``text``, ``queries``
    ``item_id`` and ``text``."""
    spark = docs.sparkSession
    ship_library(spark)
    asked = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    found = None
    for block in range(blocks):
        items = sorted(asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect(), key=lambda r: (r["item_id"] is None, r["item_id"]))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "query int, item_id long")
        part = _search_block(docs, Queries([r["text"] for r in items]), top).join(F.broadcast(names), "query")
        found = part if found is None else found.union(part)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    rank = lambda df, *key: df.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).filter(F.col("rank") <= top)
    merged = rank(found.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_BUCKETS))), "item_id", "bucket")
    return rank(merged, "item_id").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
