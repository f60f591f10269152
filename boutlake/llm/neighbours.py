"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted under each of them with its place in that order.
Vectors that lie close together see the pivots in a similar order, so the
footrule distance of two orders (the sum of the differences in place) ranks
candidates without touching the vectors; the best-ranked share is then
measured exactly.

The index is cut into blocks of a few thousand vectors, each with its own
inverted file.  Queries are cut into blocks too, and every pair of blocks is one
unit of work, so memory is bounded and nothing depends on how vectors cluster.

Defined results: vectors that are null, zero, or hold a null or non-finite
component take no part, nor do vectors of another length than the pivots.
Ties go to the smaller id; candidates tied at the edge of the examined share
are all examined, so copies never push each other out.  An empty table, or one
without a query, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library, staged

#: Vectors that serve as pivots, and how many of them represent a vector.
PIVOTS = 256
NEAREST_PIVOTS = 64
#: Share of the vectors, by footrule distance, that is measured exactly.  The
#: best share depends on how the vectors lie; this one is for vectors without
#: clusters, the hardest case.
EXAMINED_SHARE = 0.25
#: Vectors in a block of the index, and in a block of queries.
BLOCK = 4096
QUERY_BLOCK = 512


def usable_vectors(vectors: pd.Series, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are usable, and those as a matrix of doubles."""
    rows = [np.asarray(v, float) if v is not None else np.zeros(0) for v in vectors]
    good = np.array([len(v) > 0 and (length is None or len(v) == length) and np.isfinite(v).all() and v.any() for v in rows], bool)
    return good, np.array([v for v, ok in zip(rows, good) if ok], float).reshape(good.sum(), -1)


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` distinct vectors, chosen by a hash of their values."""
    usable = vectors.filter(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    ).withColumn("h", F.xxhash64("embedding"))
    lowest = [r["h"] for r in usable.select("h").distinct().orderBy("h").limit(count).collect()]
    rows = usable.filter(F.col("h").isin(lowest)).groupBy("h").agg(F.min("embedding").alias("v")).orderBy("h").collect() if lowest else []
    lengths = [len(r["v"]) for r in rows]
    length = max(set(lengths), key=lambda n: (lengths.count(n), n), default=1)
    return np.array([r["v"] for r in rows if len(r["v"]) == length], float).reshape(-1, length)


def places(x: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """For every vector and pivot, ``nearest`` for the nearest pivot, one less
    for the next, and so on down to 0 for those that do not represent it."""
    far = (pivots**2).sum(1)[None] - 2 * x @ pivots.T
    order = np.argsort(far, axis=1, kind="stable")[:, :nearest]
    out = np.zeros(far.shape, np.int16)
    np.put_along_axis(out, order, np.arange(order.shape[1], 0, -1, dtype=np.int16)[None].repeat(len(x), 0), 1)
    return out


def blocks(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors: their ids, values and pivot places."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, parts = np.zeros(0, np.int64), np.zeros((0, pivots.shape[1]))

        def made(a, b):
            return pd.DataFrame({"ids": [a.tobytes()], "x": [b.tobytes()], "places": [places(b, pivots, NEAREST_PIVOTS).tobytes()]})

        for batch in batches:
            batch = batch[batch["vec_id"].notna()]
            good, x = usable_vectors(batch["embedding"], pivots.shape[1])
            if good.any():
                ids, parts = np.concatenate([ids, batch["vec_id"].to_numpy(np.int64)[good]]), np.concatenate([parts, x])
            while len(ids) >= size:
                yield made(ids[:size], parts[:size])
                ids, parts = ids[size:], parts[size:]
        if len(ids):
            yield made(ids, parts)

    return vectors.select("vec_id", "embedding").mapInPandas(build, "ids binary, x binary, places binary")


def search_block(q_ids, q, q_places, ids, x, x_places, k: int, share: float) -> pd.DataFrame:
    """The ``k`` nearest vectors of a block to every query of another."""
    # The footrule distance falls by twice the smaller place for every pivot
    # that represents both; pivots' postings are added up one by one.
    likeness = np.zeros((len(q), len(x)), np.int32)
    for p in range(x_places.shape[1]):
        asking, posted = np.flatnonzero(q_places[:, p]), np.flatnonzero(x_places[:, p])
        likeness[np.ix_(asking, posted)] += np.minimum(q_places[asking, p][:, None], x_places[posted, p][None])
    examined = min(len(x), max(int(np.ceil(share * len(x))), 4 * k))
    out = []
    for i in range(len(q)):
        edge = np.partition(likeness[i], len(x) - examined)[len(x) - examined]
        near = np.flatnonzero((likeness[i] >= edge) & (ids != q_ids[i]))
        distance = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
        best = np.lexsort((ids[near], distance))[:k]
        out.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[near][best], "score": distance[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, share: float = EXAMINED_SHARE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance) of the ``k`` nearest vectors found for every query.  ``vectors``
    needs ``vec_id`` and ``embedding``."""
    ship_library(vectors.sparkSession)
    pivots = choose_pivots(vectors, PIVOTS)
    index = staged(blocks(vectors, pivots, BLOCK), "permutation_index")
    queries = staged(blocks(vectors.filter(is_query), pivots, QUERY_BLOCK), "query_blocks")
    n, m = pivots.shape[1], len(pivots)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield search_block(
                    np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.q_x).reshape(-1, n), np.frombuffer(r.q_places, np.int16).reshape(-1, m),
                    np.frombuffer(r.ids, np.int64), np.frombuffer(r.x).reshape(-1, n), np.frombuffer(r.places, np.int16).reshape(-1, m), k, share,
                )

    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    # One row is a block of queries beside a block of the index.
    found = index.crossJoin(asked).mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every vector whose id is divisible by 100."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
