"""Nearest neighbours on small vectors built here, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from boutlake.llm import neighbours


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    x[700:900] = x[0]  # many copies of one query's vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, [1.0], 0), (2100, [], 1), (None, [1.0] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    found = neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).toPandas()
    x = x.astype(np.float32).astype(float)
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        got = found[found["query_id"] == q].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, 11)) and np.allclose(got["score"], distance[got["vec_id"]], atol=1e-12)
        hits += len({*best} & {*got["vec_id"]})
        if q == 0:
            assert got["vec_id"].tolist() == list(range(700, 710))
    assert hits >= 0.9 * 150 and set(found["query_id"]) == set(range(0, 1500, 100))


def test_few_vectors_and_none(spark):
    schema = "vec_id bigint, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], schema)
    found = neighbours.nearest(few, F.col("vec_id") % 100 == 0).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2), (2, 1)]
    assert neighbours.nearest(few.limit(0), F.col("vec_id") % 100 == 0).count() == 0
