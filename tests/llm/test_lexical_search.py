"""Ranked search against a score of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from boutlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(SMALL)))


def brute(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    counted = [(i, c) for i, c in ((i, count(t)) for i, t in docs) if c]
    n, length = len(counted), sum(c.total() for _, c in counted)
    out = set()
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in count(text)}
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, i is None, i))
        out |= {(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored)[:top])}
    return out


def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Straße", "ÄÖ", "漢字"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(i, text(int(rng.integers(1, 120)))) for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, "-- ..."), (None, text(30)), (1003, text(50_000))]
    docs += [(2000 + i, "W7, w8! äö ÄÖ w9") for i in range(15)]  # ties
    queries = [(i, text(12)) for i in range(40)] + [(100, "w7 W8 w9 w9"), (101, None), (102, "?"), (103, "unheard of"), (104, "äö ÄÖ")]
    return docs, queries


def search(spark, docs, queries, **options) -> set[tuple]:
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    return {tuple(r) for r in lexical_search.search(table, asked, **options).collect()}


def test_search_equals_a_score_of_every_document(spark):
    docs, queries = corpus()
    assert search(spark, docs, queries, top=10) == brute(docs, queries, 10)


def test_blocks_of_queries_find_the_same(spark, monkeypatch):
    docs, queries = corpus()
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 500)
    assert search(spark, docs, queries, top=3) == brute(docs, queries, 3)


def test_bounds_are_never_below_the_score():
    docs, queries = corpus()
    counts = [c for c in (Counter(lexical_search.terms(t)) for _, t in docs) if c]
    asked = lexical_search.Queries([t for _, t in queries])
    asked.weigh({i: 1 + i % 50 for i in asked.known.values()}, len(counts), sum(c.total() for c in counts))
    bounds = asked.bounds(counts)
    exact = np.array([[asked.score(q, c) for q in asked.asked] for c in counts])
    assert (bounds >= exact).all()


def test_nothing_to_search_or_to_ask(spark):
    docs, queries = corpus()
    assert search(spark, [], queries) == set() and search(spark, docs, []) == set()
