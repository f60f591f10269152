"""Rearranged texts against a direct computation, and the learned index."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from boutlake.llm import fill_in_middle as fim

TEXTS = [None, "", "word", "ab cd", "x<P>y", "a<", "<S", "é ß 漢字 \U0001f600 a1b2", "a b " * 20_000, "lorem " * 50 + "\n" + "x" * 70_000 + " end", " \n\t"] * 8


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, second = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_direct_computation(spark):
    rows = [*enumerate(TEXTS), (3, "ab cd"), (None, "some words here")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, index string, n int")
    found = fim.fill_in_middle(docs).withColumn("restored", fim.restore(fim.F.col("output"), fim.F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0], repr(r[1:]))
    got = sorted(((r["row"]["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found), key=key)
    assert got == sorted(((i, *expected(i, t)) for i, t in rows), key=key)
    assert all(r["restored"] == (r["row"]["text"] or "") for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_segments_stay_within_their_error():
    rng = np.random.default_rng(3)
    places = np.cumsum(np.concatenate([[0], rng.integers(1, 9, 50_000), [90_000], rng.integers(1, 3, 5_000)]))
    starts, slopes = fim.fit_segments(places)
    assert len(starts) < 100
    for start, end, slope in zip(starts, [*starts[1:], len(places)], slopes):
        assert np.abs(places[start] + slope * np.arange(end - start) - places[start:end]).max() <= fim.ERROR + 1e-6


def test_an_empty_table_stays_empty(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
