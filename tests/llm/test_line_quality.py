"""Line labels and document quality of the random field."""

from __future__ import annotations

import itertools
import zlib

import numpy as np

from boutlake.llm import line_quality

WORDS = "the calm river bends past old mills where herons wait for small fish and children count the passing boats".split()


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    field = line_quality.Field(rng.normal(size=3 * line_quality.LOOKS), rng.normal(size=(2, 2)))
    looks = rng.random((6, line_quality.LOOKS)).astype(np.float32)
    own = line_quality.with_neighbours(looks) @ field.look
    total, good = 0.0, np.zeros(len(looks))
    for labels in itertools.product((0, 1), repeat=len(looks)):
        weight = np.exp(own @ labels + sum(field.follow[a][b] for a, b in zip(labels, labels[1:])))
        total += weight
        good += weight * np.array(labels)
    assert np.allclose(field.good_lines(looks), good / total)


def text(seed: int, junk: bool) -> str:
    """Prose, or the same with marks and capitals as in scraped tables."""
    rng = np.random.default_rng(seed)
    lines = [" ".join(rng.choice(WORDS, rng.integers(4, 20))) + "." for _ in range(rng.integers(1, 8))]
    return "\n".join(line.upper().replace(" ", " ## | ") if junk else line for line in lines)


def test_quality_of_held_out_and_odd_texts(spark):
    rows = [(i, text(i, i % 3 == 0), int(i % 3 != 0)) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, " \n\t\n"), (None, text(7, False)), (1004, text(8, False) * 3000), (1005, "one"), (5, text(5, False))]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, "x") for i, t in odd], "doc_id bigint, text string, looks string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (1005, None), (5, 1)], "doc_id bigint, quality int")
    field = line_quality.fit_on(docs, labels)
    found = {r["doc_id"]: r["score"] for r in line_quality.score(docs, field).collect()}
    unseen = [(i, q) for i, _, q in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(found[i] >= 0.5) == q for i, q in unseen]) > 0.98
    assert [found[i] for i in (1000, 1001, 1002)] == [0.0] * 3
    assert found[None] > 0.5 and found[1004] > 0.5
    assert all(0 <= s <= 1 for s in found.values())


def test_one_bad_line_costs_its_share(spark):
    docs = [line_quality.lines(text(i, i % 2 == 0))[0] for i in range(300)]
    field = line_quality.fit(docs, [i % 2 for i in range(300)])
    good, bad = text(901, False) + "\n" + text(903, False), text(902, True).split("\n")[0][:60]
    assert field.quality(bad) < 0.5 < field.quality(good + "\n" + bad) <= field.quality(good)


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert line_quality.fit_on(docs, none) is None
    assert [r["score"] for r in line_quality.score(docs, None).collect()] == [0.5, 0.5]
    assert line_quality.score(docs.limit(0), None).count() == 0
