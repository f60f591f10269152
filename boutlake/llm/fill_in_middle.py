"""Fill-in-the-middle training texts.

A text is cut in three, and the parts change places so that a model learns to
write the middle from what stands before and after it.  Cuts fall between
tokens: runs of ASCII letters, and every other character on its own.

Cuts are drawn as token ranks and must become places in the text.  Every text
gets a learned index for that: straight segments run through the places of all
its token boundaries, never more than ``ERROR`` characters off, and each
boundary's remaining difference is stored in one byte.  A place is then the
segment's prediction plus the stored difference, exact for every rank, so the
same index serves any number of draws without splitting the text again.

Defined results: a null text is an empty one.  Empty texts, texts that hold a
marker, and a fixed share of the others stay plain.  Draws depend on the id and
the seed only, so repeated rows are cut alike; a null id draws as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import boxed, read, ship_library

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and of those the percent whose
#: suffix comes first.
REARRANGED = 90
SUFFIX_FIRST = 20
#: Furthest that a segment's prediction may be off, in characters.
ERROR = 100
INDEX = "struct<starts:array<bigint>,places:array<bigint>,slopes:array<double>,rest:binary>"


def boundaries(text: str) -> np.ndarray:
    """Place of every token boundary in code points: 0, the end of the first
    token, and so on to the end of the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = (codes | np.uint32(32)) - np.uint32(97) < 26
    inside = np.concatenate(([False], letter[1:] & letter[:-1], [False])) if len(codes) else np.zeros(1, bool)
    return np.flatnonzero(~inside)


def fit_segments(places: np.ndarray, error: int = ERROR) -> tuple[list[int], list[float]]:
    """Ranks at which segments start, and their slopes.  A segment is as long as
    some slope keeps all of its points within ``error``."""
    starts, slopes = [], []
    start = 0
    while start < len(places):
        low, high, at, width = -np.inf, np.inf, start + 1, 1024
        while at < len(places):
            rise = places[at : at + width] - places[start]
            run = np.arange(at - start, at - start + len(rise))
            lows = np.maximum.accumulate(np.maximum((rise - error) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + error) / run, high))
            beyond = np.flatnonzero(lows > highs)
            fit = beyond[0] if len(beyond) else len(rise)
            if fit:
                low, high = lows[fit - 1], highs[fit - 1]
            at += fit
            if len(beyond):
                break
            width *= 2
        starts.append(start)
        slopes.append(float(low + high) / 2 if at > start + 1 else 0.0)
        start = at
    return starts, slopes


def learned_index(text: str | None) -> dict:
    """Segments through a text's token boundaries, and what they leave over."""
    places = boundaries(text or "")
    starts, slopes = fit_segments(places)
    sizes = np.diff(np.append(starts, len(places)))
    steps = np.arange(len(places)) - np.repeat(starts, sizes)
    predicted = np.repeat(places[starts], sizes) + np.floor(np.repeat(slopes, sizes) * steps).astype(np.int64)
    return {"starts": starts, "places": places[starts].tolist(), "slopes": slopes, "rest": (places - predicted + 128).astype(np.uint8).tobytes()}


def place_of(index: Column, rank: Column) -> Column:
    """Place of the token boundary ``rank``: predicted, then corrected."""
    segment = (F.size(F.filter(index["starts"], lambda s: s <= rank)) - 1).cast("int")
    steps = rank - F.get(index["starts"], segment)
    rest = F.conv(F.hex(F.substring(index["rest"], rank.cast("int") + 1, F.lit(1))), 16, 10).cast("long") - 128
    return F.get(index["places"], segment) + F.floor(F.get(index["slopes"], segment) * steps) + rest


def with_index(docs: DataFrame) -> DataFrame:
    """``row`` (the document), its ``text`` and the text's learned ``index``."""
    ship_library(docs.sparkSession)

    @F.pandas_udf(INDEX)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([learned_index(t) for t in texts], columns=["starts", "places", "slopes", "rest"])

    return boxed(docs, F.coalesce("text", F.lit("")).alias("text"), build("text").alias("index"))


def rearrange(indexed: DataFrame, seed: int = 1) -> DataFrame:
    """``row``, the number of tokens ``n``, the ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and the ``output``.
    ``indexed`` comes from ``with_index``; each seed gives other cuts."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    df = indexed.withColumn("digest", digest).withColumn("n", (F.length("index.rest") - 1).cast("long"))
    ranks = [draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= REARRANGED), "plain")
        .when(draw(3) % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    df = df.select(
        "row", "text", "n", form.alias("form"), place_of(F.col("index"), F.least(*ranks)).alias("a"), place_of(F.col("index"), F.greatest(*ranks)).alias("b")
    )
    cut = lambda start, length: F.substring(F.col("text"), start.cast("int") + 1, length.cast("int"))
    a, b = F.col("a"), F.col("b")
    prefix, middle, suffix = cut(F.lit(0), a), cut(a, b - a), cut(b, F.length("text") - b)
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    output = F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text"))
    split = F.col("form") != "plain"
    return df.select(
        "row", "n", "form", F.when(split, a).alias("prefix_chars"), F.when(split, b - a).alias("middle_chars"), output.alias("output")
    )


def restore(output: Column, form: Column) -> Column:
    """The original text of an output.  A rearranged text holds no marker of
    its own, so the markers found are those that were put in."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = F.get(parts, F.lit(1)), F.get(parts, F.lit(2)), F.get(parts, F.lit(3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``rearrange`` over ``docs``, which have ``doc_id`` and ``text``."""
    return rearrange(with_index(docs), seed)


def document_rearrangements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text."""
    found = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
