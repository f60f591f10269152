"""Near-duplicates by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's word shingles.  Texts that share most shingles get
fingerprints that differ in few bits.

Fingerprints within the allowed distance are found through blocks: the 64 bits
are cut into eight blocks of eight, and two fingerprints that differ in at
most two bits agree on at least six whole blocks.  Every distinct fingerprint
is posted once per choice of six blocks, postings with equal blocks meet in a
join, and their full distance is then verified.  Postings that meet differ in
the two blocks left out only, so however many documents there are, at most
2^16 distinct fingerprints can share a posting; equal fingerprints are one.

Defined results: a null or white-space text has the fingerprint zero, which
links like any other.  A text shorter than a shingle is one shingle.  Repeated
rows share a component.  A null id never names a component unless all ids of
the component are null.  One row of a component is kept, also where ids are
null or stand on several rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import boxed, read, ship_library, staged
from boutlake.llm.components import connected_components

SHINGLE = 3
MAX_DISTANCE = 2
BLOCKS = 8
SEED = 42
#: Shingles hashed at a time, so that memory stays bounded for any text.
PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of one text, as a signed 64-bit integer.  Splitting and lower
    case work on bytes, so they touch ASCII letters and white space only."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, PIECE):
        part = words[start : start + PIECE + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 rows fit a byte, which is much faster to add.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``f``, the fingerprint of the whole text, in place of ``text``."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(*[c for c in docs.columns if c != "text"], fingerprints("text").alias("f"))


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``f``) that differ
    in at most ``max_distance`` bits."""
    width = 64 // BLOCKS
    masks = []
    for kept in combinations(range(BLOCKS), BLOCKS - max_distance):
        mask = sum(((1 << width) - 1) << (width * b) for b in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    posted = fingerprints.select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "blocks"))
    other = posted.select(F.col("f").alias("g"), "choice", "blocks")
    close = (F.col("f") < F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_distance)
    # The postings are many times the fingerprints that Spark sees the size of;
    # merging keeps it from sending all of them to every task.
    return posted.join(other.hint("merge"), ["choice", "blocks"]).filter(close).select(F.col("f").alias("a"), F.col("g").alias("b")).distinct()


def first_of_groups(marked: DataFrame, order: Column, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``f`` and ``first``, the smallest ``order`` of all rows in its component."""
    # Copies meet here once and for all: from now on a fingerprint is one row.
    distinct = staged(marked.groupBy("f").agg(F.min(order).alias("first")), "distinct_fingerprints")
    groups = connected_components(close_pairs(distinct.select("f"), max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "f"), "f", "left").withColumn("component", F.coalesce("component", "f"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    return staged(named.join(smallest, "component").select("f", F.col("smallest").alias("first")), "fingerprint_components")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``f`` and ``component_id``, the smallest id reachable."""
    marked = staged(with_fingerprint(docs.select("doc_id", "text"), shingle), "fingerprints")
    named = first_of_groups(marked, F.col("doc_id"), max_distance)
    return marked.join(named, "f").select("doc_id", "f", F.col("first").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of every group of near-duplicates, the one with the smallest
    id, with its columns unchanged.  Ids may repeat or be null, so rows are
    written with a key of their own and told apart by it.  Texts are not
    shuffled unless the keys to drop are too many to send to every task."""
    rows = staged(boxed(docs, F.monotonically_increasing_id().alias("key")), "keyed_documents")
    marked = staged(with_fingerprint(rows.select("key", "row.doc_id", "row.text")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    kept = first_of_groups(marked, order).select("first.key").distinct()
    drop = staged(marked.select("key").join(kept, "key", "left_anti"), "dropped_copies")
    return rows.join(drop, "key", "left_anti").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
