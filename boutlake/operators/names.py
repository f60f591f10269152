"""Matching of fighter names that are spelled differently.

Two names within a few edits of each other share a variant: some text that each
of them becomes when a few characters are deleted.  So every name is posted under
all of its variants, names with a common variant meet in an equi-join, and their
edit distance is then worked out in full.  Deleting from the first
``VARIANT_CHARS`` characters is enough, since the beginnings of two close names
are as close as the names themselves; it keeps the number of variants bounded
for texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutlake.functions import name_key

VARIANT_CHARS = 14


def spelling(name: Column) -> Column:
    """A name in lower case, without outer white space and with each inner run
    of it made one space: how names are compared across sources."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def deletion_variants(name: Column, deletions: int) -> Column:
    """Every text left of the start of ``name`` after up to ``deletions`` of its
    characters are gone."""

    def shorter(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = latest = F.array(F.substring(name, 1, VARIANT_CHARS))
    for _ in range(deletions):
        latest = F.array_distinct(F.flatten(F.transform(latest, shorter)))
        found = F.array_union(found, latest)
    return found


def nearest_names(asked: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """``name_text`` of ``asked`` with its ``suggestion`` among the names
    (``name_key``, ``weight``) of ``known`` and their edit ``distance``, after
    both are put in the same spelling.  Equally near names go by greater
    weight, then by code point.  Texts without a name near enough are absent."""
    post = lambda df, name: df.withColumn("spelled", spelling(F.col(name))).withColumn("variant", F.explode(deletion_variants(F.col("spelled"), max_distance)))
    left = post(asked.select("name_text"), "name_text")
    right = post(known.select("name_key", "weight"), "name_key").withColumnRenamed("spelled", "known_spelled")
    # The variants are many times the names that Spark sees the size of; merging
    # keeps it from sending all of them to every task.
    met = left.join(right.hint("merge"), "variant").where(F.abs(F.length("spelled") - F.length("known_spelled")) <= max_distance)
    distance = F.levenshtein("spelled", "known_spelled")
    near = met.select("name_text", "name_key", "weight", distance.alias("distance")).where(F.col("distance") <= max_distance)
    best = F.min(F.struct("distance", (-F.col("weight")).alias("weight"), "name_key")).alias("best")
    return near.groupBy("name_text").agg(best).select("name_text", F.col("best.name_key").alias("suggestion"), "best.distance")


def failed_lookups(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Lower-cased names of ``requests`` that equal no ``name_key`` of ``known``,
    and the requests that hold each, on either side."""
    sides = F.array_distinct(F.array(name_key(F.col("fighter_a")), name_key(F.col("fighter_b"))))
    names = requests.select(F.explode(sides).alias("name_text")).where(spelling(F.col("name_text")) != "")
    counts = names.groupBy("name_text").agg(F.count(F.lit(1)).alias("n_requests"))
    return counts.join(known.select(F.col("name_key").alias("name_text")), "name_text", "left_anti")


def fights_per_name(appearances: DataFrame) -> DataFrame:
    """``name_key`` and ``weight``, the fights it stands in on either side."""
    other = name_key(F.col("opponent"))
    once = appearances.where((F.col("corner") == "red") | (other != F.col("name_key")))
    return once.groupBy("name_key").agg(F.count(F.lit(1)).alias("weight"))
