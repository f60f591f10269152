"""Pairs of periods that overlap, without comparing all with all.

Time is cut into halves again and again, down to single seconds.  Any period is
the union of a few such blocks, at most two of each size, and any moment lies in
one block of each size.  Two periods overlap exactly when the later one's start
lies in the earlier one, so periods are posted under their blocks, starts under
all blocks that hold them, and an equi-join finds each pair once.  A period gives
at most ``2 * LEVELS`` rows however long it lasts, and periods meet only if they
do overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of block, from 1 second to 2^31 seconds (68 years).
LEVELS = 32


def blocks_of(start: Column, end: Column) -> Column:
    """The largest blocks that together make up the seconds ``start`` to ``end``."""

    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        first, past = F.ceil(start / size), F.floor((end + 1) / size)
        block = lambda number: F.struct(level.alias("level"), number.cast("long").alias("number"))
        left = F.when((first < past) & (first % 2 != 0), block(first))
        right = F.when((first < past) & (past % 2 != 0), block(past - 1))
        return F.array_compact(F.array(left, right))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), at))


def blocks_holding(moment: Column) -> Column:
    """The block of every size that holds a second."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda k: F.struct(k.alias("level"), F.call_function("shiftright", moment, k).alias("number")))


def overlapping_pairs(periods: DataFrame, start: str, end: str, key: str) -> DataFrame:
    """Pairs of rows of ``periods`` with different ``key`` that share a moment,
    both ends included: structs ``earlier`` and ``later``, each pair once.
    ``start`` and ``end`` are times in whole seconds."""
    row = F.struct(*periods.columns)
    seconds = lambda c: F.unix_seconds(F.col(c))
    covering = periods.select(F.explode(blocks_of(seconds(start), seconds(end))).alias("block"), row.alias("earlier"))
    starting = periods.select(F.explode(blocks_holding(seconds(start))).alias("block"), row.alias("later"))
    a, b = F.col("earlier"), F.col("later")
    # Of two that start together, each lies in the other; the smaller key leads.
    once = (a[key] != b[key]) & ((a[start] < b[start]) | (a[key] < b[key]))
    # The posted rows are many times the periods that Spark sees the size of;
    # merging keeps it from sending all of them to every task.
    return covering.join(starting.hint("merge"), "block").where(once).select("earlier", "later")
