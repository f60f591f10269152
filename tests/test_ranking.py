"""Exact global row numbers over range partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from boutlake.operators.ranking import global_row_number


def test_row_numbers_follow_the_order_with_heavy_ties(spark):
    # Many repeated keys, spread over more partitions than distinct keys.
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 11).alias("v"), "id")
    r = global_row_number(df, [F.col("g"), F.col("v")], partitions=32, name="r")
    rows = r.select("g", "v", "r").collect()
    ranks = sorted(x.r for x in rows)
    assert ranks == list(range(20000))
    by_rank = [(x.g, x.v) for x in sorted(rows, key=lambda x: x.r)]
    assert by_rank == sorted(by_rank)
