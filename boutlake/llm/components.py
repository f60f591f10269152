"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutlake.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is joined to, directly
    or through others) for every node of ``edges`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller ones.  Chains halve in
    length each time, so the number of steps grows with the logarithm of the
    longest chain.  Each step's edges are written to the shared folder."""
    edges = staged(
        edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).filter("a != b").distinct(), "component_edges"
    )
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        larger = staged(larger, "component_edges")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        after = staged(smaller.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "component_edges")
        # Finished when every node has one edge, to a node that has none.
        forks = after.groupBy("a").agg(F.count("b").alias("n")).filter("n > 1").select("a")
        chains = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a")
        left = forks.union(chains).limit(1).count()
        if left == 0:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        edges = after
