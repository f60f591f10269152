"""Exact global running totals and row numbers without a single-partition window.

A window without partitions moves every row into one task.  Here rows are
range-partitioned on the ordering, summed within each range partition, and
shifted by the totals of the partitions before it; the offsets table has one
row per partition, so it is a broadcast of known size.

The range-partitioned rows are checkpointed (in the session's shared
folder) before they are summed: re-evaluating a range exchange may place rows
in other partitions, and both sums must come from one placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutlake.sources.tables import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[Column], amounts: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """``df`` with one column per entry of ``amounts``: the sum of that amount up to
    and including each row in the order ``order``, which must be total (e.g. end
    with a unique key).  Uses the session's shuffle partitions unless told otherwise."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    upto = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ranged.groupBy("_pid").agg(*[F.sum(amount).alias(f"_sum_{i}") for i, amount in enumerate(amounts.values())])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", *[F.coalesce(F.sum(f"_sum_{i}").over(before), F.lit(0)).alias(f"_off_{i}") for i in range(len(amounts))])
    within = ranged.select("*", *[F.sum(amount).over(upto).alias(f"_i_{i}") for i, amount in enumerate(amounts.values())])
    totals = [(F.col(f"_off_{i}") + F.col(f"_i_{i}")).cast("long").alias(name) for i, name in enumerate(amounts)]
    return within.join(F.broadcast(offsets), "_pid").select(*df.columns, *totals)


def running_total(df: DataFrame, order: list[Column], amount: Column, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``, the running total of one ``amount``."""
    return running_totals(df, order, {name: amount}, partitions)


def global_row_number(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "row_number") -> DataFrame:
    """``df`` with a 0-based ``name`` column following ``order`` exactly."""
    return running_total(df, order, F.lit(1), name, partitions).withColumn(name, F.col(name) - 1)
