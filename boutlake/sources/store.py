"""The fights and features tables as Parquet datasets.

History (settled fights) and upcoming fights are separate datasets, so a
card refresh rewrites only the small upcoming one and never touches history.
``fights`` is their union; an upcoming row whose key is already held by a
settled fight is hidden.

Writes are whole-dataset appends or overwrites of folders that are not being
read by the same plan: new rows are always staged to their own folder first
and only then moved into place by a second write.  Overwrites are not
atomic, so one writer per store is assumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.sources.tables import path_exists


class FightStore:
    """Parquet layout of the fights and features tables under ``root``.  Stores
    that differ in their upcoming fights only can share the settled ones of the
    store at ``history_root``."""

    def __init__(self, spark: SparkSession, root: str, history_root: str | None = None):
        self.spark = spark
        self.root = root
        self.history_root = history_root or root

    def path(self, name: str) -> str:
        return os.path.join(self.history_root if name == "history" else self.root, name)

    def exists(self, name: str) -> bool:
        """Whether a finished write left the dataset.  One that was stopped
        half-way counts as absent, and the job that repeats it writes it anew."""
        return path_exists(self.spark, os.path.join(self.path(name), "_SUCCESS"))

    def read(self, name: str) -> DataFrame | None:
        if not self.exists(name):
            return None
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def history(self) -> DataFrame | None:
        return self.read("history")

    def upcoming(self) -> DataFrame | None:
        return self.read("upcoming")

    def fights(self) -> DataFrame:
        """Settled history plus upcoming rows whose key history lacks."""
        hist = self.history()
        up = self.upcoming()
        if hist is None and up is None:
            raise ValueError(f"no fights table under {self.root}")
        if up is None:
            return hist
        if hist is None:
            return up
        visible = without_settled(up, hist)
        return hist.unionByName(visible, allowMissingColumns=True)


def without_settled(upcoming: DataFrame, settled: DataFrame) -> DataFrame:
    """The rows of ``upcoming`` whose key no row of ``settled`` holds.  The few
    upcoming keys go to the settled fights, never the other way round."""
    held = settled.select("fight_id").join(F.broadcast(upcoming.select("fight_id")), "fight_id", "left_semi")
    return upcoming.join(held, "fight_id", "left_anti")


def stage(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return the written rows.  This cuts the
    lineage: later steps read the files, not the plan that made them, so a
    lost executor re-reads files instead of recomputing upstream jobs."""
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def report_run(spark: SparkSession, root: str, job: str, rows: int) -> None:
    """Note below ``root`` how many rows a run of ``job`` wrote.  The notes are a
    table of their own, ``run_reports``: job, rows, finished_at."""
    note = spark.range(1).select(F.lit(job).alias("job"), F.lit(rows).cast("long").alias("rows"), F.current_timestamp().alias("finished_at"))
    note.coalesce(1).write.mode("append").parquet(os.path.join(root, "run_reports"))


def count_rows(df: DataFrame) -> int:
    """Number of rows, as one aggregate."""
    return int(df.agg(F.count(F.lit(1))).first()[0])
