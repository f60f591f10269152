"""Readers for the engine's raw inputs and helpers for the places it writes to.

Raw inputs are Parquet tables, one folder of tables per dataset:

* ``fight_history_raw`` -- the historical results export, every cell as text;
* ``odds_snapshots``   -- saved bookmaker payloads, one row per event per fetch;
* ``captured_pages``   -- captured web pages ``(url, html, fetched_at)``;
* ``matchup_requests`` -- a log of requests to score one fighter against another.

Jobs that write (features, current odds, exports, streams) write below a
workspace in the cluster's shared checkpoint folder, named by the session
setting ``spark.checkpoint.dir``; on a cluster they never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = ("fight_history_raw", "odds_snapshots", "captured_pages", "matchup_requests")


# Explicit nested schema of the odds archive: events -> bookmakers -> markets
# -> outcomes.  Reading with it (rather than inferring) keeps every job's
# types fixed even when a day's files lack a field.
OUTCOME = T.StructType([T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType())])
MARKET = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("outcomes", T.ArrayType(OUTCOME)),
    ]
)
BOOKMAKER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("markets", T.ArrayType(MARKET)),
    ]
)
ODDS_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("sport_key", T.StringType()),
        T.StructField("sport_title", T.StringType()),
        T.StructField("commence_time", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("bookmakers", T.ArrayType(BOOKMAKER)),
    ]
)

SCHEMAS = {"odds_snapshots": ODDS_SNAPSHOT_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, in the layout Spark's scan gives it.  Column pruning
    and filters reach the Parquet scan because callers select and filter on the
    returned DataFrame lazily."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  A session on one machine may leave it
    unset and gets a fresh temporary folder; on a cluster that is an error,
    since other executors would not see a local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if context.applicationId not in _local_dirs:
        _local_dirs[context.applicationId] = tempfile.mkdtemp(prefix="boutlake-")
    return _local_dirs[context.applicationId]


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder.  Each run
    gets its own folder, so concurrent or repeated runs never clash."""
    return os.path.join(shared_dir(spark), "boutlake", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder of the session."""
    d = os.path.join(shared_dir(spark), "boutlake", "_rdd_checkpoints")
    spark.sparkContext.setCheckpointDir(d)
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
