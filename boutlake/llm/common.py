"""What the operators share: staged tables, word splitting and safe column handling."""

from __future__ import annotations

import os
import shutil
import tempfile

import boutlake
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boutlake.sources.tables import new_workspace, table_path

#: A word is a run of characters other than these six ASCII white spaces.
WHITE_SPACE = r"[\x20\x09-\x0D]"


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the Python workers, once per application, so that
    they need no installed copy.  Call it before running Python in tasks."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = os.path.dirname(boutlake.__file__)
        archive = os.path.join(tempfile.mkdtemp(prefix="boutlake-"), "boutlake")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(application)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder, in the layout Spark's scan gives it."""
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and return the
    written rows.  Later steps read the files, so a lost executor costs a
    re-read and every step sees the same rows."""
    folder = new_workspace(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+")
    return F.filter(parts, lambda w: w != "")


def boxed(df: DataFrame, *extra: Column) -> DataFrame:
    """``df`` with its row kept whole in one column ``row``, beside ``extra``
    columns.  Work columns then never clash with columns of the input;
    ``select("row.*")`` gives the input back."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *extra)


def id_hash_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``divisor``: a fixed split of the
    documents into held-out and learning rows (null for a null id)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def hashed_sample(df: DataFrame, label: str, key: list[str], per_label: int) -> DataFrame:
    """At most ``per_label`` distinct rows (columns ``label`` and ``key``) for
    every value of ``label``, those with the lowest key hash.  Hashes above a
    limit that leaves about twice as many are dropped before rows of one label
    meet, so a label that most rows carry is no load on one task."""
    rows = df.select(label, *key).distinct().withColumn("_hash", F.xxhash64(*key))
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_size")).withColumnRenamed(label, "_label")
    share = F.pmod(F.col("_hash"), F.lit(1 << 40)) / (1 << 40)
    near = rows.join(sizes, F.col(label).eqNullSafe(F.col("_label"))).filter(share * F.col("_size") <= 2 * per_label + 50)
    first = Window.partitionBy(label).orderBy(share, *key)
    return near.withColumn("_place", F.row_number().over(first)).filter(F.col("_place") <= per_label).select(label, *key)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
