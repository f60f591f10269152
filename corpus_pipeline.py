"""Prepares a text corpus for training: filters, de-duplicates, scrubs and packs it.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``,
where ``docs`` is what the step before it kept, and returns the documents it
keeps with their columns unchanged; the last step returns packed sequences.
Every step's result is written to the shared folder and read back, so a lost
executor repeats one step's tasks, never the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boutlake.llm.common import read, staged, tokenizer_file
from boutlake.llm.language import keep_identified
from boutlake.llm.packing import TOKENIZER, digest, pack
from boutlake.llm.quality import keep_good_documents
from boutlake.llm.secrets import redact
from boutlake.llm.simhash import keep_one_per_group


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_per_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of the documents' tokens, placed in training sequences."""
    return digest(pack(docs, tokenizer_file(TOKENIZER)))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("secret scans", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = staged(step(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
