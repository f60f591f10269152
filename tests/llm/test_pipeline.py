"""The whole preparation of a corpus, over rows that are odd in every way."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from boutlake.llm import packing

WORDS = "the quick brown fox jumps over a lazy dog while seven calm herons watch from their cold green river bank at dawn".split()


def prose(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_clean_documents_come_through_once_and_without_secrets(spark, tmp_path):
    from tokenizers import Tokenizer

    key = "AKIA" + "Q3XZ7PLM2KD9WT4B"  # made up for this test
    texts = [(i, prose(i)) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "word"), (103, prose(3)), (3, prose(3)), (None, prose(500)), (None, prose(500)), (104, f"{prose(501)} {key}"), (105, prose(502, 5000))]
    rows = [(i, t, None, None, 1, "x", "y") for i, t in texts + odd]
    schema = "doc_id bigint, text string, lang string, source string, key int, row string, places string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted({r["doc_id"] for r in pieces if r["doc_id"] is not None})
    assert kept == [*range(60), 104, 105] and any(r["doc_id"] is None for r in pieces)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = lambda text: np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
    found = {r["doc_id"]: r["ids_crc32"] for r in pieces if r["start"] == 0 and r["length"] == r["doc_tokens"]}
    assert found[7] == zlib.crc32(ids(prose(7))) and found[104] == zlib.crc32(ids(f"{prose(501)} [SECRET]"))


def test_an_empty_corpus_gives_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
