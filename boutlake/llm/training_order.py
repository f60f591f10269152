"""Training-order materialisation: token sequences in shuffled order, in binary shards.

Documents become one stream of token ids per partition, cut into sequences of
equal length.  A keyed Feistel permutation gives every sequence its global slot:
a bijection of the slots onto themselves that needs no table, so any worker can
compute any slot.  It permutes a power of four; numbers that land beyond the
last slot are permuted again until they land inside (cycle-walking).

A shard holds a fixed range of slots in order, one record per sequence.  All
records have the same size, so slot ``s`` is record ``s % per_shard`` of shard
``s // per_shard``, and a reader can resume at any slot with one seek.  Records
are ``2 * length`` bytes of little-endian 16-bit ids and a line feed, written
by Spark's own committed writer, so a retried task never leaves half a shard.

Defined results: a null or empty text is its end mark alone.  The last sequence
of each partition is filled up with end marks.  Repeated rows are written like any
others.  An empty table gives no shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library, staged, tokenizer_file
from boutlake.llm.tokens import encoder
from boutlake.sources.tables import new_workspace

LENGTH = 2048
#: Sequences in a shard: 16 MiB of ids.
PER_SHARD = 4096
KEY = 20240601
ROUNDS = 4
END_OF_TEXT = 1
TOKENIZER = "word_bpe_49k.json"
#: How waiting sequences are compressed: as small as by zlib, in a third of the time.
CODEC, LEVEL = "zstd", 3


def permute(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The slot, below ``total``, of every number below ``total``."""
    half = max(1, (max(1, total - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def mixed(x: np.ndarray, step: int) -> np.ndarray:
        # Multiply and fold: every bit of the half and the key reaches the low bits.
        x = (x + np.uint64((key * (2 * step + 1) + step) & (2**64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))

    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for step in range(ROUNDS):
            left, right = right, left ^ (mixed(right, step) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` ids: their place (``part``, ``n``), the ids
    (compressed), the documents they come from and where in the first it starts."""
    ship_library(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, size = encoder(tokenizer), TaskContext.get().partitionId(), 2 * length
        end, packed = np.array([END_OF_TEXT], "<u2").tobytes(), pa.Codec(CODEC, compression_level=LEVEL).compress
        stream, spans, n, rows = bytearray(), [], 0, []  # spans: document, its bytes so far, bytes here

        def take(tokens: int) -> None:
            nonlocal n
            ids = bytes(stream[:size])
            rows.append((part, n, packed(ids, asbytes=True), zlib.crc32(ids), tokens, [d for d, _, _ in spans], spans[0][1] // 2))
            del stream[:size]
            n += 1

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                for doc_id, found in zip(some["doc_id"], encode.encode_all(some["text"])):
                    ids = np.frombuffer(found, "<u4").astype("<u2").tobytes() + end
                    doc_id, used = None if pd.isna(doc_id) else int(doc_id), 0
                    while used < len(ids):
                        here = min(size - len(stream), len(ids) - used)
                        stream += ids[used : used + here]
                        spans.append((doc_id, used, here))
                        used += here
                        if len(stream) == size:
                            take(length)
                            spans = []
                yield pd.DataFrame(rows, columns=names)
                rows.clear()
        if stream:
            tokens = len(stream) // 2
            stream += end * (length - tokens)
            take(tokens)
            yield pd.DataFrame(rows, columns=names)

    schema = "part int, n bigint, ids binary, ids_crc32 bigint, tokens int, doc_ids array<bigint>, start bigint"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def materialise(docs: DataFrame, tokenizer: str, folder: str, length: int = LENGTH, per_shard: int = PER_SHARD, key: int = KEY) -> DataFrame:
    """Write the shards to ``folder`` and return one row per sequence: its
    ``slot``, ``shard``, ``record``, ``tokens``, documents and checksum."""
    made = staged(sequences(docs, tokenizer, length), "token_sequences")
    # One row per partition: how many sequences stand before it.
    counts = {r["part"]: r["count"] for r in made.groupBy("part").count().collect()}
    total, before = 0, {}
    for part in sorted(counts):
        before[part] = total
        total += counts[part]

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(permute(part.map(before).to_numpy(np.int64) + n.to_numpy(np.int64), total, key))

    @F.pandas_udf("binary")
    def unpacked(ids: pd.Series) -> pd.Series:
        return ids.map(lambda packed: pa.decompress(packed, 2 * length, CODEC, asbytes=True))

    placed = made.withColumn("slot", slot("part", "n")).withColumn("shard", F.expr(f"slot div {per_shard}"))
    if total:
        shards = placed.select("shard", "slot", "ids").repartitionByRange(-(-total // per_shard), "shard").sortWithinPartitions("shard", "slot")
        shards.select("shard", unpacked("ids").cast("string").alias("record")).write.partitionBy("shard").text(folder)
    return placed.select("slot", "shard", (F.col("slot") % per_shard).alias("record"), "tokens", "doc_ids", "start", "ids_crc32")


def read_shard(path: str, first: int = 0, length: int = LENGTH) -> Iterator[np.ndarray]:
    """Sequences of a shard file, from record ``first`` on."""
    with open(path, "rb") as f:
        f.seek(first * (2 * length + 1))
        while record := f.read(2 * length + 1):
            yield np.frombuffer(record[:-1], "<u2")


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every training sequence made of the documents."""
    folder = new_workspace(spark, "training_order")
    return materialise(read(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), folder)
