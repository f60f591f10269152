"""Packing: documents' tokens into fixed windows, online and in bounded space.

Each partition keeps ``OPEN_WINDOWS`` windows open.  A document longer than a
window fills whole windows first; what is left goes to the open window that it
fits best.  If it fits none, the fullest open window is emitted and a new one
takes its place.  The windows still open at the end of each partition are
packed again together, in far fewer partitions.

Defined results: a null or empty text is its end mark alone.  Repeated rows are
packed like any others.  An empty table gives no sequences.  Other columns of
the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library, staged, tokenizer_file
from boutlake.llm.tokens import encoder

WINDOW = 2048
OPEN_WINDOWS = 64
END_OF_TEXT = 1
#: Partitions whose open windows are packed again by one task.
MERGED_PARTITIONS = 32
TOKENIZER = "word_bpe_49k.json"

#: Documents whose texts a task turns into Python objects at a time.
TEXTS_AT_ONCE = 200

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, is_open boolean"
ARROW_TYPES = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
PIECE_SCHEMA = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in PIECES.split(", "))])


class Packer:
    """Packs pieces (doc_id, start, ids, doc_tokens) into windows.  Sizes are
    in tokens; ids are 4 bytes each."""

    def __init__(self, first_id: int, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.next_id, self.window, self.limit = first_id, window, open_windows
        self.open: list[tuple[int, list[tuple]]] = []
        self.ready: list[tuple] = []

    def _emit(self, pieces: list[tuple], is_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            self.ready.append((doc_id, start, n, ids, doc_tokens, self.next_id, offset, is_open))
            offset += n
        self.next_id += 1

    def add(self, piece: tuple) -> None:
        doc_id, start, ids, doc_tokens = piece
        size = 4 * self.window
        at = 0
        while len(ids) - at >= size:
            self._emit([(doc_id, start + at // 4, ids[at : at + size], doc_tokens)])
            at += size
        if at == len(ids):
            return
        piece, n = (doc_id, start + at // 4, ids[at:], doc_tokens), (len(ids) - at) // 4
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + n <= self.window]
        if fits:
            used, i = max(fits)
            pieces = self.open[i][1]
            pieces.append(piece)
            if used + n == self.window:
                self._emit(pieces)
                del self.open[i]
            else:
                self.open[i] = (used + n, pieces)
            return
        if len(self.open) == self.limit:
            i = max(range(self.limit), key=lambda k: self.open[k][0])
            self._emit(self.open.pop(i)[1])
        self.open.append((n, [piece]))

    def finish(self, is_open: bool) -> None:
        for _, pieces in self.open:
            self._emit(pieces, is_open)
        self.open = []

    def take(self) -> pa.RecordBatch:
        rows, self.ready = self.ready, []
        columns = zip(*rows) if rows else [()] * len(PIECE_SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA)


def in_slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[list]]:
    """The columns' values, a few rows at a time: a batch may hold very long
    texts, and as Python objects they need several times their size."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield [part.column(c).to_pylist() for c in columns]


def pack(docs: DataFrame, tokenizer: str, end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of the documents: ``ids`` (little-endian 32-bit), where they
    ``start`` in their document and at which ``offset`` of which sequence they
    lie.  ``tokenizer`` is the path of a tokenizer file."""
    mark = end.to_bytes(4, "little")
    ship_library(docs.sparkSession)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 32)
        for doc_ids, texts in in_slices(batches, "doc_id", "text"):
            for doc_id, ids in zip(doc_ids, encode.encode_all(texts)):
                ids += mark
                packer.add((doc_id, 0, ids, len(ids) // 4))
            yield packer.take()
        packer.finish(is_open=True)
        yield packer.take()

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer((1 << 62) + (TaskContext.get().partitionId() << 32))
        for columns in in_slices(batches, "doc_id", "start", "ids", "doc_tokens"):
            for piece in zip(*columns):
                packer.add(piece)
            yield packer.take()
        packer.finish(is_open=False)
        yield packer.take()

    first = staged(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(first_pass, PIECES), "packed")
    left = first.filter("is_open")
    tasks = left.select(F.count_distinct(F.shiftright("sequence_id", 32))).first()[0]
    again = left.repartition(max(1, tasks // MERGED_PARTITIONS)).mapInArrow(second_pass, PIECES)
    # Written once, since packing anew after a lost task could place pieces otherwise.
    return first.filter("NOT is_open").union(staged(again, "packed_again")).drop("is_open")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its ids."""
    return digest(pack(read(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)))


def digest(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
