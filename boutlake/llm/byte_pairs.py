"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is cut by the split pattern; each match is encoded on its own.  A
recursive query holds the tokens of many words as rows of (word, position,
token), joins neighbouring tokens to the merge table, contracts each word's
leftmost pair of the lowest rank, and repeats until no pair can be merged.
Decoding joins tokens to their bytes and puts them together in order.

Spark spreads the texts over tasks; each task has its own in-memory database,
which sees only the words that its worker has not met before.

Defined results: a null or empty text has no tokens and decodes to no bytes.
Special tokens are never made; their names in a text are ordinary text.
Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutlake.llm.common import read, ship_library, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters encoded together, and remembered words per worker.
PIECE = 2_000_000
CACHE_WORDS = 500_000
DATABASE_MEMORY = "300MB"

#: Every step writes the rows of the words that still changed; a word's last
#: step holds its tokens.
ENCODE = """
WITH RECURSIVE tokens(word, position, token, step) AS (
    SELECT word, position, token, 0 FROM bytes
    UNION ALL
    (WITH pairs AS (
        SELECT word, position, token, step, lead(token) OVER w AS next_token, lead(position) OVER w AS next_position
        FROM tokens WINDOW w AS (PARTITION BY word ORDER BY position)
    ), best AS (
        SELECT word, min((merged::BIGINT << 32) | position) AS pair, arg_min(next_position, (merged::BIGINT << 32) | position) AS gone
        FROM pairs JOIN merges ON merges.a = token AND merges.b = next_token
        GROUP BY word
    )
    SELECT word, position, CASE WHEN position = (pair & 4294967295) THEN (pair >> 32)::INT ELSE token END, step + 1
    FROM pairs JOIN best USING (word) WHERE position <> gone)
)
SELECT word, position, token
FROM tokens SEMI JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
ORDER BY word, position
"""

#: The same for long words, whose steps would fill the memory: here a row is
#: replaced under its position, and a token merged into its left neighbour is
#: marked -1.
ENCODE_LONG = """
WITH RECURSIVE tokens(word, position, token) USING KEY (word, position) AS (
    SELECT word, position, token FROM bytes
    UNION
    (WITH live AS (
        SELECT word, position, token FROM recurring.tokens
        WHERE token >= 0 AND word IN (SELECT word FROM tokens)
    ), pairs AS (
        SELECT word, position, token, lead(token) OVER w AS next_token, lead(position) OVER w AS next_position
        FROM live WINDOW w AS (PARTITION BY word ORDER BY position)
    ), best AS (
        SELECT word, min((merged::BIGINT << 32) | position) AS pair, arg_min(next_position, (merged::BIGINT << 32) | position) AS gone
        FROM pairs JOIN merges ON merges.a = token AND merges.b = next_token
        GROUP BY word
    )
    SELECT word, unnest([(pair & 4294967295)::INT, gone]), unnest([(pair >> 32)::INT, -1]) FROM best)
)
SELECT word, position, token FROM tokens WHERE token >= 0 ORDER BY word, position
"""
LONG_WORD = 256

DECODE = """
SELECT word, string_agg(hex(piece), '' ORDER BY position) AS text
FROM ids JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""

# A space before another character always starts a new match, so texts can be
# cut there and the parts between encoded, and remembered, on their own.
_CUT = re.compile(r" (?=\S)")
_loaded: dict[str, Codec] = {}


class Codec:
    """Encodes and decodes with the rank file at ``path``."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        r = self.ranks
        merges = np.array([(r[t[:i]], r[t[i:]], k) for t, k in r.items() for i in range(1, len(t)) if t[:i] in r and t[i:] in r], np.int32)
        self.pattern = regex.compile(PATTERN)
        self.byte_tokens = np.array([r[bytes([i])] for i in range(256)], np.int32)
        self.text = [f"{i}," for i in range(max(r.values()) + 1)]
        # Tokens as decimal text, and the bytes that they decode to.
        self.words: dict[str, tuple[str, bytes]] = {}
        self.parts: dict[str | tuple[str], tuple[str, bytes]] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DATABASE_MEMORY, "temp_directory": tempfile.mkdtemp(prefix="bpe-")})
        self._table("merges", a=merges[:, 0], b=merges[:, 1], merged=merges[:, 2])
        self._table("vocabulary", token=np.array(list(r.values()), np.int32), piece=list(r))

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word, a match of the pattern."""
        out = [[self.ranks[w]] if w in self.ranks else [] for w in words]
        unknown = [i for i, w in enumerate(words) if w not in self.ranks]
        for query, todo in (
            (ENCODE, [i for i in unknown if len(words[i]) <= LONG_WORD]), (ENCODE_LONG, [i for i in unknown if len(words[i]) > LONG_WORD])
        ):
            if todo:
                joined = np.frombuffer(b"".join(words[i] for i in todo), np.uint8)
                self._rows("bytes", [len(words[i]) for i in todo], self.byte_tokens[joined])
                found = self.db.execute(query).fetchnumpy()
                ends = np.searchsorted(found["word"], np.arange(len(todo)), side="right").tolist()
                tokens, at = found["token"].tolist(), 0
                for i, end in zip(todo, ends):
                    out[i], at = tokens[at:end], end
        return out

    def decode(self, sequences: list[list[int]]) -> list[bytes]:
        """Bytes of each sequence of tokens."""
        out = [b""] * len(sequences)
        self._rows("ids", [len(s) for s in sequences], np.array([t for s in sequences for t in s], np.int32))
        found = self.db.execute(DECODE).fetchnumpy()
        for word, text in zip(found["word"].tolist(), found["text"].tolist()):
            out[word] = bytes.fromhex(text)
        return out

    def _rows(self, name: str, lengths: list[int], tokens: np.ndarray) -> None:
        """Make a table of (word, position, token) from tokens laid end to end."""
        n = np.array(lengths, np.int64)
        position = np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n)
        self._table(name, word=np.repeat(np.arange(len(n), dtype=np.int32), n), position=position.astype(np.int32), token=tokens)

    def learn(self, parts: set[str | tuple[str]]) -> None:
        """Encode and decode new parts of texts."""
        split = {p: self.pattern.findall(p[0] if isinstance(p, tuple) else " " + p) for p in parts}
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        new = list({w for ws in split.values() for w in ws} - self.words.keys())
        if new:
            ids = self.encode([w.encode("utf-8", "replace") for w in new])
            text = self.text.__getitem__
            self.words |= {w: ("".join(map(text, s)), d) for w, s, d in zip(new, ids, self.decode(ids))}
        for p, ws in split.items():
            self.parts[p] = self.words[ws[0]] if len(ws) == 1 else self._joined([self.words[w] for w in ws])

    @staticmethod
    def _joined(found: list[tuple[str, bytes]]) -> tuple[str, bytes]:
        tokens, texts = zip(*found) if found else ((), ())
        return "".join(tokens), b"".join(texts)

    def round_trip(self, texts: list[str | None]) -> list[tuple[str, bytes]]:
        """Tokens of each text, as decimal numbers joined by commas, and the
        bytes that they decode to."""
        # A text's first part stands without the space that the others follow.
        cut = [_CUT.split(text or "") for text in texts]
        for parts in cut:
            parts[0] = (parts[0],)
        if len(self.parts) > CACHE_WORDS:
            self.parts.clear()
        new = set().union(*cut) - self.parts.keys()
        if new:
            self.learn(new)
        out = []
        for parts in cut:
            tokens, raw = self._joined([self.parts[p] for p in parts])
            out.append((tokens[:-1], raw))
        return out


def codec(path: str) -> Codec:
    """This worker's codec for a rank file."""
    if path not in _loaded:
        _loaded[path] = Codec(path)
    return _loaded[path]


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` (decimal numbers joined by commas) and ``decoded``
    (the bytes of those ids).  ``ranks`` is the path of a rank file."""
    ship_library(docs.sparkSession)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)
        for batch in batches:
            sizes = batch["text"].map(lambda t: len(t) if t else 0).cumsum() // PIECE
            for _, part in batch.groupby(sizes, sort=False):
                found = own.round_trip(list(part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": [f[0] for f in found], "decoded": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(work, "doc_id bigint, ids string, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its tokens and of
    the text that they decode to."""
    found = encode_and_decode(read(spark, data_dir, "documents"), tokenizer_file(RANKS))
    commas = F.length("ids") - F.length(F.replace("ids", F.lit(","), F.lit("")))
    return found.select(
        "doc_id", F.when(F.col("ids") == "", 0).otherwise(commas + 1).cast("long").alias("n_tokens"),
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
