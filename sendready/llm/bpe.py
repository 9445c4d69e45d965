"""Encode texts with a byte-level BPE tokenizer, encoding passages that texts share only once.

A rolling hash over the characters cuts every text where its value hits zero in ten bits, so
equal passages are cut alike wherever they stand.  Each worker keeps the tokens of the chunks
it has met and encodes new ones only.  The tokens around a cut are then repaired: the stretch
between the nearest places where a token must begin, on both sides, is encoded as one piece.
The result equals encoding the text as a whole.  No step shuffles or gathers texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sendready.llm.words import text_or_empty

#: How a text splits into words before merging: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token always begins at a space between an ASCII letter, comma or full stop and a letter.
SAFE_CUT = re.compile(r"(?<=[A-Za-z,.]) (?=[A-Za-z])")
WINDOW_STEPS = 4  # a hash covers 2**4 characters
CHUNK_BITS = 10  # chunks have about 2**10 characters
ROWS_AT_ONCE = 500
CACHED_CHARS = 8_000_000  # characters of chunks that a worker keeps tokens for


def chunk_cuts(text: str) -> list[int]:
    """Offsets at which a text is cut, each decided by the 16 characters before it."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    factor = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
    for step in range(WINDOW_STEPS):
        if len(codes) <= 1 << step:
            return []
        codes = codes[: -(1 << step)] * factor + codes[1 << step:]
        factor = factor * factor
    hits = np.flatnonzero(codes * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - CHUNK_BITS) == 0)
    return (hits + (1 << WINDOW_STEPS)).tolist()


def split_for_reuse(text: str) -> list[tuple[str, bool]]:
    """Cut a text into pieces that encode independently: (piece, whether it is a chunk's core).
    The other pieces span the joins between chunks."""
    pieces, join_from = [], 0
    start = 0
    for end in [*chunk_cuts(text), len(text)]:
        first = SAFE_CUT.search(text, start + 1, end)
        if first:
            last = first.start()
            at = text.rfind(" ", last + 1, end)
            while at > last and not SAFE_CUT.match(text, at):
                at = text.rfind(" ", last + 1, at)
            last = max(at, last)
            if last > first.start():
                pieces += [(text[join_from:first.start()], False), (text[first.start():last], True)]
                join_from = last
        start = end
    return [*pieces, (text[join_from:], False)]


class ChunkEncoder:
    """A worker's tokenizer with the tokens of the chunks it has met."""

    def __init__(self, ranks: bytes, special: dict[str, int]):
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokenizer = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)
        self.known: dict[str, np.ndarray] = {}
        self.chars = 0

    def _tokens(self, piece: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(piece, allowed_special="all"), dtype=np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written out in it count as such."""
        out = []
        for piece, shared in split_for_reuse(text):
            if not shared:
                out.append(self._tokens(piece))
                continue
            tokens = self.known.get(piece)
            if tokens is None:
                if self.chars > CACHED_CHARS:
                    self.known, self.chars = {}, 0
                tokens = self.known[piece] = self._tokens(piece)
                self.chars += len(piece)
            out.append(tokens)
        return np.concatenate(out)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist())


def _shipped(spark: SparkSession, ranks_file: str):
    # Texts and their tokens are large rows: fewer of them at once keep a worker's memory small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(spark: SparkSession, ranks_file: str, special: dict[str, int]):
    """A column function: text to its token ids.  The file of base64 tokens and ranks has a fixed size;
    the caller's process reads it once and sends it to the workers."""
    model = _shipped(spark, ranks_file)

    @pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worker = ChunkEncoder(model.value, special)
        for texts in batches:
            yield pd.Series([worker.encode(t) for t in texts], dtype=object)
    return lambda text: encode(text_or_empty(text))


def decoder(spark: SparkSession, ranks_file: str, special: dict[str, int]):
    """A column function: token ids to text, special tokens written out."""
    model = _shipped(spark, ranks_file)

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worker = ChunkEncoder(model.value, special)
        for ids in batches:
            yield pd.Series([worker.decode(np.asarray(x)) for x in ids], dtype=object)
    return decode


def encode_texts(docs: DataFrame, ranks_file: str, special: dict[str, int]) -> DataFrame:
    """``doc_id``, ``tokens`` (ids of the whole text) and ``decoded`` (the text they give back)
    for every row.  A missing text has no tokens; repeated rows each get theirs."""
    spark = docs.sparkSession
    tokens = docs.select("doc_id", encoder(spark, ranks_file, special)(F.col("text")).alias("tokens"))
    return tokens.select("doc_id", "tokens", decoder(spark, ranks_file, special)(F.col("tokens")).alias("decoded"))
