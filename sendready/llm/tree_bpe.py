"""Byte-level BPE by tree reduction: halves are encoded apart, then joined.

A text is cut in the middle, whatever stands there, and so are its halves, down to short
leaves.  Joining two neighbours encodes only a window around the cut anew.  The window grows
until both its ends lie where the tokenizer always starts a new word: tokens beyond such a
place don't depend on what stands on its other side.  So the joined tokens are those of the
whole text.  Decoding puts the bytes of both halves together, up the same tree.

Tokens are kept as they go into training files: unsigned 32-bit whole numbers, lowest byte first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sendready.llm.words import text_or_empty

#: How a text splits into words before merging: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word always ends where white space follows something else.
WORD_END = re.compile(r"(?<=\S)(?=[ \t\r\n])")
LEAF_CHARS, LEAF_TOKENS = 1 << 13, 1 << 13
WINDOW = 32  # characters on each side of a cut, to begin with
TOKEN = np.dtype("<u4")


class TreeCoder:
    def __init__(self, ranks: bytes, leaf: int = LEAF_CHARS):
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokenizer = tiktoken.Encoding("tree", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.leaf = leaf

    def _tokens(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_ordinary(text), dtype=TOKEN)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self._tokens(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of a text from those of its parts before and after ``cut``."""
        width, start, end = WINDOW, None, None
        while start is None or end is None:
            low, high = max(0, cut - width), min(len(text), cut + width)
            if start is None:
                ends = [m.start() for m in WORD_END.finditer(text, low, cut + 1) if m.start() <= cut]
                start = ends[-1] if ends else 0 if low == 0 else None
            if end is None:
                found = WORD_END.search(text, cut, high)
                end = found.start() if found else len(text) if high == len(text) else None
            width *= 2
        gone = len(self._tokens(text[start:cut])), len(self._tokens(text[cut:end]))
        return np.concatenate([left[:len(left) - gone[0]], self._tokens(text[start:end]), right[gone[1]:]])

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return self.tokenizer.decode_bytes(tokens.tolist())
        cut = len(tokens) // 2
        return self.decode(tokens[:cut]) + self.decode(tokens[cut:])


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> TreeCoder:
    """A worker process builds its tokenizer once, not once a task."""
    return TreeCoder(ranks)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``tokens`` of the whole text and ``decoded``, the bytes that they stand for, for
    every row of (doc_id, text).  A missing text has no tokens; repeated rows each get theirs.
    Names of special tokens in a text are ordinary text.

    ``ranks_file`` lists base64 tokens with their ranks; the caller's process reads it once and
    sends it, a fixed size, to the workers."""
    spark: SparkSession = docs.sparkSession
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @pandas_udf("tokens binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(ranks.value)
        for texts in batches:
            tokens = [coder.encode(t) for t in texts]
            yield pd.DataFrame({"tokens": [t.tobytes() for t in tokens], "decoded": [coder.decode(t) for t in tokens]}, dtype=object)
    return docs.select("doc_id", code(text_or_empty(F.col("text"))).alias("coded")).select("doc_id", "coded.tokens", "coded.decoded")


def token_count(tokens: Column) -> Column:
    return (F.octet_length(tokens) / TOKEN.itemsize).cast("long")
