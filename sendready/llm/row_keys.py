"""Tell rows apart whose doc_id is missing or repeated, so that what is decided on one row never
reaches another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys of repeated rows are sent to all workers, which saves shuffling the texts.
SENT_KEYS = 1_000_000
#: Size of the table that sorts out rows before a shuffle: 2**20 numbers of 64 bits.
FILTER_WORDS = 1 << 20


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_keys(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``key``, made of doc_id and a hash of the text, that no two rows share.

    Of rows that agree on both, one stays: the smallest by its other columns."""
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    other = free_name(docs, "repeated")
    repeated = (keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.col(key).alias(other)).checkpoint())
    n = repeated.count()
    if not n:
        return keyed
    if n <= SENT_KEYS:
        repeated = F.broadcast(repeated)
    again = keyed[key] == F.col(other)
    row = F.struct(*[F.col(f"`{c}`") for c in keyed.columns])
    one_each = keyed.join(repeated, again, "left_semi").groupBy(key).agg(F.min(row).alias("kept")).select("kept.*")
    return keyed.join(repeated, again, "left_anti").unionByName(one_each)


def maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``hash`` is in ``wanted``, and a few others.

    The wanted hashes set bits in a table of at most FILTER_WORDS numbers, small enough to send
    to all workers at any size of the corpus; so rows are sorted out before they are shuffled."""
    word, bit = F.pmod("hash", F.lit(FILTER_WORDS)), F.shiftrightunsigned("hash", 58).cast("int")
    bits = (wanted.groupBy(word.alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")))
    return (rows.join(F.broadcast(bits), word == F.col("word"))
            .where(F.getbit("bits", bit) == 1).drop("word", "bits"))
