"""Document fingerprints by winnowing, and how alike two texts are by them.

Every run of ``gram`` words is hashed; of every ``window`` neighbouring hashes the smallest is
chosen, the rightmost if several are.  Two texts that share gram + window - 1 words in a row
always share a chosen hash.  Chosen hashes keep their word position.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendready.llm.words import WORD, text_or_empty

GRAM = 5
WINDOW_DOUBLINGS = 4  # windows of 2**4 hashes
#: A chosen value holds 40 bits of hash above 23 bits of position, counted down.
PLACES = 1 << 23
#: A table of fewer groups, a few numbers each, is sent to all workers; a larger one is joined.
GROUPS_TO_SEND = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _tail(values: Column, skipped: Column | int) -> Column:
    """All but the first ``skipped`` elements."""
    return F.slice(values, F.lit(1) + skipped, F.greatest(F.size(values) - skipped, F.lit(0)))


def _head(values: Column, n: Column) -> Column:
    return F.slice(values, F.lit(1), n)


def _grams(hashes: Column) -> Column:
    """Per run of words, its hash and, counted down, its position in one number.  Fewer words
    than a run make one run; no words make none."""
    runs = reduce(lambda a, i: F.zip_with(a, _tail(hashes, i), lambda x, y: F.xxhash64(x, y)), range(1, GRAM), hashes)
    whole = F.greatest(F.size(hashes) - (GRAM - 1), F.least(F.size(hashes), F.lit(1)))
    return F.transform(_head(runs, whole), lambda h, i: (
        F.shiftleft(F.shiftrightunsigned(h, 24), 23) + (PLACES - 1 - i % PLACES).cast("long")))


def _smaller(apart: int) -> Callable[[Column], Column]:
    """The smaller of each value and the one ``apart`` places on (fewer, if there are fewer)."""
    def smaller(values: Column) -> Column:
        gap = F.least(F.lit(apart), F.greatest(F.size(values) - 1, F.lit(0)))
        return _head(F.zip_with(values, _tail(values, gap), lambda x, y: F.least(x, y)), F.size(values) - gap)
    return smaller


def fingerprint(text: Column) -> Column:
    """Chosen values of a text in order of position; empty without words.  Decode them with
    ``chosen_hashes`` and ``chosen_places``."""
    words = F.regexp_extract_all(text_or_empty(text), F.lit(WORD), F.lit(0))
    chosen = _let(F.transform(words, lambda w: F.xxhash64(w)), _grams)
    for step in range(WINDOW_DOUBLINGS):
        chosen = _let(chosen, _smaller(1 << step))
    return F.array_distinct(chosen)


def chosen_hashes(prints: Column) -> Column:
    return F.array_distinct(F.transform(prints, lambda v: F.shiftright(v, 23)))


def chosen_places(prints: Column) -> Column:
    """Position of each chosen run, in words from 0."""
    return F.transform(prints, lambda v: PLACES - 1 - F.pmod(v, F.lit(PLACES)))


def likeness(a: Column, b: Column) -> Column:
    """Share of chosen hashes that two fingerprints have in common, 0 to 1; two empty ones: 1."""
    def share(hashes: Column) -> Column:
        both = F.size(F.array_intersect(hashes["a"], hashes["b"]))
        either = F.size(hashes["a"]) + F.size(hashes["b"]) - both
        return F.when(either == 0, 1.0).otherwise(both / either)
    return _let(F.struct(chosen_hashes(a).alias("a"), chosen_hashes(b).alias("b")), share)


def with_next_document(docs: DataFrame, docs_per_group: int = 400) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next smaller doc_id, for the
    smallest that of the largest.

    Ids are cut into equal ranges of about ``docs_per_group`` rows.  Each range also gets the
    largest document of the nearest range below, so every row finds its neighbour in its own
    range and texts are shuffled once.  Equal ids follow each other by text; a missing id comes last."""
    docs = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, n // docs_per_group)))
    low = low or 0
    group = F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)).cast("long")
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").desc()]
    tops = docs.select(group.alias("group"), "doc_id").groupBy("group").agg(F.max("doc_id").alias("top"))
    above = F.coalesce(F.lead("group").over(Window.orderBy("group")), F.min("group").over(Window.partitionBy()))
    tops = tops.select(F.col("group").alias("own"), "top", above.alias("above"))
    if n // docs_per_group < GROUPS_TO_SEND:
        tops = F.broadcast(tops)
    rows = docs.withColumn("own", group).join(tops, "own")
    is_top = F.col("doc_id").eqNullSafe(F.col("top"))
    groups = F.when(is_top, F.array(F.struct(F.col("own").alias("group"), F.lit(False).alias("guest")),
                                    F.struct(F.col("above").alias("group"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(F.col("own").alias("group"), F.lit(False).alias("guest"))))
    placed = rows.select("doc_id", "text", F.explode(groups).alias("at")).select("doc_id", "text", "at.*")
    following = F.lead("text").over(Window.partitionBy("group").orderBy("guest", *order))
    return placed.withColumn("next_text", following).where(~F.col("guest")).select("doc_id", "text", "next_text")
