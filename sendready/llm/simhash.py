"""Near-duplicate documents by SimHash: 64-bit fingerprints linked within a few differing bits.

Fingerprints are cut into two more blocks than the allowed number of differing bits, so two
linked ones agree on at least two whole blocks.  For every pair of blocks, the fingerprints
that agree on both form a binary trie, and the trie is joined with itself: pairs of nodes are
walked down together, their differing bits add up, and a pair is dropped once it exceeds the
allowance or when everything below it is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sendready.llm.grouping import whole_groups
from sendready.llm.row_keys import free_name, with_row_keys
from sendready.llm.words import text_or_empty
from sendready.operators.components import connected_components

BITS = 64
PAIRS_AT_ONCE = 1 << 19


def fingerprint_text(text: str, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles, repeats included."""
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - words_per_shingle + 1)
    last = ends[words_per_shingle - 1:] if len(words) >= words_per_shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def simhash(text: Column, words_per_shingle: int) -> Column:
    """Fingerprint of a text; 0 for a missing text or one without words."""
    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, words_per_shingle) for t in texts], dtype="int64")
    return fingerprints(text_or_empty(text))


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; every entry of ``parent`` ends at its set's smallest."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def trie_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints sorted by group, then as unsigned numbers, the place of the first
    fingerprint that each is linked to, directly or through others of its group."""
    n = len(prints)
    parent = np.arange(n)

    def link(a: np.ndarray, b: np.ndarray) -> None:
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        _union(parent, a[near], b[near])

    new_group = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(new_group, n))
    first = np.repeat(new_group, sizes)
    for eighth in range(8):  # links to a few members join most of a large group early
        link(np.arange(n), first + np.repeat(sizes, sizes) * eighth // 8)
    new_group, sizes = new_group[sizes > 1], sizes[sizes > 1]
    todo = [(0, np.column_stack([new_group, new_group + sizes, new_group, new_group + sizes, 0 * sizes]))]
    ones = {}
    while todo:
        level, pairs = todo.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            todo += [(level, pairs[half:]), (level, pairs[:half])]
            continue
        change = np.concatenate([[0], np.cumsum(parent[1:] != parent[:-1])])
        a, a_end, b, b_end, bits = pairs.T
        linked = ((change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1]) & (parent[a] == parent[b]))
        leaves = (a_end - a == 1) & (b_end - b == 1)
        link(a[leaves & ~linked], b[leaves & ~linked])
        a, a_end, b, b_end, bits = pairs[~linked & ~leaves].T
        if not len(a) or level == BITS:
            continue
        if level not in ones:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        count = ones[level]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        own = a == b
        children = np.concatenate([
            np.column_stack([a, a_mid, b, b_mid, bits]), np.column_stack([a_mid, a_end, b_mid, b_end, bits]),
            np.column_stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.column_stack([a_mid, a_end, b, b_mid, bits + 1])[~own]])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= max_bits)
        todo.append((level + 1, children[alive]))
    return parent


def _block_keys(prints: Column, max_bits: int) -> Column:
    """The pairs of blocks of a fingerprint: array of (which pair, the bits of both)."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [(x | y) - (1 << BITS) if (x | y) >> (BITS - 1) else x | y for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), prints.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def _link_groups(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within every group of rows that agree on a pair of blocks."""
    for rows in whole_groups(batches, ["pair", "bits"]):
        keys = rows[["pair", "bits"]].to_numpy()
        groups = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]).any(axis=1)]))
        prints = rows["print"].to_numpy().view(np.uint64)
        order = np.lexsort([prints, groups])
        prints = prints[order]
        parent = trie_links(groups[order], prints, max_bits)
        other = parent != np.arange(len(rows))
        yield pd.DataFrame({"a": prints[other].view(np.int64), "b": prints[parent[other]].view(np.int64)})


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` within ``max_bits`` bits."""
    keyed = (prints.select("print", F.explode(_block_keys(F.col("print"), max_bits)).alias("k"))
             .select("k.pair", "k.bits", "print")
             .repartition("pair", "bits").sortWithinPartitions("pair", "bits"))
    return keyed.mapInPandas(lambda it: _link_groups(it, max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of (doc_id, text).

    The component is the smallest doc_id that links of at most ``max_bits`` differing bits
    reach, the row's own included.  Missing texts and texts without words have fingerprint 0.
    A missing doc_id never names a component unless no member has one.  Repeated rows share
    their component."""
    rows = docs.select("doc_id", simhash(F.col("text"), words_per_shingle).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(linked_fingerprints(prints, max_bits))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(names, "root").select("print", "component_id"), "print")
            .select("doc_id", F.col("print").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate of smaller doc_id in their
    group; all columns stay.  Every row is judged on its own: one with a doc_id is kept before
    those without, and rows that share a doc_id are ordered by a hash of their text."""
    row, other = free_name(docs, "row"), free_name(docs, "extra")
    keyed = with_row_keys(docs, row)
    key = F.struct(F.col(f"{row}.doc_id").isNull().alias("no_id"), F.col(row).alias("row"))
    groups = near_duplicate_groups(keyed.select(key.alias("doc_id"), "text"), words_per_shingle, max_bits)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id.row").alias(other))
    return keyed.join(extra, F.col(row) == F.col(other), "left_anti").drop(row)
