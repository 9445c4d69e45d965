"""Remove every byte that a long enough repeated string covers, wherever it repeats.

Of every ``LENGTH``-byte string, the 128-byte piece with the smallest hash is its anchor, so
equal strings have equal anchors at equal offsets.  Around anchors that occur more than once,
the texts are laid side by side and a suffix array of the collection is built column by column
from the right: each round puts one more byte in front of every text, moves the texts into
their new order by it, and brings the lengths of the prefixes that neighbours share up to date.
Neighbours that share LENGTH bytes from a column on repeat each other there.

Spark groups the texts by anchor, so the collection is never in one place; bytes are compared,
not only hashes.  Anchors with very many places are not grouped: the strings that hold them are
counted by a hash of 128 bits, equal strings side by side as one row, so no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sendready.llm.grouping import whole_groups
from sendready.llm.words import text_or_empty

LENGTH, ANCHOR = 400, 128
BEFORE = LENGTH - ANCHOR  # bytes that a string can have before its anchor
COLUMNS = BEFORE + LENGTH
OUTSIDE = 255  # a byte that no UTF-8 text holds
#: Anchors with more places are not laid side by side, which takes COLUMNS bytes a place, several times.
MANY_PLACES = 20_000
ROWS_AT_ONCE = 200_000


def find_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and offsets of the anchors of all LENGTH-byte strings; ties take the rightmost."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    factor = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
    value, size = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size < ANCHOR:  # a hash of twice the length from two neighbouring ones
        value, factor, size = value[:-size] * factor + value[size:], factor * factor, 2 * size
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def smaller(v: np.ndarray, p: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
        right = v[apart:] <= v[:-apart]
        return np.where(right, v[apart:], v[:-apart]), np.where(right, p[apart:], p[:-apart])

    low, place, width = value, np.arange(len(value), dtype=np.int32), 1
    while 2 * width <= BEFORE + 1:
        low, place = smaller(low, place, width)
        width *= 2
    _, place = smaller(low, place, BEFORE + 1 - width)
    place = place[np.concatenate([[True], place[1:] != place[:-1]])]
    return value[place].view(np.int64), place


def _lay_out(data: bytes, anchor: int) -> bytes:
    """The bytes around an anchor, COLUMNS of them, filled up where the text ends."""
    start, end = anchor - BEFORE, anchor + LENGTH
    fill = bytes([OUTSIDE])
    return fill * max(0, -start) + data[max(0, start):end] + fill * max(0, end - len(data))


def repeated_starts(groups: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For texts (rows of COLUMNS bytes, sorted by group): at which columns up to BEFORE a
    LENGTH-byte string starts that another text of the group has at the same column."""
    n = len(texts)
    order, shared = np.arange(n), np.zeros(n + 1, np.int32)  # shared: with the text before, in order
    first_key = np.cumsum(np.concatenate([[0], groups[1:] != groups[:-1]])) * 256
    columns, found = np.ascontiguousarray(texts.T), np.zeros((BEFORE + 1, n), bool)
    for column in range(COLUMNS - 1, -1, -1):
        key = first_key + columns[column][order]
        if (key[1:] < key[:-1]).any():
            moved = np.argsort(key, kind="stable")
            key, order = key[moved], order[moved]
            common = shared[moved]
            apart = np.flatnonzero(moved[1:] != moved[:-1] + 1)
            apart = apart[key[apart + 1] == key[apart]]
            if len(apart):  # neighbours that had others between them share what all of those did
                ranges = np.column_stack([moved[apart] + 1, moved[apart + 1] + 1]).ravel()
                common[apart + 1] = np.minimum.reduceat(shared, ranges)[::2]
        else:
            common = shared[:-1]
        same = (key[1:] == key[:-1]) & (key[1:] % 256 != OUTSIDE)
        shared = np.concatenate([[0], np.where(same, common[1:] + 1, 0), [0]]).astype(np.int32)
        if column <= BEFORE:
            long = shared >= LENGTH
            found[column][order] = long[:-1] | long[1:]
    return found.T


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches (text_key, start, end) that repeated strings cover."""
    for rows in whole_groups(batches, ["anchor"]):
        texts = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8).reshape(-1, COLUMNS)
        found = repeated_starts(rows["anchor"].to_numpy(), texts)
        several = rows["copies"].to_numpy() > 1
        if several.any():  # equal texts repeat each other wherever a string fits in
            inside = np.cumsum(np.pad(texts[several] == OUTSIDE, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
            found[several] = inside[:, LENGTH:] == inside[:, :BEFORE + 1]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1 + LENGTH
        base = rows["place"].to_numpy()[row] - BEFORE
        yield pd.DataFrame({"text_key": rows["text_key"].to_numpy()[row], "start": base + start, "end": base + end})


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring pieces from the hashes of both."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def string_hashes(data: bytes, seed: int) -> np.ndarray:
    """Hash of the LENGTH-byte string at every offset of a text that is long enough."""
    value, size, at, whole = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(seed), 1, 0, None
    n = len(data) - LENGTH + 1
    while size <= LENGTH:  # pieces of 1, 2, 4, ... bytes; those that add up to LENGTH are put together
        if LENGTH & size:
            piece = value[at:at + n]
            whole, at = piece if whole is None else _mix(whole, piece), at + size
        value, size = _mix(value[:-size], value[size:]), 2 * size
    return whole.view(np.int64)


def strings_around(data: bytes, places: np.ndarray) -> pd.DataFrame:
    """The LENGTH-byte strings that hold an anchor at one of ``places``: hash (h1, h2), the
    stretch from ``start`` to ``end`` that equal strings at neighbouring offsets cover, and how
    many they are (n)."""
    edges = np.zeros(len(data) + 2, np.int64)
    last = len(data) - LENGTH
    np.add.at(edges, np.maximum(places - BEFORE, 0), 1)
    np.add.at(edges, np.minimum(places, last) + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges) > 0)
    h1, h2 = string_hashes(data, 1)[starts], string_hashes(data, 1 << 40)[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]))
    n = np.diff(np.append(new, len(starts)))
    return pd.DataFrame({"h1": h1[new], "h2": h2[new], "start": starts[new], "end": starts[new] + n - 1 + LENGTH, "n": n})


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings around the anchors with many places, for every text."""
    held, rows = [], 0
    for batch in batches:
        for key, data, copies, at in zip(batch["text_key"], batch["data"], batch["copies"], batch["at"]):
            found = strings_around(data, np.array([x["place"] for x in at if x["many"]], dtype=np.int64))
            held.append(found.assign(n=found["n"] * copies, text_key=key))
            rows += len(found)
            if rows > ROWS_AT_ONCE:
                yield pd.concat(held)
                held, rows = [], 0
    if held:
        yield pd.concat(held)


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[list[dict], bytes]:
    """Merged spans, and the data without them."""
    spans: list[list[int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return [{"start": a, "end": b} for a, b in spans], b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, many_places: int = MANY_PLACES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``copies`` (rows with this very text), ``spans`` (start and end
    offsets of removed bytes) and ``kept`` (the remaining bytes) for every row of (doc_id, text).

    Texts count as UTF-8 bytes, missing ones as empty; repeated rows repeat each other.  Strings
    are judged on the whole input and never cross documents."""
    @pandas_udf("hashes array<long>, places array<int>")
    def anchors(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_anchors(d) for d in data], columns=["hashes", "places"])

    @pandas_udf("spans array<struct<start:int,end:int>>, kept binary")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*x) for x in zip(data, starts, ends)], columns=["spans", "kept"])

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(a, key, p, copies, _lay_out(data, p)) for key, data, copies, at in zip(
                batch["text_key"], batch["data"], batch["copies"], batch["at"]) for a, p in ((x["anchor"], x["place"]) for x in at if not x["many"])]
            yield pd.DataFrame(out, columns=["anchor", "text_key", "place", "copies", "bytes"])

    rows = docs.select("doc_id", text_or_empty(F.col("text")).cast("binary").alias("data")).select(
        "doc_id", F.substring(F.unhex(F.sha2("data", 256)), 1, 16).alias("text_key"), "data")
    texts = rows.groupBy("text_key").agg(F.any_value("data").alias("data"), F.count(F.lit(1)).alias("copies"))
    found = (rows.where(F.octet_length("data") >= LENGTH).select("text_key", anchors("data").alias("a"))
             .select("text_key", "a.hashes", "a.places").checkpoint())
    several = (found.select(F.explode("hashes").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("anchor", (F.col("n") > many_places).alias("many")).checkpoint())
    places = found.select("text_key", F.explode(F.arrays_zip(F.col("hashes").alias("anchor"), F.col("places").alias("place"))).alias("a"))
    wanted = (places.select("text_key", "a.anchor", "a.place").join(several, "anchor")
              .groupBy("text_key").agg(F.collect_set(F.struct("anchor", "place", "many")).alias("at")))
    around = texts.join(wanted, "text_key").select("text_key", "data", "copies", "at")
    spans = (around.mapInPandas(lay_out, "anchor long, text_key binary, place int, copies long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_repeats, "text_key binary, start int, end int"))
    if not several.where("many").isEmpty():
        strings = (around.where(F.exists("at", lambda x: x["many"]))
                   .mapInPandas(_strings, "h1 long, h2 long, start int, end int, n long, text_key binary"))
        repeated = strings.groupBy("h1", "h2").agg(F.sum("n").alias("n")).where(F.col("n") > 1).select("h1", "h2")
        spans = spans.union(strings.join(repeated, ["h1", "h2"], "left_semi").select("text_key", "start", "end"))
    spans = spans.groupBy("text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    none = F.array().cast("array<int>")
    return (rows.select("doc_id", "text_key").join(texts, "text_key").join(spans, "text_key", "left")
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "copies",
                    cut("data", F.coalesce("starts", none), F.coalesce("ends", none)).alias("c"))
            .select("doc_id", "n_bytes", "copies", "c.spans", "c.kept"))
