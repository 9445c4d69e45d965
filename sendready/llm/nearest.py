"""Nearest vectors by multi-index hashing over learned binary codes.

A rotation learned on a bounded sample turns vectors into 64-bit codes.  Codes are cut into
eight substrings, and each substring has an index from its values to the rows that hold them.
Two codes within radius r agree on some substring up to r / 8 bits, so looking up the values
that near each substring of a query finds every code within the radius.  Those codes are
compared whole, and the ones within the radius are ranked by the original vectors.

Rows and queries are packed into blocks; each pair of blocks is one unit of work and returns
at most ``k`` rows for a query, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: At most about so many vectors teach the rotation and the radius; the index holds all.
SAMPLE = 8_000
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 1_024
#: Queries of a block that are compared with its rows together.
QUERIES_AT_ONCE = 16
TABLES = 8
#: Share of a sample vector's true neighbours that the radius must cover.
COVERAGE = 0.98


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are missing, zero, or hold a missing, infinite
    or not-a-number component.  Rows that share a vec_id count once, by the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
                   & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _codes(x: np.ndarray, rotation: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """One row of TABLES bytes per vector."""
    return np.packbits((x - centre) @ rotation > 0, axis=1)


def _learn(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Rotation by iterative quantisation, centre, and the radius that covers true neighbours.
    Neighbours lie farther apart in a sample than among all rows, so the radius is generous."""
    rng, bits = np.random.default_rng(5), 8 * TABLES
    centre = x.mean(axis=0)
    y = x - centre
    rotation = np.concatenate([np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
                               for _ in range(-(-bits // x.shape[1]))], axis=1)[:, :bits]
    for _ in range(30):
        left, _, right = np.linalg.svd(y.T @ np.sign(y @ rotation), full_matrices=False)
        rotation = left @ right
    some = rng.permutation(len(x))[:300]
    scores = x[some] @ x.T
    scores[np.arange(len(some)), some] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(x) - 1)]
    codes = _codes(x, rotation, centre)
    distance = np.bitwise_count(codes[some][:, None, :] ^ codes[near]).sum(axis=2)
    return rotation, centre, int(np.quantile(distance, COVERAGE)) if distance.size else bits


def _pack(rows: DataFrame, per_block: int, n: int, name: str, dims: int) -> DataFrame:
    """One row per block: its number, and its ids and vectors as bytes."""
    blocks = max(1, -(-n // per_block))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        vectors = np.array(group["embedding"].tolist(), dtype=np.float64)
        return pd.DataFrame({name: [group["block"].iloc[0]], f"{name}_ids": [group["vec_id"].to_numpy().tobytes()],
                             f"{name}_vectors": [vectors.tobytes()]})
    return (rows.where(F.size("embedding") == dims)
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_vectors binary"))


class _SubstringIndex:
    """For each table and substring value, a bitmap of the block's rows that hold it or a value
    so near to it that their codes may lie within ``radius`` bits."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius, values = codes.view(np.uint64)[:, 0], radius, np.arange(256)
        self.bitmaps = np.stack([np.packbits(codes[:, t] == values[:, None], axis=1) for t in range(TABLES)])
        for _ in range(radius // TABLES):  # each round adds the rows one bit farther away
            nearer = self.bitmaps.copy()
            for bit in range(8):
                self.bitmaps |= nearer[:, values ^ (1 << bit)]

    def within(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows that the tables give for any of ``codes``, and for each code which of
        them differ from it in at most ``radius`` bits; no other row does."""
        hits = np.bitwise_or.reduce([np.bitwise_or.reduce(self.bitmaps[t][codes[:, t]], axis=0) for t in range(TABLES)])
        found = np.flatnonzero(np.unpackbits(hits, count=len(self.codes)))
        return found, np.bitwise_count(self.codes[found] ^ codes.view(np.uint64)) <= self.radius


def _search(pairs: Iterator[pd.DataFrame], learned: tuple, dims: int, k: int) -> Iterator[pd.DataFrame]:
    rotation, centre, radius = learned
    for batch in pairs:
        for _, pair in batch.iterrows():
            ids, queries = (np.frombuffer(pair[c], dtype=np.int64) for c in ("r_ids", "q_ids"))
            x, q = (np.frombuffer(pair[c]).reshape(-1, dims) for c in ("r_vectors", "q_vectors"))
            index, codes = _SubstringIndex(_codes(x, rotation, centre), radius), _codes(q, rotation, centre)
            longest = np.sqrt(np.einsum("ij,ij->i", x, x).max())
            parts = [slice(start, start + QUERIES_AT_ONCE) for start in range(0, len(q), QUERIES_AT_ONCE)]
            yield pd.concat([_rank(index, ids, x, longest, queries[s], q[s], codes[s], k) for s in parts])


def _rank(index: _SubstringIndex, ids: np.ndarray, x: np.ndarray, longest: float, queries: np.ndarray,
          q: np.ndarray, codes: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a block for each of a few queries, which share one matrix product."""
    found, near = index.within(codes)
    near &= ids[found] != queries[:, None]
    few = near.sum(axis=1) < k
    if few.any():  # too few within the radius: rank the whole block
        whole = np.zeros((len(q), len(ids)), dtype=bool)
        whole[:, found] = near
        whole[few] = ids != queries[few, None]
        found, near = np.arange(len(ids)), whole
    rough = np.where(near, q @ x[found].T, -np.inf)
    # The product rounds otherwise than the scores below, by far less than this.
    least = np.partition(rough, -k, axis=1)[:, -k] if len(found) > k else np.full(len(q), -np.inf)
    least = least - 1e-12 * longest * np.linalg.norm(q, axis=1)
    places, scores = [], []
    for vector, own, row, enough in zip(q, near, rough, least):
        best = found[own & (row >= enough)]
        exact = (x[best] * vector).sum(axis=1)
        order = np.lexsort([ids[best], -exact])[:k]
        places.append(best[order])
        scores.append(exact[order])
    return pd.DataFrame({"query_id": np.repeat(queries, [len(p) for p in places]), "vec_id": ids[np.concatenate(places)],
                         "score": np.concatenate(scores)})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, its own row left out.

    Both tables have vec_id and embedding.  Returns query_id, rank from 1, vec_id and score;
    equal scores rank by vec_id.  Unusable vectors (see ``usable_vectors``) and vectors of
    another length than the sample's usual one take no part.  No usable vector: no rows."""
    spark = vectors.sparkSession
    rows, queries = usable_vectors(vectors).checkpoint(), usable_vectors(queries).checkpoint()
    n, n_queries = rows.count(), queries.count()
    schema = "query_id long, vec_id long, score double"
    if not n or not n_queries:
        found = spark.createDataFrame([], schema)
    else:
        share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / n)) + 1
        sample = rows.where(share).select("embedding").toPandas()["embedding"]
        sample = sample if len(sample) else rows.limit(1).toPandas()["embedding"]
        dims = int(sample.map(len).mode()[0])
        learned = _learn(np.array(sample[sample.map(len) == dims].tolist()), k)
        blocks = max(1, -(-n // ROWS_PER_BLOCK))
        pairs = (_pack(queries, QUERIES_PER_BLOCK, n_queries, "q", dims)
                 .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                 .join(_pack(rows, ROWS_PER_BLOCK, n, "r", dims), "r")
                 .select("r_ids", "r_vectors", "q_ids", "q_vectors").repartition(max(1, blocks * -(-n_queries // QUERIES_PER_BLOCK))))
        found = pairs.mapInPandas(lambda it: _search(it, learned, dims, k), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
