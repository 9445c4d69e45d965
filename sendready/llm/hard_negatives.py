"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Anchors are clustered.  The angle between a row and a cluster's centre, less the widest angle
between the centre and a member, bounds the row's inner product with every member.  So each
cluster sorts the candidates by that bound once, and all its members walk the same list.  A
member stops when the bound of what is left certifies that nothing there can enter its result.

The candidates are dealt into stripes and the anchors into parts; each pair of them is one unit of
work and returns at most the best rows of that stripe.  No task holds all anchors or all candidates,
and no machine is sent a whole table.  Two walks are made: the first finds each anchor's positives,
the second the negatives for each of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

#: At most about so many anchors teach the centres of the clusters.
SAMPLE, CLUSTERS = 4_000, 8
ANCHORS_TOGETHER, ROWS_PER_STRIPE = 8_192, 32_768
STEP = 512  # candidates that a walk takes at a time
NO_SCORE = 1 << 62


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def learn_centres(anchors: DataFrame, n: int) -> np.ndarray:
    """Directions around which a sample of the anchors gathers."""
    share = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / n)) + 1
    sample = anchors.where(share).select("x").toPandas()["x"]
    sample = sample if len(sample) else anchors.limit(1).select("x").toPandas()["x"]
    y = _directions(np.array(sample.tolist(), dtype=float))
    centres = y[np.random.default_rng(7).permutation(len(y))[:CLUSTERS]]
    for _ in range(10):
        nearest = (y @ centres.T).argmax(axis=1)
        centres = _directions(np.array([y[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c]
                                        for c in range(len(centres))]))
    return centres


def _matrix(lists: pd.Series) -> np.ndarray:
    """Lists of equally many whole numbers as the rows of a matrix."""
    return np.concatenate(lists.to_numpy()).astype(np.int64).reshape(len(lists), -1)


class Members:
    """Anchors of one cluster, and for each of their asks the ``k`` best rows so far.  An ask is a
    range of scores, from ``low`` to ``high``; every anchor has equally many."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray,
                 centre: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.x, self.k, self.same_label = ids, labels, x, k, same_label
        self.high, self.centre = high.reshape(len(ids), -1), centre
        #: What a row must score at least to enter an ask's result.
        self.least = np.where(low > high, NO_SCORE, low).reshape(len(ids), -1)
        self.norms = np.linalg.norm(x.astype(float), axis=1)
        self.widest = np.arccos(np.clip(_directions(x) @ centre, -1, 1)).max()
        self.best = np.empty((3, 0), np.int64)  # ask, score, vec_id
        self.compared = 0

    def walk(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Bring the results up to date with more rows."""
        norms = np.linalg.norm(x.astype(float), axis=1)
        apart = np.arccos(np.clip(_directions(x) @ self.centre, -1, 1)) - self.widest
        bound = norms * np.cos(np.maximum(apart, 0))
        order = np.lexsort([ids, -bound])
        # Products of whole numbers are exact in floating point as long as they stay below 2**53.
        largest = float(np.abs(x).max(initial=0)) * float(np.abs(self.x).max(initial=0)) * x.shape[1]
        own, x = (self.x.astype(float), x.astype(float)) if largest < 2 ** 53 else (self.x, x)
        rounding = 1e-6 * (1 + norms.max() * self.norms)
        for at in range(0, len(ids), STEP):
            reach = bound[order[at]] * self.norms + rounding
            walking = np.flatnonzero((reach[:, None] >= self.least).any(axis=1))
            if not len(walking):
                return
            part = order[at:at + STEP]
            scores = own[walking] @ x[part].T
            self.compared += scores.size
            found = [self.best]
            for ask in range(self.least.shape[1]):
                a, r = np.nonzero((scores >= self.least[walking, ask, None]) & (scores <= self.high[walking, ask, None]))
                anchor, row, score = walking[a], part[r], scores[a, r].astype(np.int64)
                fits = ((labels[row] == self.labels[anchor]) == self.same_label) & (ids[row] != self.ids[anchor])
                found.append(np.stack([anchor * self.least.shape[1] + ask, score, ids[row]])[:, fits])
            if sum(f.shape[1] for f in found[1:]):
                self._keep_best(np.concatenate(found, axis=1))

    def _keep_best(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort([found[2], -found[1], found[0]])]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.best = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.least.reshape(-1)[last[0]] = last[1]

    def result(self) -> pd.DataFrame:
        ask, score, vec_id = self.best
        asks = self.least.shape[1]
        return pd.DataFrame({"anchor_id": self.ids[ask // asks], "ask": ask % asks, "vec_id": vec_id, "score": score})


def _best_rows(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """For each ask of ``anchors`` (vec_id, label, x, low, high) the ``k`` highest-scoring of ``rows``:
    anchor_id, ask (from 0), place (from 1), vec_id, score."""
    stripes, parts = (max(1, -(-table.count() // size)) for table, size in ((rows, ROWS_PER_STRIPE), (anchors, ANCHORS_TOGETHER)))

    def units(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> GroupedData:
        """Each row falls to one stripe or part, and meets all of the other kind."""
        dealt = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
        return (dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
                .repartition(parts * stripes, "part", "stripe").groupBy("part", "stripe"))

    def walk(asking: pd.DataFrame, stripe: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "ask": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asking) and len(stripe):
            ids, labels, x = stripe["vec_id"].to_numpy(), stripe["label"].to_numpy(), _matrix(stripe["x"])
            cluster = (_matrix(asking["x"]) @ centres.T).argmax(axis=1)
            for c, own in asking.groupby(cluster):
                members = Members(own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["x"]),
                                  _matrix(own["low"]), _matrix(own["high"]), centres[c], k, same_label)
                members.walk(ids, labels, x)
                found.append(members.result())
        return pd.concat(found)
    # Both tables may come from the same one; new columns keep them apart.
    anchors = anchors.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "x", "low", "high")])
    found = (units(anchors, "part", parts, "stripe", stripes).cogroup(units(rows, "stripe", stripes, "part", parts))
             .applyInPandas(walk, "anchor_id long, ask int, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For every anchor and each of its ``positives`` highest-scoring rows of the same label, the
    ``negatives`` highest-scoring rows of another label whose score is within ``percent`` of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Both tables have vec_id, label and x (whole numbers, as many in each row); a score is the inner
    product of two x.  Equal scores rank by vec_id.  Rows without a vec_id or label take no part;
    rows that share a vec_id count once, by the smallest label and x.  An anchor is neither its
    own positive nor its own negative.  Without anchors there are no rows."""
    def usable(table: DataFrame) -> DataFrame:
        return (table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                .groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("r")).select("vec_id", "r.label", "r.x").checkpoint())
    rows, anchors = usable(rows), usable(anchors)
    n = anchors.count()
    if not n:
        none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], none)
    centres = learn_centres(anchors, n)
    anything = anchors.withColumns({"low": F.array(F.lit(-NO_SCORE)), "high": F.array(F.lit(NO_SCORE))})
    same = (_best_rows(rows, anything, centres, positives, same_label=True)
            .select("anchor_id", (F.col("place") - 1).alias("ask"), F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")).checkpoint())
    score, hundred = F.col("positive_score"), F.lit(100)
    rest = F.pmod(score, hundred)
    # Hundreds and the rest apart, so that no product overflows.
    low, high = (F.call_function("div", score - rest, hundred) * p + limit(rest * p / 100)
                 for p, limit in zip(percent, (F.ceil, F.floor)))
    ranges = same.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "ask", F.struct(low.alias("low"), high.alias("high"))))).alias("asks"))
    # An anchor with fewer positives asks for impossible scores in place of the missing ones.
    asks = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.try_element_at("asks", i))
    asking = anchors.join(ranges.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "x", F.transform(asks, lambda a: F.coalesce(a["low"], F.lit(1))).alias("low"),
        F.transform(asks, lambda a: F.coalesce(a["high"], F.lit(0))).alias("high"))
    found = _best_rows(rows, asking, centres, negatives, same_label=False)
    return found.join(same, ["anchor_id", "ask"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
