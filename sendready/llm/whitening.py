"""Whiten vectors: uncorrelated components of unit variance, the most telling ones first.

Spark adds up the scatter of the centred vectors, a table of dimensions by dimensions.  A
Cholesky factorisation that takes the largest remaining variance next gives its triangular
factor.  One-sided Jacobi rotations then turn the factor's columns until all are at right
angles; the covariance itself is never diagonalised.  A column's squared length is then an
eigenvalue, and its direction the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_SWEEPS = 60


def triangular_factor(a: np.ndarray) -> np.ndarray:
    """F with F F' = a for a symmetric matrix without negative eigenvalues, one column for each
    unit of rank.  With its rows in the order of the pivots, F is lower triangular."""
    left, columns, pivots = np.diag(a).astype(float), [], []
    least = len(a) * np.finfo(float).eps * left.max(initial=0.0)
    while len(pivots) < len(a):
        left[pivots] = 0.0
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            break
        column = a[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(a)))
        column /= np.sqrt(left[pivot])
        column[pivots] = 0.0
        left -= column ** 2
        columns.append(column)
        pivots.append(pivot)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor times a rotation that brings all its columns to right angles.  Every round
    rotates disjoint pairs of columns; a sweep of rounds meets every pair once."""
    f = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    seats = np.arange(f.shape[1])
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            a, b = f[:, i], f[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(np.maximum(aa * bb, np.finfo(float).tiny))
            worst = max(worst, cosine.max())
            turn = cosine > np.finfo(float).eps
            half = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            c = 1 / np.hypot(1.0, tangent)
            f[:, i], f[:, j] = c * (a - tangent * b), c * (tangent * a + b)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-14:
            break
    return f[:, :factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """What was learned of the vectors x: how many there are, their sum, and for each component
    its direction (a row), variance and share of all variance.  ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors departs from the identity."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(x: pd.Series) -> np.ndarray:
    return np.array(x.tolist(), dtype=np.int64)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all vectors.  Each partition adds up its own to one row; few tasks,
    then one, put those together, so what returns is as large as one measure."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from together(pd.DataFrame({"total": [measure(_matrix(b["x"])).ravel()]}) for b in batches if len(b))

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(t for b in batches for t in b["total"])
        if np.ndim(total):
            yield pd.DataFrame({"total": [total]})
    schema = f"total array<{kind}>"
    totals = vectors.mapInPandas(partial, schema)
    for tasks in (32, 1):
        totals = totals.repartition(tasks).mapInPandas(together, schema)
    return np.array(totals.first()["total"])


def _whiten(x: np.ndarray, mean: np.ndarray, components: np.ndarray, variances: np.ndarray) -> np.ndarray:
    return (x - mean) @ components.T / np.sqrt(variances)


def learn_whitening(rows: DataFrame, n_components: int) -> Whitening | None:
    """Learn from the distinct vectors ``x`` of rows, at most ``n_components`` components.
    Vectors that lie in fewer dimensions have fewer.  No rows: nothing to learn."""
    vectors = rows.select("x").distinct().checkpoint()
    n = vectors.count()
    if not n:
        return None
    sums = _total(vectors, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    covariance = _total(vectors, lambda x: (x - mean).T @ (x - mean), "double").reshape(len(sums), -1) / n
    turned = orthogonal_columns(triangular_factor(covariance))
    variances = (turned ** 2).sum(axis=0)
    best = np.argsort(-variances, kind="stable")[:n_components]
    components, variances = (turned[:, best] / np.sqrt(variances[best])).T, variances[best]
    if not len(best):
        return Whitening(n, sums, components, variances, variances, 0.0)
    components = components * np.sign(components[np.arange(len(best)), np.abs(components).argmax(axis=1)])[:, None]

    def products(x: np.ndarray) -> np.ndarray:
        w = _whiten(x, mean, components, variances)
        return w.T @ w
    off = _total(vectors, products, "double").reshape(len(best), -1) / n - np.eye(len(best))
    return Whitening(n, sums, components, variances, variances / np.trace(covariance), float(np.abs(off).max()))


def whiten_vectors(rows: DataFrame, n_components: int = 4) -> DataFrame:
    """One row for each of (vec_id, x) and each component: ``component`` from 1, ``whitened``,
    ``explained``, and what holds for all: ``n`` distinct vectors and ``identity_error``.
    ``deviation`` is the squared distance of n times x from the sum of all vectors, missing where
    a long can't hold it.

    x holds whole numbers, as many in each row.  Repeated rows each get theirs but count once in
    what is learned.  If all vectors are equal there is no component, hence no row."""
    learned = learn_whitening(rows, n_components)
    schema = "deviation long, whitened array<double>"
    if learned is None:
        learned = Whitening(0, *[np.zeros(0)] * 4, 0.0)
    n, sums, mean = learned.n, learned.sums, learned.sums / max(1, learned.n)

    @pandas_udf(schema)
    def whiten(x: pd.Series) -> pd.DataFrame:
        x = _matrix(x)
        exact = ((n * x - sums) ** 2).sum(axis=1)
        fits = ((n * (x - mean)) ** 2).sum(axis=1) < 9.2e18
        return pd.DataFrame({"deviation": pd.Series(exact).astype("Int64").where(fits),
                             "whitened": list(_whiten(x, mean, learned.components, learned.variances))})
    explained = F.array(*[F.lit(float(e)) for e in learned.explained]).cast("array<double>")
    return (rows.select("vec_id", whiten("x").alias("w"))
            .select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(learned.identity_error).alias("identity_error")))
