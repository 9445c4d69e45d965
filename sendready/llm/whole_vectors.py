"""Vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """(vec_id, ``others``, x): every component of ``embedding`` times SCALE, rounded down.

    Rows take no part whose vector is missing, empty, or holds a missing, infinite or
    not-a-number component, or whose length is not the most common one (of equally common
    ones, the longest).  Repeated rows stay."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = (vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
            .select("vec_id", *others, F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x")))
    length = F.size("x")
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(length == (usual["length"] if usual else 0))
