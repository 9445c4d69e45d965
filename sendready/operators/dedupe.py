"""One row per key.

``first_by`` keeps, per key, the row that sorts first by the given columns.
It is an aggregation of a struct (ordering columns first, then the payload),
so it combines map-side before the shuffle: redeliveries and repeats of one
key collapse on each executor and a hot key never ships all its rows to one
task.  Remaining ties are broken by the payload, which makes the result
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[str], last: bool = False) -> DataFrame:
    """Per ``keys``, the row with the smallest (or, with ``last``, greatest) ``order`` values."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *payload)
    agg = F.max(packed) if last else F.min(packed)
    best = df.groupBy(*keys).agg(agg.alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload]).select(
        *df.columns)
