"""Exact global row numbers without a single-partition window.

Rows are ordered by a uniform value in [0, 1).  They are cut into buckets by
that value; the bucket sizes (a small table) give each bucket's offset, and a
row number inside the bucket completes the position.  Every step is
partitioned: the largest task holds one bucket, about ``rows / buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(seed: int, *parts: Column | str) -> Column:
    """A reproducible uniform value in [0, 1) from a hash of the seed and ``parts``.

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def global_row_number(df: DataFrame, order: str, tie_break: str, buckets: int = 1024,
                      out: str = "position") -> DataFrame:
    """``df`` with a 0-based position in ascending ``order`` (ties by ``tie_break``)."""
    b = "_rank_bucket"
    with_bucket = df.withColumn(b, F.least(F.floor(F.col(order) * buckets).cast("int"),
                                           F.lit(buckets - 1)))
    sizes = with_bucket.groupBy(b).agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: a running sum over them is cheap.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy(b).orderBy(order, tie_break)
    ranked = with_bucket.withColumn("_within", F.row_number().over(w) - 1)
    return (ranked.join(offsets.select(b, "_offset"), b)
            .withColumn(out, F.coalesce("_offset", F.lit(0)) + F.col("_within"))
            .drop(b, "_offset", "_within"))
