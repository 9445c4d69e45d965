"""Type-2 version intervals from row snapshots, safe against keys with many rows.

A row opens a version when its values differ from the previous row of its
key (rows ordered by time, then by the values).  Instead of sorting all rows
of a key in one task, rows are cut into (key, time bucket) groups:

1. within a group a window finds changes and the next opening;
2. at group boundaries the previous group's last values, and the next
   group's first opening time, come from one row per (key, bucket) windowed
   per key, which stays small even for a key that holds a large share of
   the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: str) -> Column:
    """Day number of a time; any bucketing that grows with time gives the same result."""
    return F.unix_date(F.to_date(F.col(ts)))


def version_intervals(df: DataFrame, keys: list[str], time: str, values: list[str],
                      bucket: Column | None = None) -> DataFrame:
    """Opening rows with ``valid_from`` (their time), ``valid_to`` (the next opening of
    the key, NULL for the last) and ``is_current``."""
    b = "_vb"
    rows = df.select(*keys, time, *values).withColumn(
        b, bucket if bucket is not None else day_bucket(time))
    order = F.struct(time, *values)
    version = F.struct(*values)
    # Last row of each (key, bucket), and the last row of the key's previous bucket.
    last = rows.groupBy(*keys, b).agg(F.max(order).alias("_last"))
    kb = Window.partitionBy(*keys).orderBy(b)
    carry = last.select(*keys, b, F.lag("_last").over(kb).alias("_carry"))
    w = Window.partitionBy(*keys, b).orderBy(time, *values)
    prev = F.coalesce(F.lag(version).over(w),
                      F.struct(*[F.col(f"_carry.{v}").alias(v) for v in values]))
    has_prev = F.lag(F.lit(1)).over(w).isNotNull() | F.col("_carry").isNotNull()
    opened = (rows.join(carry, [*keys, b])
              .withColumn("_opens", ~has_prev | ~prev.eqNullSafe(version))
              .where("_opens"))
    # Next opening inside the bucket, else the first opening of the key's next bucket.
    firsts = opened.groupBy(*keys, b).agg(F.min(time).alias("_first"))
    nxt = firsts.select(*keys, b, F.lead("_first").over(kb).alias("_next_bucket_first"))
    return (opened.join(nxt, [*keys, b])
            .withColumn("valid_to", F.coalesce(F.lead(time).over(w), F.col("_next_bucket_first")))
            .select(*keys, *values, F.col(time).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
