"""As-of lookup: for each left row, the latest right time at or before the left time.

A plain range join would pair every left row with every earlier right row of
its key.  Instead times are cut into buckets (days by default):

1. within a ``(key, bucket)`` the two sides are interleaved by time and the
   last right time is carried forward with a window;
2. across buckets the latest right time of all earlier buckets comes from a
   window over one row per ``(key, bucket)``, which is small.

Neither step emits pairs, and a key with many rows is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at_or_before(left: DataFrame, right: DataFrame, by: list[str], left_time: str,
                        right_time: str, out: str = "asof_time", bucket_seconds: int = 86_400,
                        value: str | None = None) -> DataFrame:
    """``left`` with column ``out``: the greatest ``right_time`` <= ``left_time`` for the same ``by``,
    or with ``value`` the greatest value of that column among those right rows.

    ``bucket_seconds`` sets the bucket width (a day by default); narrower
    buckets spread a busy key over more tasks.
    """
    bucket = "_asof_bucket"
    lcols = left.columns

    def cut(c: str):
        return F.floor(F.unix_micros(F.col(c)) / F.lit(bucket_seconds * 1_000_000)).cast("long")

    l = (left.withColumn("_t", F.col(left_time)).withColumn("_side", F.lit(1))
         .withColumn(bucket, cut("_t")))
    r = (right.select(*by, F.col(right_time).alias("_t"), F.col(value or right_time).alias("_v"))
         .where(F.col("_t").isNotNull()).withColumn("_side", F.lit(0)).withColumn(bucket, cut("_t")))
    # Step 2: greatest value of all strictly earlier buckets, per (key, bucket).
    buckets = (r.groupBy(*by, bucket).agg(F.max("_v").alias("_bmax"))
               .unionByName(l.select(*by, bucket).distinct(), allowMissingColumns=True)
               .groupBy(*by, bucket).agg(F.max("_bmax").alias("_bmax")))
    bw = Window.partitionBy(*by).orderBy(bucket).rangeBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.max("_bmax").over(bw)).select(*by, bucket, "_carry")
    # Step 1: interleave both sides inside a bucket; a right row at the same
    # instant sorts first so that it counts as "at or before".
    both = l.unionByName(r, allowMissingColumns=True)
    w = (Window.partitionBy(*by, bucket).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    within = both.withColumn("_within", F.max("_v").over(w))
    found = (within.where(F.col("_side") == 1).join(carry, [*by, bucket], "left")
             .withColumn(out, F.greatest("_within", "_carry")))
    return found.select(*lcols, out)
