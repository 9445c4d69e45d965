"""Publishing the repaired audience as a mirror and verifying what landed.

The destination must hold exactly the repaired rows afterwards: a row that
left the audience (someone unsubscribed since the last publish) is removed,
not left behind.  A checksum per campaign shows which campaigns changed since
the last publish; only those are compared row by row and written.  The landing
is verified the same way, bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.operators.merge import side_by_side
from sendready.plans.repair import REPAIRED_AUDIENCE_SQL
from sendready.session import materialise, run_dir
from sendready.sources.parts import PartedTable, checksum
from sendready.sources.versioned import VersionedTable

MIRROR_COLUMNS = ["campaign_id", "subscriber_key", "email"]
MIRROR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MIRROR_COLUMNS])
#: Buckets per campaign whose checksums are compared after a publish.
LANDING_BUCKETS = 64


def destination_table(spark: SparkSession, root: str) -> PartedTable:
    """The destination that audiences are published to, one part per campaign."""
    return PartedTable(spark, root, "campaign_id", MIRROR_SCHEMA)


def publish_counters(repaired: DataFrame, changed: DataFrame, previous: DataFrame) -> DataFrame:
    """Per campaign with repaired rows: the run's record counters and status.

    ``previous`` holds what the destination has of the ``changed`` campaigns; all others have no
    new or changed row."""
    ok = F.col("subscriber_key").isNotNull()
    counts = repaired.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("source_record_count"), F.count_if(ok).alias("records_processed"),
        F.count_if(~ok).alias("records_failed"))
    new = repaired.where(ok).select(*MIRROR_COLUMNS).join(changed, "campaign_id", "left_semi")
    same = [new[c].eqNullSafe(previous[c]) for c in MIRROR_COLUMNS]
    updated = new.join(previous, same, "left_anti").groupBy("campaign_id").agg(F.count(F.lit(1)).alias("records_updated"))
    return (counts.join(updated, "campaign_id", "left").fillna(0, ["records_updated"]).select(
        "campaign_id",
        F.when(F.col("records_failed") == 0, "completed").otherwise("failed").alias("status"),
        "source_record_count", "records_processed", "records_updated", "records_failed"))


def publish_mirror(repaired: DataFrame, destination: PartedTable, campaigns: DataFrame | None = None) -> DataFrame:
    """Make the destination hold exactly the repaired rows; return the run's counters.

    Rows without a key fail and are not written.  With ``campaigns``, of which alone ``repaired``
    has rows, the destination keeps what it holds of all others."""
    rows = repaired.where(F.col("subscriber_key").isNotNull()).select(*MIRROR_COLUMNS)
    # Spark knows the size of a written table: while it is small, the rows are not shuffled by campaign to meet it.
    table = VersionedTable(destination.spark, run_dir(destination.spark, "changed_campaigns"))
    table.write(destination.differing(rows, campaigns))
    changed = table.read()
    counters = materialise(publish_counters(repaired, changed, destination.read(changed)))
    if not changed.isEmpty():
        destination.replace(rows, changed)
    return counters


def verify_landing(repaired: DataFrame, landed: DataFrame, buckets: int = LANDING_BUCKETS) -> DataFrame:
    """Per campaign: repaired and landed rows, their difference, and missing/extra rows
    as multisets of (subscriber_key, email).

    Both sides are added up per campaign and bucket.  Only rows of buckets with unequal
    checksums are compared one by one; after a clean publish there are none."""
    bucket = F.pmod(F.xxhash64(*MIRROR_COLUMNS), F.lit(buckets)).alias("bucket")

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy("campaign_id", bucket).agg(F.count(F.lit(1)).alias("n"), checksum(MIRROR_COLUMNS).alias("checksum"))
    both = materialise(side_by_side(sums(repaired), sums(landed), ["campaign_id", "bucket"]))
    unequal = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.struct("campaign_id", "bucket").alias("place"))

    def suspects(rows: DataFrame, side: int) -> DataFrame:
        placed = rows.select(*MIRROR_COLUMNS, F.struct("campaign_id", bucket).alias("at"), F.lit(side).alias("side"))
        return placed.join(unequal, F.col("at").eqNullSafe(F.col("place")), "left_semi")
    surplus = F.col("surplus")
    off = (suspects(repaired, 1).unionByName(suspects(landed, -1)).groupBy(*MIRROR_COLUMNS).agg(F.sum("side").alias("surplus"))
           .select("campaign_id", F.greatest(surplus, F.lit(0)).alias("missing"), F.greatest(-surplus, F.lit(0)).alias("extra")))
    totals = both.select("campaign_id", F.coalesce("old.n", F.lit(0)).alias("r"), F.coalesce("new.n", F.lit(0)).alias("l"),
                         F.lit(0).cast("long").alias("missing"), F.lit(0).cast("long").alias("extra"))
    per = totals.unionByName(off, allowMissingColumns=True).groupBy("campaign_id").agg(
        F.sum("r").alias("repaired_rows"), F.sum("l").alias("landed_rows"),
        F.sum("missing").alias("missing_rows"), F.sum("extra").alias("extra_rows"))
    return per.select(
        "campaign_id", "repaired_rows", "landed_rows",
        (F.col("landed_rows") - F.col("repaired_rows")).alias("difference"),
        "missing_rows", "extra_rows",
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("passed"))


# Expected-result SQL (DuckDB) for a first publish into an empty destination and its check.

FIRST_PUBLISH_SQL = f"""
SELECT campaign_id, 'completed' AS status, count(*) AS source_record_count,
       count(*) AS records_processed, count(*) AS records_updated, 0 AS records_failed
FROM ({REPAIRED_AUDIENCE_SQL}) GROUP BY campaign_id
"""

LANDING_AFTER_PUBLISH_SQL = f"""
SELECT campaign_id, count(*) AS repaired_rows, count(*) AS landed_rows, 0 AS difference,
       0 AS missing_rows, 0 AS extra_rows, true AS passed
FROM ({REPAIRED_AUDIENCE_SQL}) GROUP BY campaign_id
"""
