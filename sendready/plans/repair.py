"""Repair of campaign audiences and the evidence around it.

The repaired audience keeps, per campaign, one row per known consenting
subscriber: live rows only (in both tables), rows with an email, the smallest
``audience_row_id`` per key, and keys with at least one live subscriber row
that has a status and none that is unsubscribed.  The audit classifies every
live row so that removals add up exactly; the statistics report the classic
overlapping counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import DEFAULT_AS_OF, REPAIR_REASON, is_missing, ts_lit
from sendready.operators.audience import (audience_key_groups, consent_by_key, key_facts,
                                          live_rows)
from sendready.session import materialise

REPAIRED_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("subscriber_key", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

#: Repair classes in the order they are tested.
AUDIT_CLASSES = ("missing_email", "null_key", "duplicate", "unknown_subscriber",
                 "unsubscribed", "unknown_status", "kept")


def repaired_audience(audience: DataFrame, subscribers: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sendable audience: one row per (campaign_id, subscriber_key)."""
    facts = key_facts(audience, subscribers)
    return facts.where("repairable").select(
        "campaign_id", "subscriber_key", F.col("first_with_email.email").alias("email"),
        F.lit(REPAIR_REASON).alias("reason"), ts_lit(as_of).alias("created_at"))


def key_profile(audience: DataFrame) -> DataFrame:
    """Per campaign with live rows: total rows, distinct non-NULL keys, duplicates."""
    groups = audience_key_groups(audience)
    return (groups.groupBy("campaign_id")
            .agg(F.sum("rows").alias("total_rows"), F.count("subscriber_key").alias("unique_keys"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("unique_keys")))


def repair_stats(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per campaign: audience rows, repaired rows, duplicate rows, unsubscribed members."""
    facts = key_facts(audience, subscribers)
    return (facts.groupBy("campaign_id").agg(
        F.sum("rows").alias("audience_rows"),
        F.count_if("repairable").alias("repaired_rows"),
        (F.sum("rows") - F.count("subscriber_key")).alias("duplicate_rows"),
        F.count_if("violates_consent").alias("unsubscribed_members")))


def consent_violations(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per campaign, each unsubscribed member once, with its live rows."""
    facts = key_facts(audience, subscribers)
    return facts.where("violates_consent").select(
        "campaign_id", "subscriber_key", F.col("rows").alias("audience_rows"))


def classified_rows(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Live audience rows classed by the repair: (campaign_id, audience_row_id, class, rows).

    Rows without an email or key are classed directly.  For the rest, the first
    row of each (campaign, key) is found by aggregation (map-side combined),
    the consent facts are attached to that one row per group, and the rows are
    joined back on (campaign, key): a join that adaptive execution can split
    when one key holds many rows.  No window sorts a key's rows in one task.
    Of rows identical to the first, exactly one takes the first row's class.
    """
    aud = live_rows(audience).select("campaign_id", "audience_row_id", "subscriber_key", "email")
    no_email = is_missing("email")
    one = F.lit(1).cast("long")
    missing = aud.where(no_email).select("campaign_id", "audience_row_id",
                                         F.lit("missing_email").alias("class"), one.alias("rows"))
    null_key = aud.where(~no_email & F.col("subscriber_key").isNull()).select(
        "campaign_id", "audience_row_id", F.lit("null_key").alias("class"), one.alias("rows"))
    keyed = aud.where(~no_email & F.col("subscriber_key").isNotNull())
    group = ["campaign_id", "subscriber_key"]
    first = (keyed.groupBy(*group).agg(F.min(F.struct("audience_row_id", "email")).alias("f"))
             .join(consent_by_key(subscribers), "subscriber_key", "left"))
    first_class = (F.when(F.col("known").isNull(), "unknown_subscriber")
                   .when(F.col("unsubscribed"), "unsubscribed")
                   .when(~F.col("has_status"), "unknown_status")
                   .otherwise("kept"))
    marked = keyed.join(first.select(*group, "f", first_class.alias("first_class")), group)
    is_first = ((F.col("audience_row_id") == F.col("f.audience_row_id"))
                & (F.col("email") == F.col("f.email")))
    # Grouped on (campaign, key, ...), which the join's partitioning already provides.
    counted = marked.groupBy("campaign_id", "subscriber_key", "audience_row_id", "first_class",
                             is_first.alias("is_first")).agg(F.count(F.lit(1)).alias("n"))
    parts = F.array(
        F.struct(F.when(F.col("is_first"), F.col("first_class")).alias("class"),
                 F.when(F.col("is_first"), one).alias("rows")),
        F.struct(F.lit("duplicate").alias("class"),
                 (F.col("n") - F.when(F.col("is_first"), one).otherwise(0)).alias("rows")))
    ranked = (counted.select("campaign_id", "audience_row_id", F.inline(parts))
              .where(F.col("rows") > 0))
    return missing.unionByName(null_key).unionByName(ranked)


def repair_audit(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per (campaign_id, audience_row_id, class) with the number of rows so classed."""
    return (classified_rows(audience, subscribers)
            .groupBy("campaign_id", "audience_row_id", "class")
            .agg(F.sum("rows").alias("rows")))


def repair_audit_summary(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per (campaign_id, class): rows and their share of the campaign's live rows."""
    counts = (classified_rows(audience, subscribers)
              .groupBy("campaign_id", "class").agg(F.sum("rows").alias("rows")))
    # One row per (campaign, class): at most seven rows per campaign to window over.
    total = F.sum("rows").over(Window.partitionBy("campaign_id"))
    return counts.withColumn("share", F.col("rows") / total)


def defect_samples(audience: DataFrame, subscribers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` smallest keys of each defect per campaign and the defect's full key count."""
    facts = key_facts(audience, subscribers).where(F.col("subscriber_key").isNotNull())
    defects = F.filter(F.array(
        F.when(F.col("rows") >= 2, F.lit("duplicate")),
        F.when(F.col("missing_email_rows") > 0, F.lit("missing_email")),
        F.when(F.col("violates_consent"), F.lit("unsubscribed"))), lambda d: d.isNotNull())
    # Both the totals and the top-k read these rows; compute them once.
    keyed = materialise(facts.select("campaign_id", "subscriber_key",
                                     F.explode(defects).alias("defect")))
    totals = keyed.groupBy("campaign_id", "defect").agg(F.count(F.lit(1)).alias("keys_with_defect"))
    w = Window.partitionBy("campaign_id", "defect").orderBy("subscriber_key")
    # rank <= k lets Spark keep only k rows per group on the map side.
    top = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, ["campaign_id", "defect"]).select(
        "campaign_id", "defect", "rank", "subscriber_key", "keys_with_defect")


# Expected-result SQL (DuckDB, tables as views under their own names) stating what each
# report returns; the tests compare the Spark jobs with it.

_LIVE_CTES = """
aud AS (SELECT * FROM campaign_audience WHERE _deleted = false),
consent AS (
  SELECT subscriber_key,
         bool_or(coalesce(lower(status) = 'unsubscribed', false)) AS unsub,
         bool_or(status IS NOT NULL) AS has_status
  FROM subscribers WHERE _deleted = false GROUP BY subscriber_key),
first_rows AS (
  SELECT campaign_id, subscriber_key, email,
         row_number() OVER (PARTITION BY campaign_id, subscriber_key
                            ORDER BY audience_row_id, email) AS rn
  FROM aud WHERE email IS NOT NULL AND email <> '' AND subscriber_key IS NOT NULL)
"""

REPAIRED_AUDIENCE_SQL = f"""
WITH {_LIVE_CTES}
SELECT f.campaign_id, f.subscriber_key, f.email,
       'validated: deduplicated, consent-checked' AS reason,
       TIMESTAMPTZ '2026-06-10 12:00:00+00' AS created_at
FROM first_rows f JOIN consent c ON f.subscriber_key = c.subscriber_key
WHERE f.rn = 1 AND NOT c.unsub AND c.has_status
"""

KEY_PROFILE_SQL = """
SELECT campaign_id, count(*) AS total_rows, count(DISTINCT subscriber_key) AS unique_keys,
       count(*) - count(DISTINCT subscriber_key) AS duplicate_rows
FROM campaign_audience WHERE _deleted = false GROUP BY campaign_id
"""

REPAIR_STATS_SQL = f"""
WITH {_LIVE_CTES},
repaired AS (
  SELECT f.campaign_id, count(*) AS n FROM first_rows f
  JOIN consent c ON f.subscriber_key = c.subscriber_key
  WHERE f.rn = 1 AND NOT c.unsub AND c.has_status GROUP BY 1),
prof AS (SELECT campaign_id, count(*) AS audience_rows, count(DISTINCT subscriber_key) AS uk
         FROM aud GROUP BY 1),
unsub AS (SELECT a.campaign_id, count(DISTINCT a.subscriber_key) AS n FROM aud a
          JOIN consent c ON a.subscriber_key = c.subscriber_key WHERE c.unsub GROUP BY 1)
SELECT p.campaign_id, p.audience_rows, coalesce(r.n, 0) AS repaired_rows,
       p.audience_rows - p.uk AS duplicate_rows, coalesce(u.n, 0) AS unsubscribed_members
FROM prof p LEFT JOIN repaired r ON r.campaign_id = p.campaign_id
LEFT JOIN unsub u ON u.campaign_id = p.campaign_id
"""

CONSENT_VIOLATIONS_SQL = f"""
WITH {_LIVE_CTES}
SELECT a.campaign_id, a.subscriber_key, count(*) AS audience_rows
FROM aud a JOIN consent c ON a.subscriber_key = c.subscriber_key
WHERE c.unsub GROUP BY 1, 2
"""

_CLASSIFIED_SQL = f"""
WITH {_LIVE_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, subscriber_key,
                               (email IS NULL OR email = '')
                               ORDER BY audience_row_id, email) AS rn
  FROM aud),
classified AS (
  SELECT r.campaign_id, r.audience_row_id,
         CASE WHEN r.email IS NULL OR r.email = '' THEN 'missing_email'
              WHEN r.subscriber_key IS NULL THEN 'null_key'
              WHEN r.rn > 1 THEN 'duplicate'
              WHEN c.subscriber_key IS NULL THEN 'unknown_subscriber'
              WHEN c.unsub THEN 'unsubscribed'
              WHEN NOT c.has_status THEN 'unknown_status'
              ELSE 'kept' END AS class
  FROM ranked r LEFT JOIN consent c ON r.subscriber_key = c.subscriber_key)
"""

REPAIR_AUDIT_SQL = _CLASSIFIED_SQL + """
SELECT campaign_id, audience_row_id, class, count(*) AS rows
FROM classified GROUP BY 1, 2, 3
"""

REPAIR_AUDIT_SUMMARY_SQL = _CLASSIFIED_SQL + """
SELECT campaign_id, class, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS share
FROM classified GROUP BY 1, 2
"""

DEFECT_SAMPLES_SQL = f"""
WITH {_LIVE_CTES},
keyed AS (
  SELECT campaign_id, subscriber_key, count(*) AS n,
         count(*) FILTER (WHERE email IS NULL OR email = '') AS missing
  FROM aud WHERE subscriber_key IS NOT NULL GROUP BY 1, 2),
defects AS (
  SELECT campaign_id, 'duplicate' AS defect, subscriber_key FROM keyed WHERE n >= 2
  UNION ALL SELECT campaign_id, 'missing_email', subscriber_key FROM keyed WHERE missing > 0
  UNION ALL SELECT k.campaign_id, 'unsubscribed', k.subscriber_key FROM keyed k
            JOIN consent c ON c.subscriber_key = k.subscriber_key WHERE c.unsub),
ranked AS (
  SELECT campaign_id, defect, subscriber_key,
         row_number() OVER (PARTITION BY campaign_id, defect ORDER BY subscriber_key) AS rank,
         count(*) OVER (PARTITION BY campaign_id, defect) AS keys_with_defect
  FROM defects)
SELECT campaign_id, defect, CAST(rank AS INTEGER) AS rank, subscriber_key, keys_with_defect
FROM ranked WHERE rank <= 5
"""
