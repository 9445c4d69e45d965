"""Audience checks beyond the repair: over-mailing, address collisions and repeat loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import is_missing, norm_email, utc_date
from sendready.operators.audience import live_rows
from sendready.operators.dedupe import first_by

AUDIENCE_COLUMNS = ["audience_row_id", "campaign_id", "subscriber_key", "email", "country",
                    "added_date", "_deleted", "_synced"]


def members_in_many_campaigns(audience: DataFrame, min_campaigns: int = 5) -> DataFrame:
    """Keys found in at least ``min_campaigns`` distinct live campaign audiences."""
    per_key = (live_rows(audience).where(F.col("subscriber_key").isNotNull())
               .groupBy("subscriber_key")
               .agg(F.count_distinct("campaign_id").alias("campaigns"),
                    F.count(F.lit(1)).alias("audience_rows")))
    return per_key.where(F.col("campaigns") >= min_campaigns)


def campaign_email_collisions(audience: DataFrame) -> DataFrame:
    """Per campaign, normalised addresses held by two or more distinct keys."""
    rows = (live_rows(audience)
            .where(F.col("subscriber_key").isNotNull() & ~is_missing("email"))
            .withColumn("email_norm", norm_email("email"))
            .where(F.col("email_norm") != F.lit("")))
    per_email = rows.groupBy("campaign_id", "email_norm").agg(
        F.count_distinct("subscriber_key").alias("n_keys"),
        F.array_sort(F.collect_set("subscriber_key")).alias("subscriber_keys"),
        F.count(F.lit(1)).alias("audience_rows"))
    return per_email.where(F.col("n_keys") >= 2)


def audience_email_drift(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per campaign, members whose audience email is not their subscriber's current email.

    The current email is that of the subscriber's most recently synced live
    row; both sides are compared after trimming and lower-casing, so only a
    different address counts, not its spelling.  Members without a live
    subscriber row, or without an email on either side, are left to the other
    checks.  The subscriber side is reduced to one row per key before the join.
    """
    current = (first_by(live_rows(subscribers).select("subscriber_key", "_synced", "email"),
                        ["subscriber_key"], ["_synced"], last=True)
               .where(~is_missing("email"))
               .select("subscriber_key", F.col("email").alias("subscriber_email")))
    members = (live_rows(audience)
               .where(F.col("subscriber_key").isNotNull() & ~is_missing("email"))
               .select("campaign_id", "subscriber_key", F.col("email").alias("audience_email"))
               .distinct())
    return (members.join(current, "subscriber_key")
            .where(norm_email("audience_email") != norm_email("subscriber_email"))
            .select("campaign_id", "subscriber_key", "audience_email", "subscriber_email"))


def campaign_defect_trend(audience: DataFrame) -> DataFrame:
    """Per campaign and sync day (UTC date of ``_synced``): rows delivered by that day's syncs,
    and how many lack an email, lack a key, or bring back a key the campaign already had.

    All warehouse rows count, deleted ones included, because the question is what each
    sync delivered.  A key's first row is its earliest by (``_synced``, row id), found by
    aggregation; rows are joined back on (campaign, key), so a key with many rows never
    sorts in one task.  Of identical copies of a first row, one is the first.
    """
    rows = audience.withColumn("sync_date", utc_date("_synced"))
    group = ["campaign_id", "subscriber_key"]
    keyed = rows.where(F.col("subscriber_key").isNotNull())
    first = keyed.groupBy(*group).agg(F.min(F.struct("_synced", "audience_row_id")).alias("f"))
    is_first = ((F.col("_synced") == F.col("f._synced"))
                & (F.col("audience_row_id") == F.col("f.audience_row_id")))
    repeats = (keyed.join(first, group)
               .groupBy("campaign_id", "subscriber_key", "sync_date", is_first.alias("is_first"))
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("campaign_id", "sync_date")
               .agg(F.sum(F.col("n") - F.col("is_first").cast("long")).alias("repeat_key_rows")))
    totals = rows.groupBy("campaign_id", "sync_date").agg(
        F.count(F.lit(1)).alias("synced_rows"),
        F.count_if(is_missing("email")).alias("missing_email_rows"),
        F.count_if(F.col("subscriber_key").isNull()).alias("null_key_rows"))
    return (totals.join(repeats, ["campaign_id", "sync_date"], "left")
            .fillna(0, ["repeat_key_rows"])
            .select("campaign_id", "sync_date", "synced_rows", "missing_email_rows",
                    "null_key_rows", "repeat_key_rows"))


def audience_repeat_loads(audience: DataFrame) -> DataFrame:
    """Per campaign: contents loaded more than once and row ids carried by conflicting contents."""
    contents = audience.groupBy(*AUDIENCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    repeats = contents.groupBy("campaign_id").agg(
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        F.sum(F.col("n") - 1).alias("surplus_rows"))
    conflicts = (contents.groupBy("campaign_id", "audience_row_id")
                 .agg(F.count(F.lit(1)).alias("contents"))
                 .where(F.col("contents") >= 2)
                 .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("conflicting_ids")))
    return (repeats.join(conflicts, "campaign_id", "left")
            .fillna(0, ["conflicting_ids"])
            .where((F.col("surplus_rows") > 0) | (F.col("conflicting_ids") > 0)))


# Expected-result SQL (DuckDB), used by the tests.

MANY_CAMPAIGNS_SQL = """
SELECT subscriber_key, count(DISTINCT campaign_id) AS campaigns, count(*) AS audience_rows
FROM campaign_audience WHERE _deleted = false AND subscriber_key IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT campaign_id) >= 5
"""

EMAIL_COLLISIONS_SQL = """
SELECT campaign_id, email_norm, count(DISTINCT subscriber_key) AS n_keys,
       list_sort(list_distinct(list(subscriber_key))) AS subscriber_keys, count(*) AS audience_rows
FROM (SELECT campaign_id, subscriber_key,
             lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm
      FROM campaign_audience
      WHERE _deleted = false AND subscriber_key IS NOT NULL AND email IS NOT NULL AND email <> '')
WHERE email_norm <> ''
GROUP BY 1, 2 HAVING count(DISTINCT subscriber_key) >= 2
"""

REPEAT_LOADS_SQL = """
WITH contents AS (
  SELECT audience_row_id, campaign_id, subscriber_key, email, country, added_date, _deleted,
         _synced, count(*) AS n
  FROM campaign_audience GROUP BY ALL),
rep AS (SELECT campaign_id, count(*) FILTER (WHERE n > 1) AS repeated_groups,
               sum(n - 1) AS surplus_rows FROM contents GROUP BY 1),
conf AS (SELECT campaign_id, count(*) AS conflicting_ids FROM (
           SELECT campaign_id, audience_row_id FROM contents GROUP BY 1, 2 HAVING count(*) >= 2)
         GROUP BY 1)
SELECT r.campaign_id, r.repeated_groups, CAST(r.surplus_rows AS BIGINT) AS surplus_rows,
       coalesce(c.conflicting_ids, 0) AS conflicting_ids
FROM rep r LEFT JOIN conf c ON c.campaign_id = r.campaign_id
WHERE r.surplus_rows > 0 OR coalesce(c.conflicting_ids, 0) > 0
"""

EMAIL_DRIFT_SQL = """
WITH cur AS (
  SELECT subscriber_key, email AS subscriber_email FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_key ORDER BY _synced DESC,
                                 email DESC NULLS LAST) AS rn
    FROM subscribers WHERE _deleted = false) WHERE rn = 1 AND email IS NOT NULL AND email <> ''),
mem AS (SELECT DISTINCT campaign_id, subscriber_key, email AS audience_email
        FROM campaign_audience
        WHERE _deleted = false AND subscriber_key IS NOT NULL AND email IS NOT NULL AND email <> '')
SELECT m.campaign_id, m.subscriber_key, m.audience_email, c.subscriber_email
FROM mem m JOIN cur c ON c.subscriber_key = m.subscriber_key
WHERE lower(regexp_replace(m.audience_email, '^\\s+|\\s+$', '', 'g'))
   <> lower(regexp_replace(c.subscriber_email, '^\\s+|\\s+$', '', 'g'))
"""

DEFECT_TREND_SQL = """
WITH r AS (SELECT *, CAST(_synced AT TIME ZONE 'UTC' AS DATE) AS sync_date FROM campaign_audience),
ranked AS (
  SELECT *, CASE WHEN subscriber_key IS NOT NULL THEN row_number() OVER (
              PARTITION BY campaign_id, subscriber_key ORDER BY _synced, audience_row_id) END AS rn
  FROM r)
SELECT campaign_id, sync_date, count(*) AS synced_rows,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS missing_email_rows,
       count(*) FILTER (WHERE subscriber_key IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE rn > 1) AS repeat_key_rows
FROM ranked GROUP BY 1, 2
"""
