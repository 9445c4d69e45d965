"""Per-campaign validation: freshness, source/warehouse parity and integrity counts.

A campaign PASSes only when its connection synced within the threshold, the
latest source export and the live warehouse copy hold the same number of
rows, and the live audience has no duplicate rows, missing emails or
unsubscribed members.  All checks are reported at once, with a plain-language
reason, so one job validates every campaign.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF
from sendready.operators.audience import key_facts, live_rows
from sendready.operators.freshness import DEFAULT_THRESHOLD_MINUTES, connection_freshness
from sendready.sources.exports import latest_data_lines


def source_counts(raw_export: DataFrame) -> DataFrame:
    """Data lines of each campaign's latest export."""
    return latest_data_lines(raw_export).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("source_rows"))


def warehouse_counts(audience: DataFrame) -> DataFrame:
    return live_rows(audience).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("warehouse_rows"))


def audience_parity(campaigns: DataFrame, raw_export: DataFrame, audience: DataFrame) -> DataFrame:
    """Per campaign: source rows against live warehouse rows (totals only)."""
    joined = (campaigns.select("campaign_id")
              .join(source_counts(raw_export), "campaign_id", "left")
              .join(warehouse_counts(audience), "campaign_id", "left")
              .fillna(0, ["source_rows", "warehouse_rows"]))
    s, w = F.col("source_rows"), F.col("warehouse_rows")
    return joined.select(
        "campaign_id", "source_rows", "warehouse_rows", F.abs(s - w).alias("difference"),
        F.when(s > w, "source").when(w > s, "warehouse").alias("larger_side"),
        (s == w).alias("passed"))


def integrity_counts(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per campaign with live rows: warehouse rows, duplicates, missing emails, unsubscribed."""
    return key_facts(audience, subscribers).groupBy("campaign_id").agg(
        F.sum("rows").alias("warehouse_rows"),
        (F.sum("rows") - F.count("subscriber_key")).alias("duplicate_rows"),
        F.sum("missing_email_rows").alias("missing_emails"),
        F.count_if("violates_consent").alias("unsubscribed_members"))


def validate_campaign_audiences(campaigns: DataFrame, sync_log: DataFrame, raw_export: DataFrame,
                                audience: DataFrame, subscribers: DataFrame,
                                as_of: dt.datetime = DEFAULT_AS_OF,
                                threshold_minutes: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """One row per campaign with every check, the verdict and its reason."""
    fresh = connection_freshness(sync_log, as_of, threshold_minutes).select(
        "connection_id", "last_success_at", "age_minutes", (~F.col("stale")).alias("fresh"))
    counts = ["source_rows", "warehouse_rows", "duplicate_rows", "missing_emails",
              "unsubscribed_members"]
    joined = (campaigns.select("campaign_id", "connection_id")
              .join(fresh, "connection_id", "left")
              .join(source_counts(raw_export), "campaign_id", "left")
              .join(integrity_counts(audience, subscribers), "campaign_id", "left")
              .fillna(0, counts)
              .withColumn("fresh", F.coalesce("fresh", F.lit(False)))
              .withColumn("parity", F.col("source_rows") == F.col("warehouse_rows")))
    passed = (F.col("fresh") & F.col("parity") & (F.col("duplicate_rows") == 0)
              & (F.col("missing_emails") == 0) & (F.col("unsubscribed_members") == 0))
    diff = F.col("source_rows") - F.col("warehouse_rows")
    reason = F.concat_ws("; ", F.array_compact(F.array(
        F.when(F.col("last_success_at").isNull(), F.lit("the copy has never synced"))
         .when(~F.col("fresh"), F.format_string(
             "the copy is stale: last successful sync %d minutes ago", F.col("age_minutes"))),
        F.when(diff > 0, F.format_string("the source has %d more rows than the warehouse", diff))
         .when(diff < 0, F.format_string("the warehouse has %d more rows than the source", -diff)),
        F.when(F.col("duplicate_rows") > 0, F.format_string(
            "%d rows repeat a subscriber (those people would get the email more than once)",
            F.col("duplicate_rows"))),
        F.when(F.col("missing_emails") > 0, F.format_string(
            "%d rows have no email address", F.col("missing_emails"))),
        F.when(F.col("unsubscribed_members") > 0, F.format_string(
            "%d members have unsubscribed", F.col("unsubscribed_members"))))))
    return joined.select(
        "campaign_id", "last_success_at", "fresh", "source_rows", "warehouse_rows", "parity",
        "duplicate_rows", "missing_emails", "unsubscribed_members",
        F.when(passed, "PASS").otherwise("FAIL").alias("verdict"),
        F.when(passed, F.lit("fresh, at parity and free of defects")).otherwise(reason)
        .alias("reason"))


# Expected-result SQL (DuckDB), used by the tests.

FRESHNESS_SQL = """
SELECT connection_id, max(succeeded_at) AS last_success_at, max(failed_at) AS last_failure_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-10 12:00:00+00') - epoch_us(max(succeeded_at)))
                  / 60000000.0) AS BIGINT) AS age_minutes,
       coalesce(max(succeeded_at) < TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 480 MINUTE,
                true) AS stale
FROM sync_log WHERE observed_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00'
GROUP BY connection_id
"""

_SOURCE_CTES = """
lines AS (SELECT DISTINCT ON (export_file, line_no) * FROM audience_export
          WHERE audience_row_id <> 'audience_row_id'),
latest AS (SELECT campaign_id, max(exported_at) AS exported_at FROM audience_export GROUP BY 1),
src AS (SELECT l.campaign_id, count(*) AS n FROM lines l
        JOIN latest t ON l.campaign_id = t.campaign_id AND l.exported_at = t.exported_at
        GROUP BY 1),
wh AS (SELECT campaign_id, count(*) AS n FROM campaign_audience WHERE _deleted = false GROUP BY 1)
"""

AUDIENCE_PARITY_SQL = f"""
WITH {_SOURCE_CTES}
SELECT c.campaign_id, coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows,
       abs(coalesce(s.n, 0) - coalesce(w.n, 0)) AS difference,
       CASE WHEN coalesce(s.n, 0) > coalesce(w.n, 0) THEN 'source'
            WHEN coalesce(w.n, 0) > coalesce(s.n, 0) THEN 'warehouse' END AS larger_side,
       coalesce(s.n, 0) = coalesce(w.n, 0) AS passed
FROM campaigns c LEFT JOIN src s ON s.campaign_id = c.campaign_id
LEFT JOIN wh w ON w.campaign_id = c.campaign_id
"""

VALIDATION_SQL = f"""
WITH {_SOURCE_CTES},
fresh AS (
  SELECT connection_id, max(succeeded_at) AS last_success_at FROM sync_log
  WHERE observed_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00' GROUP BY 1),
aud AS (SELECT * FROM campaign_audience WHERE _deleted = false),
unsub_keys AS (SELECT DISTINCT subscriber_key FROM subscribers
               WHERE _deleted = false AND lower(status) = 'unsubscribed'),
integ AS (
  SELECT campaign_id, count(*) - count(DISTINCT subscriber_key) AS duplicate_rows,
         count(*) FILTER (WHERE email IS NULL OR email = '') AS missing_emails,
         count(DISTINCT subscriber_key) FILTER (
           WHERE subscriber_key IN (SELECT subscriber_key FROM unsub_keys)) AS unsubscribed_members
  FROM aud GROUP BY 1),
v AS (
  SELECT c.campaign_id, f.last_success_at,
         coalesce(f.last_success_at >= TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 480 MINUTE,
                  false) AS fresh,
         coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows,
         coalesce(s.n, 0) = coalesce(w.n, 0) AS parity,
         coalesce(i.duplicate_rows, 0) AS duplicate_rows,
         coalesce(i.missing_emails, 0) AS missing_emails,
         coalesce(i.unsubscribed_members, 0) AS unsubscribed_members
  FROM campaigns c LEFT JOIN fresh f ON f.connection_id = c.connection_id
  LEFT JOIN src s ON s.campaign_id = c.campaign_id
  LEFT JOIN wh w ON w.campaign_id = c.campaign_id
  LEFT JOIN integ i ON i.campaign_id = c.campaign_id)
SELECT campaign_id, last_success_at, fresh, source_rows, warehouse_rows, parity, duplicate_rows,
       missing_emails, unsubscribed_members,
       CASE WHEN passed THEN 'PASS' ELSE 'FAIL' END AS verdict,
       CASE WHEN passed THEN 'fresh, at parity and free of defects' ELSE concat_ws('; ',
         CASE WHEN last_success_at IS NULL THEN 'the copy has never synced'
              WHEN NOT fresh THEN printf('the copy is stale: last successful sync %d minutes ago',
                CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-10 12:00:00+00')
                            - epoch_us(last_success_at)) / 60000000.0) AS BIGINT)) END,
         CASE WHEN source_rows > warehouse_rows
              THEN printf('the source has %d more rows than the warehouse', source_rows - warehouse_rows)
              WHEN source_rows < warehouse_rows
              THEN printf('the warehouse has %d more rows than the source', warehouse_rows - source_rows)
              END,
         CASE WHEN duplicate_rows > 0 THEN printf(
           '%d rows repeat a subscriber (those people would get the email more than once)',
           duplicate_rows) END,
         CASE WHEN missing_emails > 0 THEN printf('%d rows have no email address', missing_emails) END,
         CASE WHEN unsubscribed_members > 0
              THEN printf('%d members have unsubscribed', unsubscribed_members) END) END AS reason
FROM (SELECT *, fresh AND parity AND duplicate_rows = 0 AND missing_emails = 0
                AND unsubscribed_members = 0 AS passed FROM v)
"""
