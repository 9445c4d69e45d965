"""The send gate: current HOLD/RELEASE per campaign and audits of the flag log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.operators.asof import latest_at_or_before

REASON_LIMIT = 500
APPROVAL_HOURS = 24


def current_gate(flags: DataFrame, reason_limit: int = REASON_LIMIT) -> DataFrame:
    """Per campaign the deciding write: latest second wins, HOLD wins a tie at that second.

    The choice is one aggregation of a struct (time, is-HOLD, status, reason),
    so it combines map-side and identical repeats cost nothing.
    """
    best = flags.groupBy("campaign_id").agg(F.max(F.struct(
        "updated_at", (F.col("status") == F.lit("HOLD")).alias("is_hold"), "status",
        "reason")).alias("w"))
    return best.select("campaign_id", F.col("w.status").alias("status"),
                       F.substring("w.reason", 1, reason_limit).alias("reason"),
                       F.col("w.updated_at").alias("updated_at"))


def release_approvals(approvals: DataFrame) -> DataFrame:
    return approvals.where(F.lower("action") == F.lit("release"))


def release_without_approval(flags: DataFrame, approvals: DataFrame) -> DataFrame:
    """RELEASE writes with no release approval of the campaign in the preceding 24 hours."""
    writes = (flags.where(F.col("status") == F.lit("RELEASE"))
              .select("campaign_id", "updated_at", "reason").distinct())
    found = latest_at_or_before(writes, release_approvals(approvals), ["campaign_id"],
                                "updated_at", "approved_at", "last_release_approval_at")
    lacking = (F.col("last_release_approval_at").isNull()
               | (F.col("last_release_approval_at") < F.col("updated_at")
                  - F.make_dt_interval(F.lit(0), F.lit(APPROVAL_HOURS), F.lit(0))))
    return found.where(lacking).select("campaign_id", "updated_at", "reason",
                                       "last_release_approval_at")


CURRENT_GATE_SQL = """
SELECT campaign_id, status, substring(reason, 1, 500) AS reason, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC,
                               (status = 'HOLD') DESC, status DESC, reason DESC NULLS LAST) AS rn
  FROM send_flags) WHERE rn = 1
"""

RELEASE_WITHOUT_APPROVAL_SQL = """
WITH writes AS (SELECT DISTINCT campaign_id, updated_at, reason FROM send_flags
                WHERE status = 'RELEASE'),
appr AS (SELECT campaign_id, approved_at FROM send_approvals WHERE lower(action) = 'release')
SELECT w.campaign_id, w.updated_at, w.reason,
       (SELECT max(a.approved_at) FROM appr a WHERE a.campaign_id = w.campaign_id
          AND a.approved_at <= w.updated_at) AS last_release_approval_at
FROM writes w
WHERE NOT EXISTS (SELECT 1 FROM appr a WHERE a.campaign_id = w.campaign_id
                  AND a.approved_at BETWEEN w.updated_at - INTERVAL 24 HOUR AND w.updated_at)
"""
