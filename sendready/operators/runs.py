"""Publish-run outcomes from polled run records.

A run is decided by its first terminal record (``completed``, ``failed`` or
``skipped``) within the timeout after its first observation; otherwise it
timed out, and the last status seen before the deadline is reported.  One
window pass finds each run's start and one aggregation, on the same
partitioning, picks the deciding record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendready.functions import TERMINAL_RUN_STATUSES

COUNTERS = ["source_record_count", "records_processed", "records_updated", "records_failed"]
DETAIL = COUNTERS + ["error_message", "completed_at"]


def run_outcomes(runs: DataFrame, timeout_minutes: int = 10) -> DataFrame:
    """One row per run: campaign, outcome, decided_at, counters and last status."""
    w = Window.partitionBy("sync_run_id")
    start = F.min("observed_at").over(w)
    deadline = F.col("_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(timeout_minutes))
    rows = (runs.withColumn("_start", start).withColumn("_deadline", deadline)
            .where(F.col("observed_at") <= F.col("_deadline")))
    terminal = F.col("status").isin(*TERMINAL_RUN_STATUSES)
    per_run = rows.groupBy("sync_run_id").agg(
        F.min(F.struct("observed_at", "campaign_id")).getField("campaign_id").alias("campaign_id"),
        F.min("_deadline").alias("deadline"),
        F.min(F.when(terminal, F.struct("observed_at", "status", *DETAIL))).alias("d"),
        F.max(F.when(F.col("status").isNotNull(), F.struct("observed_at", "status")))
        .getField("status").alias("_last"))
    decided = F.col("d").isNotNull()
    return per_run.select(
        "sync_run_id", "campaign_id",
        F.when(decided, F.col("d.status")).otherwise(F.lit("timeout")).alias("outcome"),
        F.when(decided, F.col("d.observed_at")).otherwise(F.col("deadline")).alias("decided_at"),
        *[F.col(f"d.{c}").alias(c) for c in DETAIL],
        F.when(decided, F.col("d.status")).otherwise(F.col("_last")).alias("last_status"))


def publish_outcome_summary(runs: DataFrame, timeout_minutes: int = 10) -> DataFrame:
    """Per campaign: runs by outcome and failed records of the deciding records."""
    out = run_outcomes(runs, timeout_minutes)
    o = F.col("outcome")
    return out.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(o == F.lit(x)).alias(x) for x in ("completed", "failed", "skipped", "timeout")],
        F.sum(F.when(o.isin("completed", "failed"), F.coalesce("records_failed", F.lit(0)))
              .otherwise(0)).cast("long").alias("records_failed"))


_OUTCOMES_CTE = """
r AS (SELECT *, min(observed_at) OVER (PARTITION BY sync_run_id) AS start FROM publish_runs),
w AS (SELECT * FROM r WHERE observed_at <= start + INTERVAL 10 MINUTE),
dec AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sync_run_id ORDER BY observed_at, status,
    source_record_count NULLS FIRST, records_processed NULLS FIRST, records_updated NULLS FIRST,
    records_failed NULLS FIRST, error_message NULLS FIRST, completed_at NULLS FIRST) AS rn
  FROM w WHERE status IN ('completed', 'failed', 'skipped')) WHERE rn = 1),
runs AS (SELECT sync_run_id, arg_min(campaign_id, (observed_at, campaign_id)) AS campaign_id,
                min(start) + INTERVAL 10 MINUTE AS deadline,
                arg_max(status, (observed_at, status)) FILTER (WHERE status IS NOT NULL) AS last_seen
         FROM w GROUP BY 1),
outcomes AS (
  SELECT x.sync_run_id, x.campaign_id, coalesce(d.status, 'timeout') AS outcome,
         coalesce(d.observed_at, x.deadline) AS decided_at, d.source_record_count,
         d.records_processed, d.records_updated, d.records_failed, d.error_message,
         d.completed_at, coalesce(d.status, x.last_seen) AS last_status
  FROM runs x LEFT JOIN dec d ON d.sync_run_id = x.sync_run_id)
"""

RUN_STATUS_SQL = f"WITH {_OUTCOMES_CTE} SELECT * FROM outcomes"

PUBLISH_OUTCOME_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT campaign_id, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'completed') AS completed,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
       CAST(coalesce(sum(coalesce(records_failed, 0))
                     FILTER (WHERE outcome IN ('completed', 'failed')), 0) AS BIGINT)
         AS records_failed
FROM outcomes GROUP BY 1
"""
