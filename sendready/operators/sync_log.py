"""Derivations of the polled replication status: sync events and stale periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendready.functions import minutes_between, ts_lit
from sendready.operators.freshness import DEFAULT_THRESHOLD_MINUTES


def sync_events(sync_log: DataFrame) -> DataFrame:
    """Distinct successes and failures per connection, first seen and how many polls showed them."""
    outcomes = F.array(F.struct(F.lit("succeeded").alias("outcome"), F.col("succeeded_at").alias("at")),
                       F.struct(F.lit("failed").alias("outcome"), F.col("failed_at").alias("at")))
    seen = (sync_log.select("connection_id", "observed_at", F.inline(outcomes))
            .where(F.col("at").isNotNull()))
    return seen.groupBy("connection_id", "outcome", "at").agg(
        F.min("observed_at").alias("first_observed_at"), F.count(F.lit(1)).alias("polls"))


def stale_intervals(sync_log: DataFrame, as_of: dt.datetime,
                    threshold_minutes: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """Per connection, the periods when the copy was older than the threshold.

    Successes are reduced to distinct times (partial aggregation) before the
    per-connection window, so the window sees one row per success, not per poll.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(threshold_minutes))
    succ = (sync_log.where(F.col("succeeded_at").isNotNull())
            .select("connection_id", "succeeded_at").distinct())
    w = Window.partitionBy("connection_id").orderBy("succeeded_at")
    nxt = F.lead("succeeded_at").over(w)
    spans = succ.select("connection_id", (F.col("succeeded_at") + gap).alias("stale_from"),
                        nxt.alias("stale_to"))
    asof = ts_lit(as_of)
    periods = spans.where((F.col("stale_to").isNotNull() & (F.col("stale_to") > F.col("stale_from")))
                          | (F.col("stale_to").isNull() & (F.col("stale_from") < asof)))
    never = (sync_log.groupBy("connection_id")
             .agg(F.count("succeeded_at").alias("n")).where(F.col("n") == 0)
             .select("connection_id", F.lit(None).cast("timestamp").alias("stale_from"),
                     F.lit(None).cast("timestamp").alias("stale_to")))
    return periods.unionByName(never).withColumn(
        "minutes", minutes_between("stale_from", F.coalesce("stale_to", asof)))


SYNC_EVENTS_SQL = """
SELECT connection_id, outcome, "at", min(observed_at) AS first_observed_at, count(*) AS polls FROM (
  SELECT connection_id, observed_at, 'succeeded' AS outcome, succeeded_at AS "at" FROM sync_log
  UNION ALL SELECT connection_id, observed_at, 'failed', failed_at FROM sync_log)
WHERE "at" IS NOT NULL GROUP BY 1, 2, 3
"""

STALE_INTERVALS_SQL = """
WITH s AS (SELECT DISTINCT connection_id, succeeded_at FROM sync_log WHERE succeeded_at IS NOT NULL),
spans AS (SELECT connection_id, succeeded_at + INTERVAL 480 MINUTE AS stale_from,
                 lead(succeeded_at) OVER (PARTITION BY connection_id ORDER BY succeeded_at) AS stale_to
          FROM s),
periods AS (
  SELECT * FROM spans WHERE (stale_to IS NOT NULL AND stale_to > stale_from)
     OR (stale_to IS NULL AND stale_from < TIMESTAMPTZ '2026-06-10 12:00:00+00')
  UNION ALL
  SELECT connection_id, NULL, NULL FROM sync_log GROUP BY 1 HAVING count(succeeded_at) = 0)
SELECT connection_id, stale_from, stale_to,
       CAST(floor((epoch_us(coalesce(stale_to, TIMESTAMPTZ '2026-06-10 12:00:00+00'))
                   - epoch_us(stale_from)) / 60000000.0) AS BIGINT) AS minutes
FROM periods
"""
