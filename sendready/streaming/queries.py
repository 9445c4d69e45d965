"""The streaming jobs: what each stream aggregates and how its log resolves to a result.

``*_updates`` builds the streaming aggregation from a source stream;
``*_result`` turns the update log into the final table.  The aggregations
are order-independent (max/min of structs, counts), so the result does not
depend on arrival order or on how the input was split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import DEFAULT_AS_OF, ts_lit
from sendready.operators.freshness import DEFAULT_THRESHOLD_MINUTES, stale_expr
from sendready.operators.gate import REASON_LIMIT
from sendready.operators.runs import DETAIL, run_outcomes
from sendready.plans.engagement import EVENT_COLUMNS
from sendready.sources.tables import SCHEMAS
from sendready.streaming.io import UpdateLog

# Send gate -------------------------------------------------------------------------------

GATE_LOG = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("w", T.StructType([
        T.StructField("updated_at", T.TimestampType()), T.StructField("is_hold", T.BooleanType()),
        T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())]))])


def gate_updates(flags: DataFrame) -> DataFrame:
    """Running deciding write per campaign: latest second, HOLD first within it."""
    return flags.groupBy("campaign_id").agg(F.max(F.struct(
        "updated_at", (F.col("status") == F.lit("HOLD")).alias("is_hold"), "status",
        "reason")).alias("w"))


def gate_result(log: UpdateLog) -> DataFrame:
    cur = log.latest(GATE_LOG, ["campaign_id"])
    return cur.select("campaign_id", F.col("w.status").alias("status"),
                      F.substring("w.reason", 1, REASON_LIMIT).alias("reason"),
                      F.col("w.updated_at").alias("updated_at"))


# Freshness -------------------------------------------------------------------------------

FRESHNESS_LOG = T.StructType([
    T.StructField("connection_id", T.StringType()),
    T.StructField("last_success_at", T.TimestampType()),
    T.StructField("last_failure_at", T.TimestampType())])


def freshness_updates(sync_log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return (sync_log.where(F.col("observed_at") <= ts_lit(as_of)).groupBy("connection_id")
            .agg(F.max("succeeded_at").alias("last_success_at"),
                 F.max("failed_at").alias("last_failure_at")))


def freshness_result(log: UpdateLog, as_of: dt.datetime = DEFAULT_AS_OF,
                     threshold_minutes: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    cur = log.latest(FRESHNESS_LOG, ["connection_id"])
    return cur.withColumn("stale", stale_expr(F.col("last_success_at"), as_of, threshold_minutes))


FRESHNESS_STREAM_SQL = """
SELECT connection_id, max(succeeded_at) AS last_success_at, max(failed_at) AS last_failure_at,
       coalesce(max(succeeded_at) < TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 480 MINUTE,
                true) AS stale
FROM sync_log WHERE observed_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00'
GROUP BY connection_id
"""


# Event de-duplication --------------------------------------------------------------------

EVENT_LOG = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("e", T.StructType([
        T.StructField("_synced", T.TimestampType()), T.StructField("subscriber_key", T.StringType()),
        T.StructField("event_type", T.StringType()), T.StructField("event_date", T.DateType()),
        T.StructField("campaign_id", T.StringType())]))])


def event_dedupe_updates(events: DataFrame) -> DataFrame:
    """Earliest delivery per event id; a later-arriving earlier delivery replaces it."""
    return events.groupBy("event_id").agg(F.min(F.struct(
        "_synced", "subscriber_key", "event_type", "event_date", "campaign_id")).alias("e"))


def event_dedupe_result(log: UpdateLog) -> DataFrame:
    cur = log.latest(EVENT_LOG, ["event_id"])
    return cur.select("event_id", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS[1:]])


# Hourly arrivals -------------------------------------------------------------------------

ARRIVAL_LOG = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("event_id", T.StringType()), T.StructField("arrivals", T.LongType())])


def arrival_updates(events: DataFrame, width: str = "1 hour") -> DataFrame:
    """Arrivals per (campaign, hour of ``_synced``, event id).

    There is no watermark: a late row still lands in its hour, and state is kept
    for every hour.  Keeping the event id in the key lets the distinct count be
    exact without a distinct aggregate in the stream.
    """
    w = F.window("_synced", width)
    return (events.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", w.alias("w"), "event_id")
            .agg(F.count(F.lit(1)).alias("arrivals"))
            .select("campaign_id", F.col("w.start").alias("window_start"), "event_id", "arrivals"))


HOURLY_ARRIVALS_SQL = """
SELECT campaign_id, time_bucket(INTERVAL 1 HOUR, _synced) AS window_start, count(*) AS arrivals,
       count(DISTINCT event_id) AS distinct_events
FROM engagement_events WHERE campaign_id IS NOT NULL GROUP BY 1, 2
"""


def arrival_result(log: UpdateLog) -> DataFrame:
    cur = log.latest(ARRIVAL_LOG, ["campaign_id", "window_start", "event_id"])
    return cur.groupBy("campaign_id", "window_start").agg(
        F.sum("arrivals").alias("arrivals"), F.count(F.lit(1)).alias("distinct_events"))


# Sync outcomes after a baseline ----------------------------------------------------------

DEFAULT_BASELINE_AT = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

OUTCOME_LOG = T.StructType([
    T.StructField("connection_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("v", T.TimestampType()), T.StructField("base_success", T.TimestampType()),
    T.StructField("base_failure", T.TimestampType()),
    T.StructField("first_observed_at", T.TimestampType())])


def outcome_updates(sync_log: DataFrame, baseline_at: dt.datetime = DEFAULT_BASELINE_AT) -> DataFrame:
    """Per connection: the baseline maxima (polls up to ``baseline_at``) and, for every
    distinct success or failure time seen later, its first observation."""
    t0 = ts_lit(baseline_at)
    before = F.col("observed_at") <= t0
    nul = F.lit(None).cast("timestamp")
    items = F.filter(F.array(
        F.when(before, F.struct(F.lit("base").alias("kind"), nul.alias("v"),
                                F.col("succeeded_at").alias("bs"), F.col("failed_at").alias("bf"),
                                nul.alias("obs"))),
        F.when(~before & F.col("succeeded_at").isNotNull(),
               F.struct(F.lit("succeeded").alias("kind"), F.col("succeeded_at").alias("v"),
                        nul.alias("bs"), nul.alias("bf"), F.col("observed_at").alias("obs"))),
        F.when(~before & F.col("failed_at").isNotNull(),
               F.struct(F.lit("failed").alias("kind"), F.col("failed_at").alias("v"),
                        nul.alias("bs"), nul.alias("bf"), F.col("observed_at").alias("obs")))),
        lambda x: x.isNotNull())
    return (sync_log.select("connection_id", F.inline(items))
            .groupBy("connection_id", "kind", "v")
            .agg(F.max("bs").alias("base_success"), F.max("bf").alias("base_failure"),
                 F.min("obs").alias("first_observed_at")))


def decide_outcomes(state: DataFrame) -> DataFrame:
    """First new success or failure per connection from the baseline and candidate rows."""
    base = state.where(F.col("kind") == "base").select("connection_id", "base_success",
                                                       "base_failure")
    cand = (state.where(F.col("kind") != "base").select("connection_id", "kind", "v",
                                                        "first_observed_at")
            .join(base, "connection_id", "left"))
    valid = (((F.col("kind") == "succeeded") & ~F.col("v").eqNullSafe(F.col("base_success")))
             | ((F.col("kind") == "failed") & ~F.col("v").eqNullSafe(F.col("base_failure"))))
    # Success is tested first: at equal observation times 'succeeded' sorts before 'failed'.
    order = F.struct("first_observed_at", (F.col("kind") != "succeeded").alias("k"), "v", "kind")
    best = cand.where(valid).groupBy("connection_id").agg(F.min(order).alias("b"))
    return best.select("connection_id", F.col("b.kind").alias("outcome"), F.col("b.v").alias("at"),
                       F.col("b.first_observed_at").alias("observed_at"))


def outcome_result(log: UpdateLog) -> DataFrame:
    return decide_outcomes(log.latest(OUTCOME_LOG, ["connection_id", "kind", "v"]))


SYNC_OUTCOMES_SQL = """
WITH base AS (
  SELECT connection_id, max(succeeded_at) AS bs, max(failed_at) AS bf FROM sync_log
  WHERE observed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1),
rows AS (
  SELECT s.connection_id, s.observed_at, s.succeeded_at, s.failed_at,
         s.succeeded_at IS NOT NULL AND s.succeeded_at IS DISTINCT FROM b.bs AS new_s,
         s.failed_at IS NOT NULL AND s.failed_at IS DISTINCT FROM b.bf AS new_f
  FROM sync_log s LEFT JOIN base b ON b.connection_id = s.connection_id
  WHERE s.observed_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'),
ranked AS (
  SELECT connection_id, observed_at,
         CASE WHEN new_s THEN 'succeeded' ELSE 'failed' END AS outcome,
         CASE WHEN new_s THEN succeeded_at ELSE failed_at END AS "at",
         row_number() OVER (PARTITION BY connection_id ORDER BY observed_at,
                            CASE WHEN new_s THEN 0 ELSE 1 END,
                            CASE WHEN new_s THEN succeeded_at ELSE failed_at END) AS rn
  FROM rows WHERE new_s OR new_f)
SELECT connection_id, outcome, "at", observed_at FROM ranked WHERE rn = 1
"""


# Publish-run status -----------------------------------------------------------------------

RUN_LOG = T.StructType([
    T.StructField("sync_run_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("run", T.StructType([T.StructField("campaign_id", T.StringType())])),
    T.StructField("detail", T.StructType([SCHEMAS["publish_runs"][c] for c in DETAIL]))])


def run_status_updates(runs: DataFrame) -> DataFrame:
    """Every distinct observation of a publish run, once however often it arrives."""
    return runs.groupBy("sync_run_id", "status", "observed_at").agg(
        F.min(F.struct("campaign_id")).alias("run"), F.min(F.struct(*DETAIL)).alias("detail"))


def run_status_result(log: UpdateLog, timeout_minutes: int = 10) -> DataFrame:
    """Terminal status or timeout per run.  A late record can still move a run's start, so the
    outcome is decided from all observations when it is read."""
    seen = log.latest(RUN_LOG, ["sync_run_id", "status", "observed_at"])
    return run_outcomes(seen.select("sync_run_id", "status", "observed_at", "run.*", "detail.*"), timeout_minutes)
