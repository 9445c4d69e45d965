"""Send decisions: gate rows from the checks, and the campaign-level run and dashboard.

A failing campaign holds at once.  RELEASE needs a release approval within
the last 24 hours, a fresh copy at parity, and either a PASS or a verified
landing of the repaired audience.  Everything else holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF, ts_lit
from sendready.operators.gate import release_approvals

APPROVAL_HOURS = 24


def approved_campaigns(approvals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       hours: int = APPROVAL_HOURS) -> DataFrame:
    """Campaigns with a release approval in (as_of - hours, as_of]."""
    t = ts_lit(as_of)
    window = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0))
    return (release_approvals(approvals)
            .where((F.col("approved_at") > t - window) & (F.col("approved_at") <= t))
            .select("campaign_id").distinct().withColumn("approved", F.lit(True)))


def gate_decisions(verdicts: DataFrame, landings: DataFrame, approvals: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One HOLD/RELEASE row per campaign of ``verdicts`` for the send-flag log."""
    landed = landings.select("campaign_id", F.col("passed").alias("landed"))
    j = (verdicts.select("campaign_id", "fresh", "parity", "verdict")
         .join(landed, "campaign_id", "left")
         .join(approved_campaigns(approvals, as_of), "campaign_id", "left")
         .fillna(False, ["landed", "approved"]))
    release = (F.col("approved") & F.col("fresh") & F.col("parity")
               & ((F.col("verdict") == "PASS") | F.col("landed")))
    facts = F.concat_ws("; ", F.array_compact(F.array(
        F.concat(F.lit("verdict "), F.col("verdict")),
        F.when(~F.col("fresh"), F.lit("copy is stale")),
        F.when(~F.col("parity"), F.lit("source and warehouse differ")),
        F.when((F.col("verdict") == "FAIL") & F.col("landed"), F.lit("repaired audience verified")),
        F.when((F.col("verdict") == "FAIL") & ~F.col("landed"), F.lit("no verified repair")),
        F.when(F.col("approved"), F.lit("release approved")).otherwise(F.lit("no release approval")))))
    return j.select("campaign_id", F.when(release, "RELEASE").otherwise("HOLD").alias("status"),
                    facts.alias("reason"), ts_lit(as_of).alias("updated_at"))


def recent_approvals(approvals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, hours: int = APPROVAL_HOURS) -> DataFrame:
    """The latest approval of each (campaign_id, action) given in (as_of - hours, as_of]; a hold needs none."""
    t = ts_lit(as_of)
    recent = (F.col("approved_at") > t - F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0))) & (F.col("approved_at") <= t)
    return (approvals.where(recent & (F.lower("action") != "hold"))
            .groupBy("campaign_id", F.lower("action").alias("action")).agg(F.max("approved_at").alias("approved_at")))


def action_plan(verdicts: DataFrame, approvals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                hours: int = APPROVAL_HOURS) -> DataFrame:
    """The steps each campaign still needs, in order, and which of them may run.

    A hold needs no approval; any other step needs one given in (as_of - hours, as_of], and
    waits for every earlier step of its campaign.
    """
    defects = F.col("duplicate_rows") + F.col("missing_emails") + F.col("unsubscribed_members") > 0
    needed = F.array_compact(F.array(
        F.when(F.col("verdict") == "FAIL", "hold"), F.when(~F.col("fresh") | ~F.col("parity"), "sync"),
        F.when(defects, "repair"), F.when(defects, "publish"), F.lit("release")))
    so_far = Window.partitionBy("campaign_id").orderBy("step")
    allowed = (F.col("action") == "hold") | F.col("approved_at").isNotNull()
    return (verdicts.select("campaign_id", F.posexplode(needed).alias("step", "action"))
            .join(recent_approvals(approvals, as_of, hours), ["campaign_id", "action"], "left")
            .select("campaign_id", (F.col("step") + 1).alias("step"), "action", "approved_at",
                    F.bool_and(allowed).over(so_far).alias("may_run")))


def readiness_board(campaigns: DataFrame, verdicts: DataFrame, gate: DataFrame,
                    outcomes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    horizon_days: int = 14) -> DataFrame:
    """Campaigns scheduled in the next ``horizon_days`` with verdict, gate, last publish and freshness."""
    t = ts_lit(as_of)
    horizon = F.make_dt_interval(F.lit(horizon_days))
    upcoming = campaigns.where((F.col("scheduled_at") >= t) & (F.col("scheduled_at") <= t + horizon))
    last_run = outcomes.groupBy("campaign_id").agg(
        F.max(F.struct("decided_at", "sync_run_id", "outcome")).alias("lr"))
    return (upcoming.select("campaign_id", "campaign_name", "scheduled_at")
            .join(verdicts.select("campaign_id", "verdict", "fresh", "last_success_at", "reason"),
                  "campaign_id", "left")
            .join(gate.select("campaign_id", F.col("status").alias("gate_status"),
                              F.col("updated_at").alias("gate_updated_at")), "campaign_id", "left")
            .join(last_run, "campaign_id", "left")
            .select("campaign_id", "campaign_name", "scheduled_at", "verdict", "reason",
                    "gate_status", "gate_updated_at",
                    F.col("lr.outcome").alias("last_publish_outcome"),
                    F.col("lr.decided_at").alias("last_publish_at"), "fresh", "last_success_at"))


def _gate_decisions_sql() -> str:
    from sendready.plans.repair import REPAIRED_AUDIENCE_SQL
    from sendready.plans.validate import VALIDATION_SQL
    return f"""
WITH v AS ({VALIDATION_SQL}),
landed AS (SELECT DISTINCT campaign_id FROM ({REPAIRED_AUDIENCE_SQL})),
approved AS (SELECT DISTINCT campaign_id FROM send_approvals
             WHERE lower(action) = 'release'
               AND approved_at > TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 24 HOUR
               AND approved_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00'),
j AS (SELECT v.campaign_id, v.fresh, v.parity, v.verdict,
             l.campaign_id IS NOT NULL AS landed, a.campaign_id IS NOT NULL AS approved
      FROM v LEFT JOIN landed l ON l.campaign_id = v.campaign_id
      LEFT JOIN approved a ON a.campaign_id = v.campaign_id)
SELECT campaign_id,
       CASE WHEN approved AND fresh AND parity AND (verdict = 'PASS' OR landed)
            THEN 'RELEASE' ELSE 'HOLD' END AS status,
       concat_ws('; ', 'verdict ' || verdict,
                 CASE WHEN NOT fresh THEN 'copy is stale' END,
                 CASE WHEN NOT parity THEN 'source and warehouse differ' END,
                 CASE WHEN verdict = 'FAIL' AND landed THEN 'repaired audience verified' END,
                 CASE WHEN verdict = 'FAIL' AND NOT landed THEN 'no verified repair' END,
                 CASE WHEN approved THEN 'release approved' ELSE 'no release approval' END)
         AS reason,
       TIMESTAMPTZ '2026-06-10 12:00:00+00' AS updated_at
FROM j
"""


#: Expected-result SQL (DuckDB) for the decisions after a complete publish: a campaign
#: has a verified landing exactly when its repaired audience has rows.
GATE_DECISIONS_SQL = _gate_decisions_sql()


def _action_plan_sql() -> str:
    from sendready.plans.validate import VALIDATION_SQL
    defects = "duplicate_rows + missing_emails + unsubscribed_members > 0"
    return f"""
WITH v AS ({VALIDATION_SQL}),
needed AS (
  SELECT campaign_id, 1 AS place, 'hold' AS action FROM v WHERE verdict = 'FAIL'
  UNION ALL SELECT campaign_id, 2, 'sync' FROM v WHERE NOT (fresh AND parity)
  UNION ALL SELECT campaign_id, 3, 'repair' FROM v WHERE {defects}
  UNION ALL SELECT campaign_id, 4, 'publish' FROM v WHERE {defects}
  UNION ALL SELECT campaign_id, 5, 'release' FROM v),
dated AS (
  SELECT n.*, (SELECT max(a.approved_at) FROM send_approvals a
               WHERE a.campaign_id = n.campaign_id AND lower(a.action) = n.action AND n.action <> 'hold'
                 AND a.approved_at > TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 24 HOUR
                 AND a.approved_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00') AS approved_at
  FROM needed n)
SELECT campaign_id, row_number() OVER w AS step, action, approved_at,
       bool_and(action = 'hold' OR approved_at IS NOT NULL) OVER w AS may_run
FROM dated WINDOW w AS (PARTITION BY campaign_id ORDER BY place)
"""


#: Expected-result SQL (DuckDB) for the steps that campaigns need.
ACTION_PLAN_SQL = _action_plan_sql()
