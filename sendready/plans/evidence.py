"""After the sends: what was known at each release, and who got the campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import TERMINAL_RUN_STATUSES, norm_event_type
from sendready.operators.asof import latest_at_or_before
from sendready.operators.audience import consent_by_key
from sendready.operators.freshness import DEFAULT_THRESHOLD_MINUTES
from sendready.operators.gate import APPROVAL_HOURS
from sendready.operators.merge import side_by_side
from sendready.plans.repair import REPAIRED_AUDIENCE_SQL, repaired_audience

ACTIONS = ("publish", "release", "repair", "sync")
PERSON = ["campaign_id", "subscriber_key"]


def release_evidence(flags: DataFrame, campaigns: DataFrame, sync_log: DataFrame, approvals: DataFrame,
                     runs: DataFrame) -> DataFrame:
    """For every RELEASE write, what the logs said up to that moment: the copy's last successful sync
    and whether it was fresh, the actions approved in the 24 hours before, and how the last
    finished publish ended.  A HOLD in the same second keeps a release from taking effect."""
    release = ["campaign_id", "updated_at"]
    releases = (flags.groupBy(*release).agg(F.bool_or(F.col("status") == "RELEASE").alias("released"),
                                            (~F.bool_or(F.col("status") == "HOLD")).alias("took_effect"))
                .where("released").drop("released"))
    synced = latest_at_or_before(
        releases.join(campaigns.select("campaign_id", "connection_id"), "campaign_id", "left"), sync_log,
        ["connection_id"], "updated_at", "observed_at", "last_success_at", value="succeeded_at")
    # Of publishes that were seen to end at the same time, a failed one counts, then a skipped one.
    ends = runs.where(F.col("status").isin(*TERMINAL_RUN_STATUSES)).withColumn("end", F.struct(
        "observed_at", F.array_position(F.lit(["completed", "skipped", "failed"]), F.col("status")).alias("weight"), "status"))
    published = latest_at_or_before(synced, ends, ["campaign_id"], "updated_at", "observed_at", "end", value="end")
    asked = releases.select(*release, F.explode(F.lit(list(ACTIONS))).alias("action"))
    given = approvals.select("campaign_id", F.lower("action").alias("action"), "approved_at").where(F.col("action").isin(*ACTIONS))
    found = latest_at_or_before(asked, given, ["campaign_id", "action"], "updated_at", "approved_at", "last_approval")
    since = F.col("updated_at") - F.make_dt_interval(hours=F.lit(APPROVAL_HOURS))
    approved = (found.where(F.col("last_approval") >= since).groupBy(*release)
                .agg(F.array_sort(F.collect_set("action")).alias("approved")))
    latest_sync = F.col("updated_at") - F.make_dt_interval(mins=F.lit(DEFAULT_THRESHOLD_MINUTES))
    return published.join(approved, release, "left").select(
        *release, "took_effect", "last_success_at", F.coalesce(F.col("last_success_at") >= latest_sync, F.lit(False)).alias("fresh"),
        F.coalesce("approved", F.array().cast("array<string>")).alias("approved"), F.col("end.status").alias("publish_status"))


def deliveries(events: DataFrame, audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per campaign and person cleared for it or reached by it: ``outcome`` (reached, bounced,
    missed or uncleared), the cleared ``email``, and whether the person has ``unsubscribed``."""
    kind = norm_event_type("event_type")
    got = (events.where(kind.isin("send", "bounce") & F.col("campaign_id").isNotNull() & F.col("subscriber_key").isNotNull())
           .groupBy(*PERSON).agg(F.bool_or(kind == "send").alias("sent"), F.bool_or(kind == "bounce").alias("bounced"))
           .where("sent"))
    both = side_by_side(repaired_audience(audience, subscribers).select(*PERSON, "email"), got, PERSON)
    outcome = (F.when(F.col("old").isNull(), "uncleared").when(F.col("new").isNull(), "missed")
               .when(F.col("new.bounced"), "bounced").otherwise("reached"))
    people = both.select(*PERSON, outcome.alias("outcome"), F.col("old.email").alias("email"))
    return (people.join(consent_by_key(subscribers).select("subscriber_key", "unsubscribed"), "subscriber_key", "left")
            .fillna(False, ["unsubscribed"]).select(*people.columns, "unsubscribed"))


def delivery_counts(people: DataFrame) -> DataFrame:
    """People per campaign by what became of them."""
    def count(*outcomes: str) -> F.Column:
        return F.count_if(F.col("outcome").isin(*outcomes))
    return people.groupBy("campaign_id").agg(
        count("reached", "bounced", "missed").alias("cleared"), count("reached", "bounced", "uncleared").alias("sent"),
        count("reached").alias("reached"), count("bounced").alias("bounced"), count("missed").alias("missed"),
        count("uncleared").alias("uncleared"),
        F.count_if((F.col("outcome") == "uncleared") & F.col("unsubscribed")).alias("uncleared_unsubscribed"))


RELEASE_EVIDENCE_SQL = """
WITH r AS (SELECT campaign_id, updated_at, NOT bool_or(status = 'HOLD') AS took_effect FROM send_flags
           GROUP BY 1, 2 HAVING bool_or(status = 'RELEASE')),
s AS (SELECT r.campaign_id, r.updated_at, max(l.succeeded_at) AS last_success_at
      FROM r JOIN campaigns c ON c.campaign_id = r.campaign_id
      JOIN sync_log l ON l.connection_id = c.connection_id AND l.observed_at <= r.updated_at GROUP BY 1, 2),
a AS (SELECT r.campaign_id, r.updated_at, list_sort(list(DISTINCT lower(action))) AS approved
      FROM r JOIN send_approvals a ON a.campaign_id = r.campaign_id AND a.approved_at <= r.updated_at
        AND a.approved_at >= r.updated_at - INTERVAL 24 HOUR
      WHERE lower(action) IN ('publish', 'release', 'repair', 'sync') GROUP BY 1, 2),
p AS (SELECT r.campaign_id, r.updated_at, p.status FROM r JOIN publish_runs p ON p.campaign_id = r.campaign_id AND p.observed_at <= r.updated_at
      WHERE p.status IN ('completed', 'failed', 'skipped')
      QUALIFY row_number() OVER (PARTITION BY r.campaign_id, r.updated_at
        ORDER BY observed_at DESC, p.status = 'failed' DESC, p.status = 'skipped' DESC) = 1)
SELECT r.campaign_id, r.updated_at, took_effect, last_success_at,
       coalesce(last_success_at >= r.updated_at - INTERVAL 480 MINUTE, false) AS fresh, coalesce(approved, []) AS approved,
       p.status AS publish_status
FROM r LEFT JOIN s ON s.campaign_id = r.campaign_id AND s.updated_at = r.updated_at
LEFT JOIN a ON a.campaign_id = r.campaign_id AND a.updated_at = r.updated_at
LEFT JOIN p ON p.campaign_id = r.campaign_id AND p.updated_at = r.updated_at
"""

DELIVERIES_SQL = f"""
WITH cleared AS (SELECT campaign_id, subscriber_key FROM ({REPAIRED_AUDIENCE_SQL})),
events AS (SELECT DISTINCT campaign_id, subscriber_key, lower(trim(event_type)) AS kind FROM engagement_events
           WHERE campaign_id IS NOT NULL AND subscriber_key IS NOT NULL AND event_type IS NOT NULL),
gone AS (SELECT DISTINCT subscriber_key FROM subscribers WHERE _deleted = false AND lower(status) = 'unsubscribed'),
people AS (
  SELECT campaign_id, subscriber_key, (campaign_id, subscriber_key) IN (FROM cleared) AS cleared,
         (campaign_id, subscriber_key, 'send') IN (FROM events) AS sent, (campaign_id, subscriber_key, 'bounce') IN (FROM events) AS bounced,
         subscriber_key IN (FROM gone) AS gone
  FROM (FROM cleared UNION SELECT campaign_id, subscriber_key FROM events WHERE kind = 'send'))
SELECT campaign_id, count(*) FILTER (cleared) AS cleared, count(*) FILTER (sent) AS sent,
       count(*) FILTER (cleared AND sent AND NOT bounced) AS reached, count(*) FILTER (cleared AND sent AND bounced) AS bounced,
       count(*) FILTER (cleared AND NOT sent) AS missed, count(*) FILTER (sent AND NOT cleared) AS uncleared,
       count(*) FILTER (sent AND NOT cleared AND gone) AS uncleared_unsubscribed
FROM people GROUP BY 1
"""
