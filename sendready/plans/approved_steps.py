"""Carry out each campaign's pre-send steps as far as people approved them.

Failing campaigns are held before anything else.  Then each campaign takes the steps that it
needs, in order, up to the first one that nobody approved: re-sync its copy from the latest
export, repair the audience, publish the repaired audience, release the send.  Only the rows
of campaigns that take a step are read and written for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF, added_date_ok, ts_lit
from sendready.operators.audience import live_rows
from sendready.plans import exports, publish, repair, validate
from sendready.plans.decisions import recent_approvals
from sendready.plans.exports import SYNC_SNAPSHOT_SQL
from sendready.plans.repair import REPAIRED_AUDIENCE_SQL
from sendready.plans.validate import VALIDATION_SQL
from sendready.sources.exports import latest_data_lines, latest_exports
from sendready.sources.parts import PartedTable

DEFECTS = ["duplicate_rows", "missing_emails", "unsubscribed_members"]


def run_steps(campaigns: DataFrame, sync_log: DataFrame, raw_export: DataFrame, audience: DataFrame, subscribers: DataFrame,
              approvals: DataFrame, destination: PartedTable, keep: Callable[[str, DataFrame], DataFrame],
              write_flags: Callable[[DataFrame], None], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per campaign: the step at which it stopped (NULL if none), the last send flag written
    for it, its live rows, the export lines that a re-sync left out, and the rows published.

    ``keep`` writes a named table once and reads it back; ``write_flags`` appends to the send-flag
    log.  A release is written a second after the hold that it replaces, and only when the
    published audience landed exactly."""
    def flags(rows: DataFrame, status: str, reason: F.Column, seconds: int) -> None:
        write_flags(rows.select("campaign_id", F.lit(status).alias("status"), reason.alias("reason"),
                                (ts_lit(as_of) + F.make_dt_interval(secs=F.lit(seconds))).alias("updated_at")))

    def only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
        return rows.join(chosen.select("campaign_id"), "campaign_id", "left_semi")

    verdicts = keep("verdicts", validate.validate_campaign_audiences(
        campaigns, sync_log, raw_export, audience, subscribers, as_of))
    flags(verdicts.where("verdict = 'FAIL'"), "HOLD", F.col("reason"), 0)

    approved = recent_approvals(approvals, as_of).groupBy("campaign_id").agg(F.collect_set("action").alias("approved"))
    exported = latest_exports(raw_export).select("campaign_id", F.lit(True).alias("exported"))
    defects = sum((F.col(d) for d in DEFECTS[1:]), F.col(DEFECTS[0])) > 0

    def may(action: str) -> F.Column:
        return F.coalesce(F.array_contains("approved", action), F.lit(False))
    needs_sync, may_sync = ~F.col("fresh") | ~F.col("parity"), may("sync") & F.coalesce("exported", F.lit(False))
    asked = keep("sync_steps", verdicts.join(approved, "campaign_id", "left").join(exported, "campaign_id", "left").select(
        "campaign_id", "verdict", "approved", F.col("warehouse_rows").alias("live_rows"), defects.alias("defects"),
        (needs_sync & may_sync).alias("synced"), (needs_sync & ~may_sync).alias("stopped")))

    to_sync = asked.where("synced")
    healed = keep("healed_audience", exports.sync_snapshot(only(raw_export, to_sync), only(audience, to_sync), as_of))
    after = validate.integrity_counts(healed, subscribers).select(
        "campaign_id", F.col("warehouse_rows").alias("rows_after"), defects.alias("defects_after"))
    skipped = (latest_data_lines(only(raw_export, to_sync)).where(~added_date_ok("added_date"))
               .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("skipped")))
    synced, faulty = F.col("synced"), F.when(F.col("synced"), F.coalesce("defects_after", F.lit(False))).otherwise(F.col("defects"))
    steps = keep("repair_steps", asked.join(after, "campaign_id", "left").join(skipped, "campaign_id", "left").select(
        "campaign_id", "verdict", "approved", F.when(synced, F.coalesce("rows_after", F.lit(0))).otherwise(F.col("live_rows")).alias("live_rows"),
        F.when(synced, F.coalesce("skipped", F.lit(0))).alias("skipped_lines"), "synced",
        F.when(F.col("stopped"), "sync").when(faulty & ~may("repair"), "repair").when(faulty & ~may("publish"), "publish").alias("stopped_at"),
        (~F.col("stopped") & faulty & may("repair")).alias("repaired")))

    to_repair = steps.where("repaired")
    rows = only(live_rows(healed), to_repair).unionByName(
        only(live_rows(audience), to_repair.where("not synced")).select(*healed.columns))
    repaired = keep("repaired_audience", repair.repaired_audience(rows, subscribers, as_of))
    to_publish = to_repair.where("stopped_at is null")
    ready = only(repaired, to_publish)
    publish.publish_mirror(ready, destination, to_publish)
    landing = publish.verify_landing(ready, destination.read(to_publish)).select(
        "campaign_id", F.col("landed_rows"), F.col("passed"))

    # A published audience without rows has nothing to land.
    published = F.col("repaired") & F.col("stopped_at").isNull()
    release = F.col("stopped_at").isNull() & may("release") & (~published | F.coalesce("passed", F.lit(True)))
    result = keep("steps", steps.join(landing, "campaign_id", "left").select(
        "campaign_id", F.coalesce("stopped_at", F.when(~release, "release")).alias("stopped_at"),
        F.when(release, "RELEASE").when(F.col("verdict") == "FAIL", "HOLD").alias("gate"), "live_rows", "skipped_lines",
        F.when(published, F.coalesce("landed_rows", F.lit(0))).alias("published_rows")))
    flags(result.where("gate = 'RELEASE'"), "RELEASE", F.lit("all steps done as approved"), 1)
    return result


#: Expected result (DuckDB) when nothing was published before.
APPROVED_STEPS_SQL = f"""
WITH v AS MATERIALIZED ({VALIDATION_SQL}),
approved AS (
  SELECT campaign_id, list(DISTINCT lower(action)) AS actions FROM send_approvals
  WHERE approved_at > TIMESTAMPTZ '2026-06-10 12:00:00+00' - INTERVAL 24 HOUR AND approved_at <= TIMESTAMPTZ '2026-06-10 12:00:00+00'
  GROUP BY 1),
exported AS (SELECT DISTINCT campaign_id FROM audience_export),
s AS (
  SELECT v.*, coalesce(a.actions, []) AS actions, NOT (fresh AND parity) AS needs_sync,
         needs_sync AND 'sync' IN coalesce(a.actions, []) AND v.campaign_id IN (FROM exported) AS synced
  FROM v LEFT JOIN approved a ON a.campaign_id = v.campaign_id),
healed AS MATERIALIZED (
  SELECT audience_row_id, campaign_id, subscriber_key, email, country, added_date, _deleted, _synced FROM ({SYNC_SNAPSHOT_SQL})
  WHERE campaign_id IN (SELECT campaign_id FROM s WHERE synced)
  UNION ALL SELECT * FROM campaign_audience WHERE campaign_id NOT IN (SELECT campaign_id FROM s WHERE synced)),
left_out AS (
  SELECT campaign_id, count(*) AS n FROM (
    SELECT DISTINCT ON (export_file, line_no) * FROM audience_export e WHERE audience_row_id <> 'audience_row_id'
      AND exported_at = (SELECT max(exported_at) FROM audience_export x WHERE x.campaign_id = e.campaign_id))
  WHERE added_date <> '' AND NOT coalesce(regexp_full_match(added_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                                          AND try_cast(added_date AS TIMESTAMP) IS NOT NULL, false)
  GROUP BY 1),
gone AS (SELECT DISTINCT subscriber_key FROM subscribers WHERE _deleted = false AND lower(status) = 'unsubscribed'),
counts AS (
  SELECT campaign_id, count(*) AS live_rows, count(*) > count(DISTINCT subscriber_key) OR bool_or(coalesce(email, '') = '')
         OR bool_or(coalesce(subscriber_key IN (FROM gone), false)) AS faulty
  FROM healed WHERE _deleted = false GROUP BY 1),
campaign_audience AS (FROM healed),
repaired AS (SELECT campaign_id, count(*) AS n FROM ({REPAIRED_AUDIENCE_SQL}) GROUP BY 1),
steps AS (
  SELECT s.campaign_id, verdict, synced, coalesce(live_rows, 0) AS live_rows, coalesce(faulty, false) AS faulty,
         CASE WHEN needs_sync AND NOT synced THEN 'sync' WHEN coalesce(faulty, false) AND NOT 'repair' IN actions THEN 'repair'
              WHEN coalesce(faulty, false) AND NOT 'publish' IN actions THEN 'publish' WHEN NOT 'release' IN actions THEN 'release' END AS stopped_at
  FROM s LEFT JOIN counts c ON c.campaign_id = s.campaign_id)
SELECT s.campaign_id, stopped_at,
       CASE WHEN stopped_at IS NULL THEN 'RELEASE' WHEN verdict = 'FAIL' THEN 'HOLD' END AS gate, live_rows,
       CASE WHEN synced THEN coalesce(l.n, 0) END AS skipped_lines,
       CASE WHEN faulty AND coalesce(stopped_at, 'release') = 'release' THEN coalesce(r.n, 0) END AS published_rows
FROM steps s LEFT JOIN left_out l ON l.campaign_id = s.campaign_id LEFT JOIN repaired r ON r.campaign_id = s.campaign_id
"""
