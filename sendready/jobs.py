"""Runnable jobs: each takes a SparkSession and a data set folder and returns a DataFrame.

A data set folder holds one Parquet table per name in
``sendready.sources.tables.SCHEMAS``.  Jobs that maintain a table (the repaired
audience, the landed audience, the destination mirror ...) write it as a new
version under the session's shared folder (``spark.checkpoint.dir``) and
return the committed version read back.  ``as_of`` is the reporting clock;
it defaults to the clock of the reporting runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF, ts_lit
from sendready.operators.freshness import DEFAULT_THRESHOLD_MINUTES, connection_freshness
from sendready.operators.audience import live_rows
from sendready.operators.schema import conform
from sendready.operators import gate, runs, sync_log
from sendready.plans import (approved_steps, audience_checks, contracts, decisions, engagement, evidence, exports, manifest,
                             people, preflight, publish, repair, subscribers, validate)
from sendready.plans.audience_copy import AudienceCopy
from sendready.plans.replication import replicate
from sendready.plans.preview import preview_sql as run_preview
from sendready.sources import csv_parts, inventory
from sendready.sources.exports import data_lines, latest_exports
from sendready.sources.tables import SCHEMAS, TABLE_NAMES, table_path
from sendready.session import materialise, run_dir
from sendready.sources.tables import DataSet
from sendready.sources.versioned import VersionedTable
from sendready.streaming import exports as stream_exports
from sendready.streaming import guard
from sendready.streaming import queries as streams
from sendready.streaming.io import UpdateLog, run_to_log, stream_table


# Repair and its evidence ------------------------------------------------------------------

def repair_campaign_audience(spark: SparkSession, root: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build each campaign's sendable audience and replace the repaired table with it."""
    ds = DataSet(spark, root)
    repaired = repair.repaired_audience(ds.campaign_audience, ds.subscribers, as_of)
    table = VersionedTable(spark, run_dir(spark, "repaired_audience"))
    table.write(repaired, schema=repair.REPAIRED_SCHEMA)
    return table.read()


def repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Why each live audience row was kept or removed."""
    ds = DataSet(spark, root)
    return repair.repair_audit(ds.campaign_audience, ds.subscribers)


def repair_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per repair class and campaign, with their share."""
    ds = DataSet(spark, root)
    return repair.repair_audit_summary(ds.campaign_audience, ds.subscribers)


def repair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Audience, repaired, duplicate rows and unsubscribed members per campaign."""
    ds = DataSet(spark, root)
    return repair.repair_stats(ds.campaign_audience, ds.subscribers)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Live rows, distinct keys and duplicate rows per campaign."""
    return repair.key_profile(DataSet(spark, root).campaign_audience)


def consent_violations(spark: SparkSession, root: str) -> DataFrame:
    """Unsubscribed audience members per campaign, each once."""
    ds = DataSet(spark, root)
    return repair.consent_violations(ds.campaign_audience, ds.subscribers)


def defect_samples(spark: SparkSession, root: str) -> DataFrame:
    """Five example keys per defect and campaign, with the defect's key count."""
    ds = DataSet(spark, root)
    return repair.defect_samples(ds.campaign_audience, ds.subscribers)


# Validation -------------------------------------------------------------------------------

def freshness_by_connection(spark: SparkSession, root: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last success, last failure, age and staleness of each connection."""
    return connection_freshness(DataSet(spark, root).sync_log, as_of, DEFAULT_THRESHOLD_MINUTES)


def audience_parity(spark: SparkSession, root: str) -> DataFrame:
    """Source snapshot rows against live warehouse rows per campaign."""
    ds = DataSet(spark, root)
    return validate.audience_parity(ds.campaigns, ds.audience_export, ds.campaign_audience)


def validate_campaign_audiences(spark: SparkSession, root: str,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every check and a PASS/FAIL verdict per campaign."""
    ds = DataSet(spark, root)
    return validate.validate_campaign_audiences(
        ds.campaigns, ds.sync_log, ds.audience_export, ds.campaign_audience, ds.subscribers, as_of)


# Engagement events ------------------------------------------------------------------------

def dedupe_engagement_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event: the earliest delivery."""
    return engagement.dedupe_events(DataSet(spark, root).engagement_events)


def campaign_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events and subscribers per campaign and event type."""
    return engagement.campaign_engagement_summary(DataSet(spark, root).engagement_events)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts by type with late arrivals."""
    return engagement.daily_event_counts(DataSet(spark, root).engagement_events)


def audience_engagement_profile(spark: SparkSession, root: str,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recently engaged and bounced members per campaign."""
    ds = DataSet(spark, root)
    return engagement.audience_engagement_profile(ds.campaign_audience, ds.engagement_events, as_of)


def top_engaged_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 keys with the most distinct events."""
    return engagement.top_engaged_subscribers(DataSet(spark, root).engagement_events, 100)


def event_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Events pointing at unknown subscribers or unlisted campaigns."""
    ds = DataSet(spark, root)
    return engagement.event_orphans(ds.engagement_events, ds.subscribers, ds.campaigns)


def sends_after_unsubscribe(spark: SparkSession, root: str) -> DataFrame:
    """Send events to subscribers after their rows showed them unsubscribed."""
    ds = DataSet(spark, root)
    return engagement.sends_after_unsubscribe(ds.engagement_events, ds.subscribers)


def campaign_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct subscribers per campaign."""
    return engagement.campaign_reach_approx(DataSet(spark, root).engagement_events)


def subscriber_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of events per subscriber."""
    return engagement.subscriber_activity_quantiles(DataSet(spark, root).engagement_events)


def ingest_engagement_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land events: quarantine rejected rows, keep one row per event, partition by event date.

    ``target`` is the landed table's folder; by default a fresh folder in the
    shared area.  Each run appends only the events that are new or arrive with
    an earlier delivery, partitioned by event date, as one committed batch;
    the table reads as the earliest delivery per event.  Rerunning the same
    input adds no rows.
    """
    target = target or run_dir(spark, "engagement_events")
    accepted, rejected = engagement.split_events(DataSet(spark, root).engagement_events)
    VersionedTable(spark, f"{target}/quarantine").write(
        rejected, schema=engagement.REJECTED_EVENT_SCHEMA)
    landed = UpdateLog(spark, f"{target}/landed")
    schema = SCHEMAS["engagement_events"]
    changes = engagement.new_deliveries(accepted, landed.read(schema))
    landed.append(changes.hint("rebalance", "event_date"), partition_by=["event_date"])
    return engagement.dedupe_events(landed.read(schema).drop("batch"))


# Subscribers ------------------------------------------------------------------------------

#: Column policy of the subscriber replication: the address is hashed, the
#: country is not replicated, everything else passes.
SUBSCRIBER_POLICY = {"email": "hash", "country": "block"}
SUBSCRIBER_SALT = "pepper-2026"


def apply_column_policy(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers replicated under the column policy."""
    return subscribers.apply_column_policy(DataSet(spark, root).subscribers, SUBSCRIBER_POLICY,
                                           SUBSCRIBER_SALT)


def latest_subscriber_state(spark: SparkSession, root: str) -> DataFrame:
    """Most recently synced live row per subscriber."""
    return subscribers.latest_subscriber_state(DataSet(spark, root).subscribers)


def subscriber_status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Status values and how consent treats them."""
    return subscribers.subscriber_status_profile(DataSet(spark, root).subscribers)


def subscriber_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose live rows disagree on status."""
    return subscribers.subscriber_key_conflicts(DataSet(spark, root).subscribers)


def shared_email_keys(spark: SparkSession, root: str) -> DataFrame:
    """Addresses held by several subscriber keys."""
    return subscribers.shared_email_keys(DataSet(spark, root).subscribers)


def subscriber_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of every subscriber."""
    return subscribers.subscriber_history_scd2(DataSet(spark, root).subscribers)


# Audience checks --------------------------------------------------------------------------

def members_in_many_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers in five or more campaign audiences."""
    return audience_checks.members_in_many_campaigns(DataSet(spark, root).campaign_audience, 5)


def campaign_email_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Addresses reached under several keys within a campaign."""
    return audience_checks.campaign_email_collisions(DataSet(spark, root).campaign_audience)


def audience_email_drift(spark: SparkSession, root: str) -> DataFrame:
    """Members whose audience address differs from their subscriber's current address."""
    ds = DataSet(spark, root)
    return audience_checks.audience_email_drift(ds.campaign_audience, ds.subscribers)


def campaign_defect_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing emails, missing keys and re-introduced keys per campaign and sync day."""
    return audience_checks.campaign_defect_trend(DataSet(spark, root).campaign_audience)


def audience_repeat_loads(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded twice and row ids with conflicting contents."""
    return audience_checks.audience_repeat_loads(DataSet(spark, root).campaign_audience)


# Source exports ---------------------------------------------------------------------------

def ingest_audience_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type every export line, quarantine unloadable ones and write the landed audience table."""
    target = target or run_dir(spark, "landed_audience")
    raw = DataSet(spark, root).audience_export
    VersionedTable(spark, f"{target}/quarantine").write(exports.quarantined_lines(raw))
    landed = VersionedTable(spark, f"{target}/landed")
    landed.write(exports.landed_lines(raw))
    return landed.read()


def export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason."""
    return exports.quarantined_lines(DataSet(spark, root).audience_export)


def export_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines, repeats, headers, bad dates and blank keys."""
    return exports.export_file_report(DataSet(spark, root).audience_export)


def load_audience_snapshot(spark: SparkSession, root: str, target: str | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replace the replicated audience with each campaign's latest export.

    The new rows are written as a complete version before readers switch to
    it; a report with total rows and distinct keys is written beside it.
    """
    target = target or run_dir(spark, "replicated_audience")
    raw = DataSet(spark, root).audience_export
    latest = raw.join(latest_exports(raw), ["campaign_id", "exported_at"], "left_semi")
    # Lines without a row id load here, so only those with a bad date are left out.
    VersionedTable(spark, f"{target}/quarantine").write(
        exports.quarantined_lines(latest).where(F.col("reason") == "bad_date"))
    table = VersionedTable(spark, f"{target}/table")
    table.write(exports.snapshot_load(raw, as_of), schema=SCHEMAS["campaign_audience"])
    loaded = table.read()
    VersionedTable(spark, f"{target}/report").write(exports.snapshot_report(loaded))
    return loaded


def upsert_audience_parts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keyed add-and-update import of the latest export parts into the live audience.

    With the ``target`` of an earlier import, the new one continues from its rows."""
    ds = DataSet(spark, root)
    table = exports.import_table(spark, target or run_dir(spark, "audience_upsert"))
    exports.import_parts(ds.audience_export, ds.campaign_audience, table)
    return table.read().drop("bucket")


def sync_audience_snapshot(spark: SparkSession, root: str, target: str | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Re-sync the warehouse audience from the snapshot, soft-deleting vanished rows."""
    ds = DataSet(spark, root)
    table = VersionedTable(spark, target or run_dir(spark, "audience_sync"))
    table.write(exports.sync_snapshot(ds.audience_export, ds.campaign_audience, as_of,
                                      "soft_delete"))
    return table.read()


def sync_audience_snapshot_live(spark: SparkSession, root: str, target: str | None = None,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Re-sync the warehouse audience from the snapshot, removing vanished rows."""
    ds = DataSet(spark, root)
    table = VersionedTable(spark, target or run_dir(spark, "audience_sync_live"))
    table.write(exports.sync_snapshot(ds.audience_export, ds.campaign_audience, as_of, "live"))
    return table.read()


def maintain_audience_copy(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply every new export to the audience copy kept in ``work``, oldest first; what changed, per run.

    Calling again with the same folder continues from what is there; exports that were applied
    already change nothing."""
    ds = DataSet(spark, root)
    copy = AudienceCopy(spark, work or run_dir(spark, "audience_copy"))
    if copy.runs().isEmpty():
        copy.start(ds.campaign_audience)
    copy.apply_exports(ds.audience_export)
    return copy.runs().where(F.col("exported_at").isNotNull()).drop("attempt")


def audience_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each campaign's source audience across its exports."""
    return exports.export_history(DataSet(spark, root).audience_export)


def parity_key_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row ids counted differently at the source and in the warehouse."""
    ds = DataSet(spark, root)
    return exports.parity_key_diff(ds.audience_export, ds.campaign_audience)


def parity_value_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column values that differ between the source snapshot and the warehouse."""
    ds = DataSet(spark, root)
    return exports.parity_value_diff(ds.audience_export, ds.campaign_audience)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Drift report for the export batch, as it is stored, against the audience schema (new
    columns admitted, known types locked)."""
    batch = data_lines(spark.read.parquet(table_path(root, "audience_export")))
    _, report = conform(batch, SCHEMAS["campaign_audience"], "ALLOW_COLUMNS", type_locked=True)
    return report


def replicate_under_schema_policy(spark: SparkSession, root: str, policy: str = "ALLOW_COLUMNS",
                                  target: str | None = None) -> DataFrame:
    """Copy the source tables as far as ``policy`` admits their columns; what every policy admits."""
    names = [name for name in TABLE_NAMES if name != "field_contracts"]
    # As stored, not as declared: new columns must show.
    tables = {name: spark.read.parquet(table_path(root, name)) for name in names}
    return replicate(DataSet(spark, root).field_contracts, tables, policy, target or run_dir(spark, "replica"))


def write_audience_csv_chunks(spark: SparkSession, root: str, target: str | None = None,
                              chunk_size: int = 100_000) -> DataFrame:
    """Write the live audience as CSV parts with headers and report rows per part."""
    target = target or run_dir(spark, "audience_csv")
    live = live_rows(DataSet(spark, root).campaign_audience)
    csv_parts.write_csv_chunks(live, target, chunk_size)
    return csv_parts.part_report(spark, target, SCHEMAS["campaign_audience"])


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Tables of the data set with row counts and last modification times."""
    return inventory.table_inventory(spark, root)


#: The ad-hoc question run by the registered preview: live audience size and
#: distinct members of each campaign next to its schedule.
DEFAULT_PREVIEW_SQL = """
SELECT c.campaign_id, c.scheduled_at, count(a.audience_row_id) AS live_rows,
       count(DISTINCT a.subscriber_key) AS members, max(a.added_date) AS last_added
FROM campaigns c LEFT JOIN campaign_audience a
  ON a.campaign_id = c.campaign_id AND a._deleted = false
GROUP BY c.campaign_id, c.scheduled_at
"""


def preview_sql(spark: SparkSession, root: str, sql: str = DEFAULT_PREVIEW_SQL,
                max_rows: int = 200) -> DataFrame:
    """Run ad-hoc SQL over the data set's tables (registered as views)."""
    DataSet(spark, root).register_views()
    return run_preview(spark, sql, max_rows)


# Sync log, publish runs and the send gate -------------------------------------------------

def stale_connection_intervals(spark: SparkSession, root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Periods when each connection's copy was older than the threshold."""
    return sync_log.stale_intervals(DataSet(spark, root).sync_log, as_of)


def sync_events_from_polls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sync successes and failures with when they were first seen."""
    return sync_log.sync_events(DataSet(spark, root).sync_log)


def publish_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """How each campaign's publish runs ended."""
    return runs.publish_outcome_summary(DataSet(spark, root).publish_runs)


def publish_run_status(spark: SparkSession, root: str) -> DataFrame:
    """Terminal status of every publish run within ten minutes, or a timeout (batch form)."""
    return runs.run_outcomes(DataSet(spark, root).publish_runs)


def current_send_gate(spark: SparkSession, root: str) -> DataFrame:
    """Current HOLD/RELEASE per campaign from the send-flag log."""
    return gate.current_gate(DataSet(spark, root).send_flags)


def release_without_approval(spark: SparkSession, root: str) -> DataFrame:
    """RELEASE writes without a release approval in the preceding 24 hours."""
    ds = DataSet(spark, root)
    return gate.release_without_approval(ds.send_flags, ds.send_approvals)


# Publish, verify and decide ---------------------------------------------------------------

def _repaired_table(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """The repaired audience written once to the shared folder and read back."""
    ds = DataSet(spark, root)
    table = VersionedTable(spark, run_dir(spark, "repaired_audience"))
    table.write(repair.repaired_audience(ds.campaign_audience, ds.subscribers, as_of),
                schema=repair.REPAIRED_SCHEMA)
    return table.read()


def publish_repaired_audience(spark: SparkSession, root: str, destination: str | None = None,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mirror each campaign's repaired audience into the destination; return run counters."""
    dest = publish.destination_table(spark, destination or run_dir(spark, "destination"))
    return publish.publish_mirror(_repaired_table(spark, root, as_of), dest)


def verify_landing(spark: SparkSession, root: str, destination: str | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compare the destination with the repaired table, per campaign.

    Without a ``destination`` the repaired table is first published to a
    fresh one, so the job checks a complete publish end to end.
    """
    repaired = _repaired_table(spark, root, as_of)
    dest = publish.destination_table(spark, destination or run_dir(spark, "destination"))
    if destination is None:
        publish.publish_mirror(repaired, dest)
    return publish.verify_landing(repaired, dest.read())


def gate_decisions(spark: SparkSession, root: str, flag_log: str | None = None,
                   as_of: dt.datetime = DEFAULT_AS_OF, destination: str | None = None) -> DataFrame:
    """HOLD/RELEASE per campaign from verdict, verified landing and approvals; appended to the
    send-flag log (``flag_log``, by default a fresh folder in the shared area).  What landed is
    read from ``destination``; without one the repaired audience is published to a fresh one."""
    ds = DataSet(spark, root)
    verdicts = validate.validate_campaign_audiences(
        ds.campaigns, ds.sync_log, ds.audience_export, ds.campaign_audience, ds.subscribers, as_of)
    landings = verify_landing(spark, root, destination, as_of)
    rows = decisions.gate_decisions(verdicts, landings, ds.send_approvals, as_of)
    decided = VersionedTable(spark, run_dir(spark, "gate_decisions"))
    decided.write(rows)
    # The send-flag log is append-only: each run adds its decisions as new files.
    decided.read().write.mode("append").parquet(flag_log or run_dir(spark, "send_flags"))
    return decided.read()


def campaign_action_plan(spark: SparkSession, root: str, work: str | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate every campaign, hold the failing ones at once in the send-flag log under ``work``,
    then list the steps each still needs and whether they are approved."""
    ds = DataSet(spark, root)
    work = work or run_dir(spark, "action_plan")
    verdicts = VersionedTable(spark, f"{work}/verdicts")
    verdicts.write(validate.validate_campaign_audiences(
        ds.campaigns, ds.sync_log, ds.audience_export, ds.campaign_audience, ds.subscribers, as_of))
    (verdicts.read().where("verdict = 'FAIL'")
     .select("campaign_id", F.lit("HOLD").alias("status"), "reason", ts_lit(as_of).alias("updated_at"))
     .write.mode("append").parquet(f"{work}/send_flags"))
    return decisions.action_plan(verdicts.read(), ds.send_approvals, as_of)


def run_approved_steps(spark: SparkSession, root: str, work: str | None = None,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sync, repair, publish and release each campaign as far as people approved it; where it stopped.

    ``work`` gets the tables of every step, the send flags and, kept across runs, the destination."""
    ds, work = DataSet(spark, root), work or run_dir(spark, "approved_steps")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{work}/{name}")
        table.write(rows)
        return table.read()

    def write_flags(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{work}/send_flags")
    return approved_steps.run_steps(
        ds.campaigns, ds.sync_log, ds.audience_export, ds.campaign_audience, ds.subscribers, ds.send_approvals,
        publish.destination_table(spark, f"{work}/destination"), keep, write_flags, as_of)


def check_field_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared field rules per table and field."""
    ds = DataSet(spark, root)
    tables = {"subscribers": ds.subscribers, "campaign_audience": ds.campaign_audience,
              "engagement_events": ds.engagement_events}
    return contracts.check_field_contract(ds.field_contracts, tables)


def defect_manifest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Measured ground truth of the data set, written as JSON."""
    ds = DataSet(spark, root)
    report = manifest.defect_manifest(ds.subscribers, ds.engagement_events, ds.campaign_audience)
    path = target or run_dir(spark, "manifest")
    report.coalesce(1).write.mode("errorifexists").json(path)
    return spark.read.schema(report.schema).json(path).select(*manifest.MANIFEST_COLUMNS)


def preflight_campaign_run(spark: SparkSession, root: str, work: str | None = None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Validate, resync, hold, repair, publish, verify and gate every campaign."""
    ds = DataSet(spark, root)
    work = work or run_dir(spark, "preflight")
    flag_log = f"{work}/send_flags"

    def hold(failing: DataFrame) -> None:
        (failing.select("campaign_id", F.lit("HOLD").alias("status"), "reason", ts_lit(as_of).alias("updated_at"))
         .write.mode("append").parquet(flag_log))

    result = preflight.preflight(ds.campaigns, ds.sync_log, ds.audience_export,
                                 ds.campaign_audience, ds.subscribers, ds.send_approvals,
                                 publish.destination_table(spark, f"{work}/destination"), as_of,
                                 flags=ds.send_flags, runs=ds.publish_runs, hold=hold)
    table = VersionedTable(spark, f"{work}/report")
    # The decision is a second later than the hold that it replaces.
    table.write(result.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 SECOND")))
    (table.read().select("campaign_id", "status", "reason", "updated_at")
     .write.mode("append").parquet(flag_log))
    return table.read()


def campaign_readiness_board(spark: SparkSession, root: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Campaigns scheduled in the next two weeks with verdict, gate, last publish and freshness."""
    ds = DataSet(spark, root)
    verdicts = validate.validate_campaign_audiences(
        ds.campaigns, ds.sync_log, ds.audience_export, ds.campaign_audience, ds.subscribers, as_of)
    return decisions.readiness_board(ds.campaigns, verdicts, gate.current_gate(ds.send_flags),
                                     runs.run_outcomes(ds.publish_runs), as_of)


# Streams ----------------------------------------------------------------------------------
# Each stream job processes what has arrived (availableNow) from its checkpoint in
# ``work`` and returns the current result.  Running it again with the same ``work``
# folder continues where it stopped.

def _run_stream(spark: SparkSession, updates: DataFrame, work: str, after_batch=None) -> UpdateLog:
    log = UpdateLog(spark, f"{work}/log")
    run_to_log(updates, log, f"{work}/checkpoint", after_batch=after_batch).awaitTermination()
    return log


def send_gate_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current send gate maintained from the flag log read as a stream."""
    work = work or run_dir(spark, "send_gate_stream")
    log = UpdateLog(spark, f"{work}/log")
    current = VersionedTable(spark, f"{work}/current")

    def refresh(_df: DataFrame, _batch_id: int) -> None:
        current.write(streams.gate_result(log))

    _run_stream(spark, streams.gate_updates(stream_table(spark, root, "send_flags")), work,
                after_batch=refresh)
    return streams.gate_result(log)


def freshness_stream(spark: SparkSession, root: str, work: str | None = None,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last success, failure and staleness per connection from polls read as a stream."""
    work = work or run_dir(spark, "freshness_stream")
    log = _run_stream(spark, streams.freshness_updates(stream_table(spark, root, "sync_log"), as_of),
                      work)
    return streams.freshness_result(log, as_of)


def engagement_events_stream_dedupe(spark: SparkSession, root: str,
                                    work: str | None = None) -> DataFrame:
    """One row per event id, earliest delivery, from events read as a stream."""
    work = work or run_dir(spark, "events_stream_dedupe")
    log = _run_stream(spark, streams.event_dedupe_updates(
        stream_table(spark, root, "engagement_events")), work)
    return streams.event_dedupe_result(log)


def hourly_arrivals_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Hourly arrivals and distinct events per campaign from events read as a stream."""
    work = work or run_dir(spark, "hourly_arrivals_stream")
    log = _run_stream(spark, streams.arrival_updates(stream_table(spark, root, "engagement_events")),
                      work)
    return streams.arrival_result(log)


def sync_outcomes_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """First new sync success or failure per connection after the baseline time."""
    work = work or run_dir(spark, "sync_outcomes_stream")
    log = _run_stream(spark, streams.outcome_updates(stream_table(spark, root, "sync_log")), work)
    return streams.outcome_result(log)


def publish_run_status_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Terminal status or timeout of every publish run from run records read as a stream."""
    work = work or run_dir(spark, "publish_run_status_stream")
    log = _run_stream(spark, streams.run_status_updates(stream_table(spark, root, "publish_runs")),
                      work)
    return streams.run_status_result(log)


def stream_export_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the export files that arrived under ``folder`` (CSV parts in campaign folders)."""
    work = work or run_dir(spark, "stream_export_ingest")
    stream_exports.start_export_ingest(spark, folder, work).awaitTermination()
    return stream_exports.landed_result(spark, work)


def guard_arriving_exports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Defects of every export as far as its lines arrived.  The first sign of one puts the campaign
    on hold in the send-flag log under ``work``."""
    return guard.watch_exports(stream_table(spark, root, "audience_export"), DataSet(spark, root).subscribers,
                               work or run_dir(spark, "export_guard"))


# Synthetic data ---------------------------------------------------------------------------

def generate_test_audience(spark: SparkSession, root: str, target: str | None = None,
                           seed: int = 42) -> DataFrame:
    """A rehearsal audience of a fifth as many rows as there are subscribers, one in 25 a repeated
    key and one in 40 an unsubscribed member; written as CSV parts beside a manifest of the counts."""
    from sendready.sources import generate
    target = target or run_dir(spark, "rehearsal_audience")
    subs = DataSet(spark, root).subscribers
    rows = subs.select("subscriber_key").distinct().count() // 5
    repeated, unsubscribed = rows // 25, rows // 40
    audience = generate.rehearsal_audience(subs, rows, repeated, unsubscribed, seed=seed)
    csv_parts.write_csv_chunks(audience, f"{target}/audience", 100_000)
    counts = spark.createDataFrame([(rows, repeated, unsubscribed)],
                                   "audience_rows long, duplicate_rows long, unsubscribed_members long")
    counts.coalesce(1).write.json(f"{target}/manifest")
    return csv_parts.read_csv_parts(spark, f"{target}/audience", audience.schema)


def post_send_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, sends that went out while its gate was on hold, and repeat recipients."""
    ds = DataSet(spark, root)
    return engagement.post_send_audit(ds.engagement_events, ds.send_flags)


def release_evidence(spark: SparkSession, root: str) -> DataFrame:
    """What was known at every release: freshness of the copy, approvals, the last publish."""
    ds = DataSet(spark, root)
    return evidence.release_evidence(ds.send_flags, ds.campaigns, ds.sync_log, ds.send_approvals, ds.publish_runs)


def reconcile_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Who got each campaign against who was cleared for it; people missed or reached without
    clearance are listed under ``target``, a folder per campaign."""
    ds, target = DataSet(spark, root), target or run_dir(spark, "deliveries")
    outcomes = materialise(evidence.deliveries(ds.engagement_events, ds.campaign_audience, ds.subscribers))
    (outcomes.where(F.col("outcome").isin("missed", "uncleared")).hint("rebalance", "campaign_id")
     .write.partitionBy("campaign_id").parquet(target))
    return evidence.delivery_counts(outcomes)


def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each subscriber key, found through shared addresses."""
    ds = DataSet(spark, root)
    return people.resolve_people(ds.subscribers, ds.campaign_audience)


def erase_deleted_subscribers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all tables that hold personal data without the people deleted at the source; the rows
    removed per person.  Readers see a table's new rows once all of them are written."""
    ds, target = DataSet(spark, root), target or run_dir(spark, "erased")
    names = {"subscribers": "subscriber_rows", "campaign_audience": "audience_rows", "audience_export": "export_lines",
             "engagement_events": "events"}
    kept, removed = people.erase_deleted({name: getattr(ds, name) for name in names})
    for name, rows in kept.items():
        VersionedTable(spark, f"{target}/{name}").write(rows, schema=SCHEMAS[name])
    return removed.withColumnsRenamed({"key": "subscriber_key", **names})


def generate_dataset(spark: SparkSession, out: str, n_subscribers: int = 1_000_000,
                     n_events: int = 1_500_000, audience_rows: int = 200_000,
                     duplicates: int = 8_000, unsubscribed: int = 5_000, seed: int = 42,
                     chunk_size: int = 100_000) -> DataFrame:
    """Generate subscribers, events and an audience with planted defects, write each as
    CSV parts of at most ``chunk_size`` rows under ``out`` and a measured manifest as
    JSON; return the manifest."""
    from sendready.sources import generate
    subs_path, audience_path = f"{out}/subscribers", f"{out}/campaign_audience"
    csv_parts.write_csv_chunks(generate.gen_subscribers(spark, n_subscribers, seed=seed),
                               subs_path, chunk_size)
    subs = csv_parts.read_csv_parts(spark, subs_path, generate.SUBSCRIBER_SCHEMA)
    csv_parts.write_csv_chunks(generate.gen_events(spark, n_events, n_subscribers, seed=seed),
                               f"{out}/engagement_events", chunk_size)
    audience = generate.rehearsal_audience(generate.as_replicated(subs), audience_rows, duplicates,
                                           unsubscribed, seed=seed).select(
        "audience_row_id", F.lit(generate.CAMPAIGN_IDS[0]).alias("campaign_id"), "subscriber_key",
        "email", "country", "added_date")
    csv_parts.write_csv_chunks(audience, audience_path, chunk_size)
    events = csv_parts.read_csv_parts(spark, f"{out}/engagement_events", generate.EVENT_SCHEMA)
    landed = csv_parts.read_csv_parts(spark, audience_path, generate.AUDIENCE_SCHEMA)
    report = manifest.defect_manifest(generate.as_replicated(subs), events,
                                      generate.as_replicated(landed))
    report.coalesce(1).write.mode("errorifexists").json(f"{out}/manifest")
    return spark.read.schema(report.schema).json(f"{out}/manifest")
