"""The pre-send run for every campaign at once.

1. Validate every campaign.
2. Re-sync the copies that are stale or not at parity from the full source
   snapshot (soft delete), and count their connections as synced at ``as_of``.
3. Validate again; failing campaigns are held at once.
4. Repair the audiences, publish them as a mirror and verify the landing.
5. Decide HOLD or RELEASE with the release approvals.

Each step is a lazy plan over the previous one; the publish is the only
write besides the appended send flags.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import DEFAULT_AS_OF, ts_lit
from sendready.operators.gate import current_gate
from sendready.operators.runs import run_outcomes
from sendready.plans import decisions, exports, publish, repair, validate
from sendready.sources.exports import latest_exports
from sendready.sources.parts import PartedTable
from sendready.sources.versioned import VersionedTable


def heal(campaigns_to_sync: DataFrame, raw_export: DataFrame, audience: DataFrame,
         sync_log: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(audience, sync_log) after re-syncing the given campaigns from their snapshots."""
    ids = campaigns_to_sync.select("campaign_id")
    synced = exports.sync_snapshot(raw_export.join(ids, "campaign_id", "left_semi"),
                                   audience.join(ids, "campaign_id", "left_semi"), as_of)
    healed = synced.unionByName(audience.select(*synced.columns).join(ids, "campaign_id", "left_anti"))
    # A re-synced copy is as fresh as the export that it was made from.
    polls = (latest_exports(raw_export).join(campaigns_to_sync, "campaign_id")
             .groupBy("connection_id").agg(F.max("exported_at").alias("succeeded_at"))
             .select("connection_id", ts_lit(as_of).alias("observed_at"), "succeeded_at",
                     F.lit(None).cast("timestamp").alias("failed_at"),
                     F.lit("scheduled").alias("sync_state")))
    return healed, sync_log.unionByName(polls)


def preflight(campaigns: DataFrame, sync_log: DataFrame, raw_export: DataFrame,
              audience: DataFrame, subscribers: DataFrame, approvals: DataFrame,
              destination: PartedTable, as_of: dt.datetime = DEFAULT_AS_OF,
              flags: DataFrame | None = None, runs: DataFrame | None = None,
              hold: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """One row per campaign describing every step and the final gate status.

    With the send-flag log and the publish-run records, each row also shows
    the gate before this run and how the campaign's last publish ended.  ``hold``
    gets the failing campaigns (campaign_id, reason) before any other step.
    """
    work = destination.root.rsplit("/", 1)[0]

    def materialise(name: str, df: DataFrame) -> DataFrame:
        # Each step is written once to the shared folder: later steps read it
        # instead of recomputing its lineage, and a lost executor costs one step.
        table = VersionedTable(destination.spark, f"{work}/{name}")
        table.write(df)
        return table.read()

    first = materialise("validation_before", validate.validate_campaign_audiences(
        campaigns, sync_log, raw_export, audience, subscribers, as_of))
    if hold is not None:
        hold(first.where("verdict = 'FAIL'").select("campaign_id", "reason"))
    to_sync = (first.where(~F.col("fresh") | ~F.col("parity")).select("campaign_id")
               .join(campaigns.select("campaign_id", "connection_id"), "campaign_id"))
    healed, log = heal(to_sync, raw_export, audience, sync_log, as_of)
    healed = materialise("healed_audience", healed)
    second = materialise("validation_after", validate.validate_campaign_audiences(
        campaigns, log, raw_export, healed, subscribers, as_of))
    repaired = materialise("repaired_audience", repair.repaired_audience(healed, subscribers, as_of))
    counters = publish.publish_mirror(repaired, destination)
    landing = publish.verify_landing(repaired, destination.read())
    gate = decisions.gate_decisions(second, landing, approvals, as_of)
    resynced = to_sync.select("campaign_id", F.lit(True).alias("resynced"))
    context = campaigns.select("campaign_id")
    if flags is not None:
        context = context.join(current_gate(flags).select(
            "campaign_id", F.col("status").alias("gate_before")), "campaign_id", "left")
    if runs is not None:
        last = run_outcomes(runs).groupBy("campaign_id").agg(
            F.max(F.struct("decided_at", "sync_run_id", "outcome")).alias("lr"))
        context = context.join(last.select("campaign_id", F.col("lr.outcome")
                                           .alias("last_publish_outcome")), "campaign_id", "left")
    return (first.join(context, "campaign_id", "left").select(
        "campaign_id", *context.columns[1:], F.col("verdict").alias("initial_verdict"),
                         F.col("fresh").alias("initially_fresh"),
                         F.col("parity").alias("initially_at_parity"))
            .join(resynced, "campaign_id", "left")
            .join(second.select("campaign_id", "verdict", F.col("reason").alias("findings")),
                  "campaign_id")
            .join(counters.select("campaign_id", F.col("records_processed").alias("published_rows")),
                  "campaign_id", "left")
            .join(landing.select("campaign_id", F.col("passed").alias("landed")), "campaign_id",
                  "left")
            .join(gate.select("campaign_id", "status", "reason", "updated_at"), "campaign_id")
            .fillna(False, ["resynced", "landed"]).fillna(0, ["published_rows"])
            .withColumn("held", F.col("verdict") == "FAIL"))
