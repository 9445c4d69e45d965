"""Check audience exports while their files arrive, and hold a campaign at the first defect.

Each micro-batch first adds its lines to a log, then counts the exports it touched anew from all
their lines so far.  An export that shows a defect for the first time gets one HOLD in the
send-flag log.  Both logs take a batch once, so a replay after a failure between the two
writes the hold that was missing and nothing twice.  No later line takes a hold back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import is_header_line, is_missing
from sendready.operators.audience import consent_by_key
from sendready.sources.exports import LINE_KEY
from sendready.sources.tables import SCHEMAS
from sendready.streaming.io import UpdateLog

EXPORT = ["campaign_id", "exported_at"]
LINES = T.StructType([SCHEMAS["audience_export"][c] for c in [*EXPORT, *LINE_KEY, "subscriber_key", "email"]])
HOLDS = T.StructType([*SCHEMAS["send_flags"].fields, SCHEMAS["audience_export"]["exported_at"]])


def export_defects(lines: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per export with data lines: its lines, repeated keys, missing emails and unsubscribed
    members, and whether the campaign must be held.  A line that arrived twice counts once."""
    members = lines.dropDuplicates(LINE_KEY).groupBy(*EXPORT, "subscriber_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_missing("email")).alias("missing"))
    known = members.join(consent_by_key(subscribers).select("subscriber_key", "unsubscribed"), "subscriber_key", "left")
    counts = known.groupBy(*EXPORT).agg(
        F.sum("rows").alias("source_rows"), (F.sum("rows") - F.count_if(~is_missing("subscriber_key"))).alias("duplicate_rows"),
        F.sum("missing").alias("missing_emails"), F.count_if(F.coalesce("unsubscribed", F.lit(False))).alias("unsubscribed_members"))
    return counts.withColumn("hold", (F.col("duplicate_rows") > 0) | (F.col("missing_emails") > 0) | (F.col("unsubscribed_members") > 0))


def check_batch(lines: UpdateLog, holds: UpdateLog, subscribers: DataFrame):
    """foreachBatch body: keep the lines, then hold the campaigns whose exports turn out defective."""
    def check(batch: DataFrame, batch_id: int) -> None:
        lines.write_batch(batch.where(~is_header_line()).select(*LINES.names), batch_id)
        touched = batch.select(*EXPORT).distinct()
        found = export_defects(lines.read(LINES).join(touched, EXPORT, "left_semi"), subscribers).where("hold")
        new = found.join(holds.read(HOLDS), EXPORT, "left_anti")
        reason = F.format_string("export has %d repeated keys, %d missing emails and %d unsubscribed members so far",
                                 "duplicate_rows", "missing_emails", "unsubscribed_members")
        holds.write_batch(new.select("campaign_id", F.lit("HOLD").alias("status"), reason.alias("reason"),
                                     F.date_trunc("second", F.current_timestamp()).alias("updated_at"), "exported_at"), batch_id)
    return check


def watch_exports(arriving: DataFrame, subscribers: DataFrame, work: str, available_now: bool = True) -> DataFrame:
    """Check what has arrived since the last call on ``work``; the state of all exports so far."""
    spark = subscribers.sparkSession
    lines, holds = UpdateLog(spark, f"{work}/lines"), UpdateLog(spark, f"{work}/send_flags")
    writer = arriving.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(check_batch(lines, holds, subscribers))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()
    return export_defects(lines.read(LINES), subscribers)


EXPORT_DEFECTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (export_file, line_no) * FROM audience_export WHERE audience_row_id <> 'audience_row_id'),
gone AS (SELECT DISTINCT subscriber_key FROM subscribers WHERE _deleted = false AND lower(status) = 'unsubscribed'),
c AS (
  SELECT campaign_id, exported_at, count(*) AS source_rows,
         count(*) - count(DISTINCT subscriber_key) FILTER (subscriber_key <> '') AS duplicate_rows,
         count(*) FILTER (email = '') AS missing_emails,
         count(DISTINCT subscriber_key) FILTER (subscriber_key IN (FROM gone)) AS unsubscribed_members
  FROM lines GROUP BY 1, 2)
SELECT *, duplicate_rows > 0 OR missing_emails > 0 OR unsubscribed_members > 0 AS hold FROM c
"""
