"""Keep the warehouse audience and its history up to date, run by run.

Every export of a campaign is one run.  A run compares the export with what the campaign's last
run left, writes the campaign's new rows, and adds what changed to the history; campaigns that
have no new export are neither read nor written.  The oldest waiting exports of all campaigns
are applied together, then the next ones.

The tables grow by new files only.  Rows of a run are marked with its attempt, and count once
the attempt stands in the table of runs, which is written last: of a run that breaks off nothing
is seen, and the next call makes it again.  Two calls on the same folder must not overlap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendready.functions import blank_to_null, is_live
from sendready.operators.merge import side_by_side
from sendready.plans.exports import _LINES_CTE, KEY, VALUE_COLUMNS, quarantined_lines
from sendready.session import run_dir
from sendready.sources.exports import TEXT_COLUMNS, data_lines, keyed_rows
from sendready.sources.parts import add_rows, read_or_empty, rows_of
from sendready.sources.versioned import VersionedTable

ROWS = ("audience_row_id string, subscriber_key string, email string, country string, added_date timestamp_ntz, "
        "_deleted boolean, _synced timestamp, change string, attempt string, campaign_id string")
HISTORY = ROWS.replace("_synced", "valid_from")
COUNTS = ["inserted", "revived", "updated", "unchanged", "deleted", "live_rows"]
RUNS = "campaign_id string, exported_at timestamp, " + ", ".join(f"{c} long" for c in COUNTS) + ", attempt string"


def first_rows(audience: DataFrame) -> DataFrame:
    """The replicated audience with one row per key, '' read as NULL: the latest synced row, in a
    tie the smallest one by its values."""
    rows = audience.withColumns({c: blank_to_null(c) for c in TEXT_COLUMNS})
    newest_first = -F.coalesce(F.unix_micros("_synced"), F.lit(-(1 << 62)))
    best = rows.groupBy(*KEY).agg(F.min(F.struct(newest_first.alias("age"), *VALUE_COLUMNS, "_deleted", "_synced")).alias("r"))
    return best.select(*KEY, *[f"r.{c}" for c in [*VALUE_COLUMNS, "_deleted", "_synced"]])


def next_rows(current: DataFrame, export: DataFrame, exported_at: DataFrame) -> DataFrame:
    """A campaign's rows after an export, each with its ``change``: inserted, revived, updated,
    unchanged or deleted, and NULL for rows that were deleted before and stay so.

    ``exported_at`` gives the export's time per campaign."""
    both = side_by_side(current, export, KEY).join(exported_at, "campaign_id")
    held, sent, live = F.col("old").isNotNull(), F.col("new").isNotNull(), is_live("old._deleted")
    same = F.struct(*[F.col(f"old.{c}") for c in VALUE_COLUMNS]) == F.col("new")
    change = (F.when(sent & ~held, "inserted").when(sent & ~live, "revived").when(sent & ~same, "updated")
              .when(sent, "unchanged").when(live, "deleted"))
    values = [F.when(sent, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in VALUE_COLUMNS]
    return both.select(
        *KEY, *values, F.when(sent, False).when(live, True).otherwise(F.col("old._deleted")).alias("_deleted"),
        F.when(sent | live, F.col("exported_at")).otherwise(F.col("old._synced")).alias("_synced"), change.alias("change"))


class AudienceCopy:
    """The warehouse copy of the campaign audiences under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/{table}", schema)

    def _add(self, table: str, rows: DataFrame, attempt: str) -> None:
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.folder}/{table}")

    def _add_rows(self, rows: DataFrame, attempt: str) -> DataFrame:
        """Write campaigns' new rows, a folder for each, and read them back."""
        add_rows(rows, f"{self.folder}/current", "campaign_id", attempt)
        return self._read("current", ROWS).where(F.col("attempt") == attempt)

    def runs(self) -> DataFrame:
        """One row per run, with its counts; a campaign's start has no ``exported_at``."""
        return self._read("runs", RUNS)

    def current(self, campaigns: DataFrame | None = None) -> DataFrame:
        """The rows that each campaign's last run left, of all campaigns or of ``campaigns`` only."""
        last = self.runs().groupBy("campaign_id").agg(F.max(F.struct("exported_at", "attempt")).alias("r"))
        last = last.select("campaign_id", "r.attempt")
        if campaigns is not None:
            last = last.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        return rows_of(self._read("current", ROWS), last, "campaign_id")

    def history(self) -> DataFrame:
        """Every version of every row, with the time of the export that brought it (NULL for what
        the copy started with) and of the one that ended it."""
        changes = self._read("history", HISTORY).join(self.runs().select("attempt").distinct(), "attempt", "left_semi")
        in_time = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first())
        return (changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).where(is_live())
                .select(*KEY, *VALUE_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))

    def start(self, audience: DataFrame) -> None:
        """Take the replicated audience as what the first runs continue from."""
        attempt = uuid.uuid4().hex
        rows = self._add_rows(first_rows(audience).withColumn("change", F.lit(None).cast("string")), attempt)
        self._add("history", rows.drop("attempt", "_synced").withColumn("valid_from", F.lit(None).cast("timestamp")), attempt)
        started = rows.groupBy("campaign_id").agg(F.count_if(is_live()).alias("live_rows"))
        self._add("runs", started.coalesce(1), attempt)

    def apply_exports(self, raw: DataFrame) -> None:
        """Make a run of every export that is newer than its campaign's last run, oldest first."""
        last = self.runs().groupBy("campaign_id").agg(F.max("exported_at").alias("last"))
        new = (raw.select("campaign_id", "exported_at").distinct().join(last, "campaign_id", "left")
               .where(F.col("last").isNull() | (F.col("exported_at") > F.col("last"))))
        turn = F.row_number().over(Window.partitionBy("campaign_id").orderBy("exported_at"))
        # Spark knows the size of a written table: while it is small, the lines are not shuffled to meet it.
        table = VersionedTable(self.spark, run_dir(self.spark, "waiting_exports"))
        table.write(new.select("campaign_id", "exported_at", turn.alias("turn")))
        waiting = table.read()
        for turn in range(1, (waiting.agg(F.max("turn")).first()[0] or 0) + 1):
            self._run(raw, waiting.where(F.col("turn") == turn).drop("turn"))

    def _run(self, raw: DataFrame, exports: DataFrame) -> None:
        """Apply one export of each campaign in ``exports``."""
        attempt = uuid.uuid4().hex
        lines = raw.join(exports, ["campaign_id", "exported_at"], "left_semi")
        rows = self._add_rows(next_rows(self.current(exports).drop("change"), keyed_rows(data_lines(lines)), exports), attempt)
        changed = rows.where(F.col("change").isin("inserted", "revived", "updated", "deleted"))
        self._add("history", changed.drop("attempt").withColumnRenamed("_synced", "valid_from"), attempt)
        # A line without a row id loads; only one with an unreadable date does not.
        self._add("quarantine", quarantined_lines(lines).where(F.col("reason") == "bad_date"), attempt)
        counts = rows.groupBy("campaign_id").agg(
            *[F.count_if(F.col("change") == c).alias(c) for c in COUNTS[:-1]], F.count_if(is_live()).alias("live_rows"))
        self._add("runs", exports.join(counts, "campaign_id", "left").fillna(0, COUNTS).coalesce(1), attempt)


#: Expected result (DuckDB) of all runs.  An export is complete, so before a run exactly the rows of
#: the campaign's previous export are live, and before its first run those that the copy started with.
AUDIENCE_RUNS_SQL = f"""
WITH {_LINES_CTE},
runs AS (SELECT campaign_id, exported_at, row_number() OVER (PARTITION BY campaign_id ORDER BY exported_at) AS seq
         FROM (SELECT DISTINCT campaign_id, exported_at FROM audience_export)),
sent AS (
  SELECT d.campaign_id, r.seq, audience_row_id AS id, true AS live, arg_max(struct_pack(
           k := coalesce(subscriber_key, ''), e := coalesce(email, ''), c := coalesce(country, ''), d := added_ts),
         (export_file, line_no)) AS v
  FROM dated d JOIN runs r ON r.campaign_id = d.campaign_id AND r.exported_at = d.exported_at
  WHERE date_ok GROUP BY 1, 2, 3),
started AS (
  SELECT campaign_id, 0 AS seq, coalesce(audience_row_id, '') AS id, coalesce(NOT _deleted, false) AS live,
         struct_pack(k := coalesce(subscriber_key, ''), e := coalesce(email, ''), c := coalesce(country, ''), d := added_date) AS v
  FROM campaign_audience
  QUALIFY row_number() OVER (PARTITION BY campaign_id, coalesce(audience_row_id, '') ORDER BY _synced DESC,
    nullif(subscriber_key, '') NULLS FIRST, nullif(email, '') NULLS FIRST, nullif(country, '') NULLS FIRST,
    added_date NULLS FIRST, _deleted NULLS FIRST) = 1),
held AS (SELECT * FROM sent UNION ALL SELECT * FROM started),
firsts AS (SELECT campaign_id, id, min(seq) AS seq FROM held GROUP BY 1, 2),
arrived AS (
  SELECT s.campaign_id, s.seq, count(*) FILTER (WHERE f.seq = s.seq) AS inserted,
         count(*) FILTER (WHERE f.seq < s.seq AND NOT coalesce(b.live, false)) AS revived,
         count(*) FILTER (WHERE b.live AND b.v IS DISTINCT FROM s.v) AS updated,
         count(*) FILTER (WHERE b.live AND b.v IS NOT DISTINCT FROM s.v) AS unchanged, count(*) AS live_rows
  FROM sent s JOIN firsts f ON f.campaign_id = s.campaign_id AND f.id = s.id
  LEFT JOIN held b ON b.campaign_id = s.campaign_id AND b.id = s.id AND b.seq = s.seq - 1 GROUP BY 1, 2),
gone AS (
  SELECT b.campaign_id, b.seq + 1 AS seq, count(*) AS deleted FROM held b
  WHERE b.live AND NOT EXISTS (SELECT 1 FROM sent s WHERE s.campaign_id = b.campaign_id AND s.id = b.id AND s.seq = b.seq + 1)
  GROUP BY 1, 2)
SELECT r.campaign_id, r.exported_at, coalesce(inserted, 0) AS inserted, coalesce(revived, 0) AS revived,
       coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged, coalesce(deleted, 0) AS deleted,
       coalesce(live_rows, 0) AS live_rows
FROM runs r LEFT JOIN arrived a ON a.campaign_id = r.campaign_id AND a.seq = r.seq
LEFT JOIN gone g ON g.campaign_id = r.campaign_id AND g.seq = r.seq
"""
