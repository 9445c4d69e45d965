"""Raw source-export lines: de-duplication, header removal, typing and quarantine.

An export arrives as CSV parts whose lines are stored one row per line.  A
file line ``(export_file, line_no)`` may be delivered more than once (copies are
identical); a part may keep its header line as a data row.  Text is kept as
stored; only ``''`` becomes NULL when typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import added_date_ok, blank_to_null, is_header_line, parse_added_date

LINE_KEY = ["export_file", "line_no"]
TEXT_COLUMNS = ["campaign_id", "audience_row_id", "subscriber_key", "email", "country"]


def data_lines(raw: DataFrame) -> DataFrame:
    """Each file line once, header lines dropped."""
    return raw.where(~is_header_line()).dropDuplicates(LINE_KEY)


def latest_exports(raw: DataFrame) -> DataFrame:
    """``(campaign_id, exported_at)`` of each campaign's latest export (one small row per campaign)."""
    return raw.groupBy("campaign_id").agg(F.max("exported_at").alias("exported_at"))


def latest_data_lines(raw: DataFrame) -> DataFrame:
    """Data lines of each campaign's latest export only; older exports contribute nothing."""
    latest = raw.join(latest_exports(raw), ["campaign_id", "exported_at"], "left_semi")
    return data_lines(latest)


def quarantine_reason() -> F.Column:
    """Why a data line cannot be loaded, or NULL when it can."""
    return (F.when(~added_date_ok("added_date"), F.lit("bad_date"))
            .when(F.col("audience_row_id") == F.lit(""), F.lit("missing_row_id")))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Text columns with '' as NULL, ``added_date`` as a zoneless time and the raw
    date text kept in ``added_date_raw``."""
    cols = {c: blank_to_null(c) for c in TEXT_COLUMNS}
    cols["added_date_raw"] = F.col("added_date")
    cols["added_date"] = parse_added_date("added_date")
    return lines.withColumns(cols)


def loadable(lines: DataFrame, require_row_id: bool = False) -> DataFrame:
    """Typed lines that load: a good added_date, and a row id when required."""
    ok = added_date_ok("added_date")
    if require_row_id:
        ok = ok & (F.col("audience_row_id") != F.lit(""))
    return typed_lines(lines.where(ok))


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Loadable data lines as one row per ``(campaign_id, audience_row_id)``: of several lines
    the greatest ``(export_file, line_no)`` wins."""
    best = loadable(lines).groupBy("campaign_id", "audience_row_id").agg(
        F.max(F.struct("export_file", "line_no", "subscriber_key", "email", "country",
                       "added_date")).alias("r"))
    return best.select("campaign_id", "audience_row_id", "r.subscriber_key", "r.email",
                       "r.country", "r.added_date")


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """The current source snapshot: the keyed rows of each campaign's latest export."""
    return keyed_rows(latest_data_lines(raw))
