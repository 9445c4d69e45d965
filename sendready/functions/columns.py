"""Column expressions that encode the audience rules.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  They are the single place where the NULL and case semantics of
the rules are written down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "DEFAULT_AS_OF", "REPAIR_REASON", "UNSUBSCRIBED", "ENGAGEMENT_TYPES", "TERMINAL_RUN_STATUSES",
    "HEADER_ROW_ID", "col_of", "is_live", "is_missing", "is_unsubscribed", "has_status",
    "blank_to_null", "added_date_ok", "parse_added_date", "is_header_line", "norm_email", "stripped",
    "norm_event_type", "utc_date", "ts_lit", "minutes_between", "null_safe_differs",
]

#: The clock of the reporting runs: 2026-06-10 12:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 6, 10, 12, 0, 0, tzinfo=dt.timezone.utc)

#: Constant reason stamped on every repaired audience row.
REPAIR_REASON = "validated: deduplicated, consent-checked"

#: Status text (after lower-casing, untrimmed) that withdraws consent.
UNSUBSCRIBED = "unsubscribed"

#: Engagement event types accepted after trimming and lower-casing.
ENGAGEMENT_TYPES = ("open", "click", "send", "bounce")

#: Publish-run statuses that end a run.
TERMINAL_RUN_STATUSES = ("completed", "failed", "skipped")

#: Value of audience_row_id on a CSV header line kept as a data row.
HEADER_ROW_ID = "audience_row_id"

#: Accepted added_date text: a day, or a day and a time to the second.
_ADDED_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column = "_deleted") -> Column:
    """True only for rows whose soft-delete flag is false; NULL hides a row too."""
    return col_of(flag).eqNullSafe(F.lit(False))


def is_missing(c: str | Column) -> Column:
    """NULL or the empty string; a blank ' ' is not missing."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_unsubscribed(status: str | Column = "status") -> Column:
    """lower(status) = 'unsubscribed', exact and untrimmed; NULL status gives false."""
    return F.coalesce(F.lower(col_of(status)) == F.lit(UNSUBSCRIBED), F.lit(False))


def has_status(status: str | Column = "status") -> Column:
    return col_of(status).isNotNull()


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; any other text is kept exactly as stored."""
    return F.nullif(col_of(c), F.lit(""))


def added_date_ok(c: str | Column) -> Column:
    """'' or a real 'YYYY-MM-DD' / 'YYYY-MM-DD HH:MM:SS' value (NULL input counts as empty)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit("")) | parse_added_date(c).isNotNull()


def parse_added_date(c: str | Column) -> Column:
    """Zoneless time from 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS'; NULL otherwise.

    The shape test rejects forms the cast would also accept (ISO 'T', partial
    times); the cast rejects impossible calendar values such as Feb 30.
    """
    c = col_of(c)
    return F.when(c.rlike(_ADDED_DATE_SHAPE), c.try_cast("timestamp_ntz"))


def is_header_line(row_id: str | Column = "audience_row_id") -> Column:
    return col_of(row_id) == F.lit(HEADER_ROW_ID)


def stripped(c: str | Column) -> Column:
    """Text without white space at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def norm_email(c: str | Column) -> Column:
    """Email with surrounding white space removed and Unicode lower-casing."""
    return F.lower(stripped(c))


def norm_event_type(c: str | Column = "event_type") -> Column:
    """Trimmed, lower-cased event type when it is one of the accepted types, else NULL."""
    t = F.lower(F.trim(col_of(c)))
    return F.when(t.isin(*ENGAGEMENT_TYPES), t)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def ts_lit(value: dt.datetime) -> Column:
    """An instant literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, rounded down."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(60_000_000)).cast("long")


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~col_of(a).eqNullSafe(col_of(b))
