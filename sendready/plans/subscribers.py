"""Reports over the replicated subscriber table: current state, status values,
conflicting rows, shared addresses, type-2 history and column policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import is_missing, is_unsubscribed, norm_email
from sendready.operators.audience import live_rows
from sendready.operators.dedupe import first_by
from sendready.operators.versions import version_intervals

VERSION_COLUMNS = ["email", "signup_date", "country", "status", "_deleted"]


def latest_subscriber_state(subscribers: DataFrame) -> DataFrame:
    """Per key its most recently synced row, left out when that row is not live."""
    latest = first_by(subscribers, ["subscriber_key"], ["_synced"], last=True)
    return live_rows(latest).select("subscriber_key", "email", "signup_date", "country", "status",
                                    "_synced")


def treated_as(status: F.Column) -> F.Column:
    """How the consent rule reads a status value."""
    return (F.when(status.isNull(), F.lit("unknown"))
            .when(is_unsubscribed(status), F.lit("unsubscribed")).otherwise(F.lit("eligible")))


def subscriber_status_profile(subscribers: DataFrame) -> DataFrame:
    """Per exact status text (NULL included): live rows, distinct keys and the consent reading."""
    return (live_rows(subscribers).groupBy("status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("subscriber_key").alias("distinct_keys"))
            .withColumn("treated_as", treated_as(F.col("status"))))


def subscriber_key_conflicts(subscribers: DataFrame) -> DataFrame:
    """Keys whose live rows hold two or more distinct statuses, with the repair's decision."""
    per_key = live_rows(subscribers).groupBy("subscriber_key").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.bool_or(F.col("status").isNull()).alias("has_null_status"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.struct("_synced", "status")).getField("status").alias("latest_status"),
        F.bool_or(is_unsubscribed("status")).alias("excluded"))
    n_values = F.size("statuses") + F.col("has_null_status").cast("int")
    return per_key.where(n_values >= 2).select(
        "subscriber_key", "statuses", "has_null_status", "rows", "latest_status",
        F.when(F.col("excluded"), "excluded").otherwise("eligible").alias("consent_decision"))


def shared_email_keys(subscribers: DataFrame) -> DataFrame:
    """Normalised emails, blank ones left out, held by two or more distinct live keys."""
    rows = (live_rows(subscribers).select(norm_email("email").alias("email_norm"), "subscriber_key")
            .where(~is_missing("email_norm")))
    per_email = rows.groupBy("email_norm").agg(
        F.count_distinct("subscriber_key").alias("n_keys"),
        F.array_sort(F.collect_set("subscriber_key")).alias("subscriber_keys"))
    return per_email.where(F.col("n_keys") >= 2)


def subscriber_history_scd2(subscribers: DataFrame) -> DataFrame:
    """Type-2 history: one row per version of a key with its validity interval.

    Rows are ordered per key by ``_synced`` (ties by the version values, which
    also places identical repeats side by side).  A row opens a version when
    its values differ from the previous row's; the next opening closes it.
    The ordering is done per (key, day), so a key with very many rows is
    spread over many tasks.
    """
    return version_intervals(subscribers, ["subscriber_key"], "_synced", VERSION_COLUMNS)


def apply_column_policy(df: DataFrame, policy: dict[str, str], salt: str,
                        keys: tuple[str, ...] = ("subscriber_key",)) -> DataFrame:
    """Replicate ``df`` under a column policy.

    ``policy`` maps a column to ``'hash'`` (salted SHA-256 as lower-case hex,
    named ``<column>_hash``; NULL stays NULL) or ``'block'`` (dropped).  Other
    columns pass unchanged.  Key columns cannot be blocked.
    """
    blocked_keys = [k for k in keys if policy.get(k) == "block"]
    if blocked_keys:
        raise ValueError(f"key columns cannot be blocked: {blocked_keys}")
    out = []
    for c in df.columns:
        action = policy.get(c, "pass")
        if action == "block":
            continue
        if action == "hash":
            out.append(F.sha2(F.concat(F.lit(salt), F.col(c).cast("string")), 256).alias(f"{c}_hash"))
        elif action == "pass":
            out.append(F.col(c))
        else:
            raise ValueError(f"unknown column action {action!r} for {c}")
    return df.select(*out)


# Expected-result SQL (DuckDB), used by the tests.

LATEST_SUBSCRIBER_SQL = """
SELECT subscriber_key, email, signup_date, country, status, _synced FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_key ORDER BY _synced DESC,
         email DESC NULLS LAST, signup_date DESC NULLS LAST, country DESC NULLS LAST,
         status DESC NULLS LAST, _deleted DESC NULLS LAST) AS rn
  FROM subscribers) WHERE rn = 1 AND _deleted = false
"""

STATUS_PROFILE_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT subscriber_key) AS distinct_keys,
       CASE WHEN status IS NULL THEN 'unknown' WHEN lower(status) = 'unsubscribed'
            THEN 'unsubscribed' ELSE 'eligible' END AS treated_as
FROM subscribers WHERE _deleted = false GROUP BY status
"""

KEY_CONFLICTS_SQL = """
SELECT subscriber_key,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), [])
         AS statuses,
       bool_or(status IS NULL) AS has_null_status, count(*) AS rows,
       arg_max_null(status, (_synced, status)) AS latest_status,
       CASE WHEN bool_or(coalesce(lower(status) = 'unsubscribed', false)) THEN 'excluded'
            ELSE 'eligible' END AS consent_decision
FROM subscribers WHERE _deleted = false GROUP BY subscriber_key
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
"""

SHARED_EMAIL_SQL = """
SELECT email_norm, count(DISTINCT subscriber_key) AS n_keys,
       list_sort(list_distinct(list(subscriber_key))) AS subscriber_keys
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, subscriber_key
      FROM subscribers WHERE _deleted = false)
WHERE email_norm <> '' GROUP BY 1 HAVING count(DISTINCT subscriber_key) >= 2
"""

SUBSCRIBER_HISTORY_SQL = """
WITH ordered AS (
  SELECT *, lag(struct_pack(email, signup_date, country, status, _deleted)) OVER w AS prev
  FROM subscribers
  WINDOW w AS (PARTITION BY subscriber_key ORDER BY _synced, email NULLS FIRST,
               signup_date NULLS FIRST, country NULLS FIRST, status NULLS FIRST,
               _deleted NULLS FIRST)),
opened AS (
  SELECT * FROM ordered
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(email, signup_date, country, status,
                                                          _deleted))
SELECT subscriber_key, email, signup_date, country, status, _deleted, _synced AS valid_from,
       lead(_synced) OVER (PARTITION BY subscriber_key ORDER BY _synced, email NULLS FIRST,
                           signup_date NULLS FIRST, country NULLS FIRST, status NULLS FIRST,
                           _deleted NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
"""

COLUMN_POLICY_SQL = """
SELECT subscriber_key, sha256('pepper-2026' || email) AS email_hash, signup_date, status,
       _deleted, _synced
FROM subscribers
"""
