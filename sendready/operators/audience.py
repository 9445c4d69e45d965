"""Audience building blocks: liveness, per-key groups and consent facts.

The repair, its audit and statistics, the validation counts and the defect
samples are all derived from one aggregation of the live audience by
``(campaign_id, subscriber_key)`` joined once to per-key consent facts.  The
aggregation combines map-side, so a campaign or key holding a large share of
the rows is reduced before the shuffle, and NULL keys form one small group per
campaign instead of a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import has_status, is_live, is_missing, is_unsubscribed


def live_rows(df: DataFrame, flag: str = "_deleted") -> DataFrame:
    """Rows whose soft-delete flag is false; true or NULL hides a row."""
    return df.where(is_live(flag))


def consent_by_key(subscribers: DataFrame, live_only: bool = True) -> DataFrame:
    """One row per subscriber key: ``known``, ``unsubscribed`` and ``has_status``.

    Any unsubscribed row of a key wins over active ones.  A key whose rows all
    have NULL status is known but has no status.
    """
    subs = live_rows(subscribers) if live_only else subscribers
    return subs.groupBy("subscriber_key").agg(
        F.lit(True).alias("known"),
        F.bool_or(is_unsubscribed("status")).alias("unsubscribed"),
        F.bool_or(has_status("status")).alias("has_status"),
    )


def _group_aggs():
    has_email = ~is_missing("email")
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(~has_email).alias("missing_email_rows"),
            F.min(F.when(has_email, F.struct("audience_row_id", "email"))).alias("first_with_email")]


def audience_key_groups(audience: DataFrame, live_only: bool = True) -> DataFrame:
    """Per ``(campaign_id, subscriber_key)``: row count, rows missing an email and
    the first row with an email (smallest ``audience_row_id``, then email).

    The NULL key forms its own group per campaign.
    """
    aud = live_rows(audience) if live_only else audience
    return aud.groupBy("campaign_id", "subscriber_key").agg(*_group_aggs())


def key_facts(audience: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Key groups of the live audience joined to ``consent_by_key``, with the
    ``repairable`` flag: a non-NULL, known, consenting key with a status and an
    emailed row, and ``violates_consent`` for unsubscribed members.

    The audience is aggregated to (campaign, key) groups before anything is
    shuffled by key, so a key holding a large share of the rows arrives at the
    join as at most one row per campaign; NULL keys collapse the same way.
    """
    groups = audience_key_groups(audience)
    facts = groups.join(consent_by_key(subscribers), "subscriber_key", "left")
    repairable = (F.col("subscriber_key").isNotNull()
                  & F.col("first_with_email").isNotNull()
                  & F.coalesce(F.col("known"), F.lit(False))
                  & ~F.coalesce(F.col("unsubscribed"), F.lit(False))
                  & F.coalesce(F.col("has_status"), F.lit(False)))
    violating = F.col("subscriber_key").isNotNull() & F.coalesce(F.col("unsubscribed"), F.lit(False))
    return facts.withColumns({"repairable": repairable, "violates_consent": violating})
