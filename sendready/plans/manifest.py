"""Ground-truth manifest of a data set: rows, keys and audience defects, measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import is_unsubscribed
from sendready.operators.audience import audience_key_groups, consent_by_key

MANIFEST_COLUMNS = ["subscriber_rows", "unsubscribed_subscribers", "event_rows", "audience_rows",
                    "unique_subscriber_keys", "duplicate_rows", "unsubscribed_members"]


def defect_manifest(subscribers: DataFrame, events: DataFrame, audience: DataFrame) -> DataFrame:
    """One row of exact counts over all rows as stored (no live filter).

    Each table contributes a one-row aggregate; the rows are stacked and
    folded into one, so no cross join is needed.
    """
    subs = subscribers.agg(
        F.count(F.lit(1)).alias("subscriber_rows"),
        F.count_distinct(F.when(is_unsubscribed("status"), F.col("subscriber_key")))
        .alias("unsubscribed_subscribers"))
    ev = events.agg(F.count(F.lit(1)).alias("event_rows"))
    groups = audience_key_groups(audience, live_only=False).join(
        consent_by_key(subscribers, live_only=False), "subscriber_key", "left")
    aud = groups.agg(
        F.sum("rows").alias("audience_rows"),
        F.count("subscriber_key").alias("unique_subscriber_keys"),
        F.count_if(F.col("subscriber_key").isNotNull()
                   & F.coalesce("unsubscribed", F.lit(False))).alias("unsubscribed_members"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [subs, ev, aud])
    folded = stacked.agg(*[F.max(c).alias(c) for c in
                           ["subscriber_rows", "unsubscribed_subscribers", "event_rows",
                            "audience_rows", "unique_subscriber_keys", "unsubscribed_members"]])
    return folded.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ["subscriber_rows", "unsubscribed_subscribers", "event_rows", "audience_rows",
           "unique_subscriber_keys"]],
        (F.coalesce("audience_rows", F.lit(0)) - F.coalesce("unique_subscriber_keys", F.lit(0)))
        .cast("long").alias("duplicate_rows"),
        F.coalesce("unsubscribed_members", F.lit(0)).cast("long").alias("unsubscribed_members"))


DEFECT_MANIFEST_SQL = """
WITH unsub AS (SELECT DISTINCT subscriber_key FROM subscribers WHERE lower(status) = 'unsubscribed'),
pairs AS (SELECT DISTINCT campaign_id, subscriber_key FROM campaign_audience
          WHERE subscriber_key IS NOT NULL)
SELECT (SELECT count(*) FROM subscribers) AS subscriber_rows,
       (SELECT count(*) FROM unsub) AS unsubscribed_subscribers,
       (SELECT count(*) FROM engagement_events) AS event_rows,
       (SELECT count(*) FROM campaign_audience) AS audience_rows,
       (SELECT count(*) FROM pairs) AS unique_subscriber_keys,
       (SELECT count(*) FROM campaign_audience) - (SELECT count(*) FROM pairs) AS duplicate_rows,
       (SELECT count(*) FROM pairs WHERE subscriber_key IN (SELECT subscriber_key FROM unsub))
         AS unsubscribed_members
"""
