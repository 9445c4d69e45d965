"""Engagement-event reports: de-duplication, campaign and daily counts, reach and skew.

Events arrive more than once (exact repeats and redeliveries with a later
``_synced``); a report counts each ``event_id`` once, using its earliest
delivery.  One test-inbox key can hold a large share of all events, so every
per-key step aggregates map-side first (``groupBy`` with partial aggregation,
distinct counts through Spark's two-level expansion) rather than sending a
key's rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import DEFAULT_AS_OF, norm_event_type, utc_date
from sendready.operators.audience import live_rows
from sendready.operators.dedupe import first_by

#: So many events are counted in one task, where each distinct one takes memory.
EVENTS_PER_TASK = 1_000_000

EVENT_COLUMNS = ["event_id", "subscriber_key", "event_type", "event_date", "campaign_id", "_synced"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the earliest ``_synced``."""
    return first_by(events.select(*EVENT_COLUMNS), ["event_id"], ["_synced"])


def typed_events(events: DataFrame) -> DataFrame:
    """De-duplicated events with a recognised, normalised event type."""
    return (dedupe_events(events).withColumn("event_type", norm_event_type("event_type"))
            .where(F.col("event_type").isNotNull()))


def campaign_engagement_summary(events: DataFrame) -> DataFrame:
    """Per (campaign_id, event_type): distinct events and distinct subscribers reached."""
    return (typed_events(events).where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("subscriber_key").alias("subscribers")))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per (event_date, event_type): events, late arrivals (2+ days) and the longest delay."""
    ev = typed_events(events).where(F.col("event_date").isNotNull())
    delay = F.datediff(utc_date("_synced"), F.col("event_date"))
    return ev.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay >= 2).alias("late_events"),
        F.max(delay).cast("long").alias("max_delay_days"))


def audience_engagement_profile(audience: DataFrame, events: DataFrame,
                                as_of: dt.datetime = DEFAULT_AS_OF,
                                lookback_days: int = 90) -> DataFrame:
    """Per campaign: live members and how many opened/clicked or bounced recently.

    Events of any campaign count; the window is the ``lookback_days`` calendar
    days ending on the as-of date.  Event flags are reduced to one row per key
    before joining the members.
    """
    end = as_of.astimezone(dt.timezone.utc).date()
    start = end - dt.timedelta(days=lookback_days - 1)
    t = F.lower(F.trim("event_type"))
    flags = (events.where(F.col("event_date").between(F.lit(start), F.lit(end))
                          & F.col("subscriber_key").isNotNull())
             .groupBy("subscriber_key")
             .agg(F.bool_or(t.isin("open", "click")).alias("engaged"),
                  F.bool_or(t == F.lit("bounce")).alias("bounced")))
    members = (live_rows(audience).where(F.col("subscriber_key").isNotNull())
               .select("campaign_id", "subscriber_key").distinct())
    joined = members.join(flags, "subscriber_key", "left")
    return (joined.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.coalesce("engaged", F.lit(False))).alias("engaged_members"),
        F.count_if(F.coalesce("bounced", F.lit(False))).alias("bounced_members"))
        .withColumn("engaged_share", F.col("engaged_members") / F.col("members")))


def top_engaged_subscribers(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most distinct events (ties by key), ranked from 1."""
    known = events.where(F.col("subscriber_key").isNotNull())
    # Dealt out before they are counted, in tasks of a bounded size: no task holds more distinct events as the table grows.
    tasks = max(1, -(-events.count() // EVENTS_PER_TASK))
    seen = (known.select("subscriber_key", "event_id").repartition(tasks, "subscriber_key", "event_id").distinct())
    top = (seen.groupBy("subscriber_key").agg(F.count("event_id").alias("events"))
           .orderBy(F.desc("events"), F.asc("subscriber_key")).limit(n))
    campaigns = (known.select("subscriber_key", "campaign_id").join(F.broadcast(top.select("subscriber_key")), "subscriber_key", "left_semi")
                 .groupBy("subscriber_key").agg(F.count_distinct("campaign_id").alias("campaigns")))
    # At most n rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.desc("events"), F.asc("subscriber_key"))
    return top.join(campaigns, "subscriber_key").select(F.row_number().over(w).alias("rank"), "subscriber_key", "events",
                                                        "campaigns")


def event_orphans(events: DataFrame, subscribers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign value: events, events of unknown subscribers, and whether the campaign is unknown."""
    per_key = (dedupe_events(events).groupBy("campaign_id", "subscriber_key")
               .agg(F.count(F.lit(1)).alias("events")))
    known_keys = subscribers.select("subscriber_key").distinct().withColumn("known", F.lit(True))
    known_campaigns = campaigns.select("campaign_id").distinct().withColumn("listed", F.lit(True))
    joined = per_key.join(known_keys, "subscriber_key", "left")
    per_campaign = joined.groupBy("campaign_id").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(F.col("known").isNull(), F.col("events")).otherwise(0))
        .alias("unknown_subscriber_events"))
    return (per_campaign.join(known_campaigns, "campaign_id", "left")
            .select("campaign_id", "events", "unknown_subscriber_events",
                    (F.col("campaign_id").isNotNull() & F.col("listed").isNull())
                    .alias("unknown_campaign")))


def campaign_reach_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per campaign (HyperLogLog++, relative SD ``rsd``).

    With ``rsd`` 0.01 a 5% error is five standard deviations away; small
    counts are effectively exact.
    """
    return (events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(F.approx_count_distinct("subscriber_key", rsd).cast("double")
                 .alias("reach_estimate")))


def subscriber_activity_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of distinct events per subscriber, plus the exact maximum (q = 1.0).

    Rank error is at most 1/``accuracy`` of the number of keys.
    """
    per_key = (events.where(F.col("subscriber_key").isNotNull()).groupBy("subscriber_key")
               .agg(F.count_distinct("event_id").alias("n")))
    qs = list(quantiles)
    summary = per_key.agg(F.percentile_approx("n", qs, accuracy).alias("v"),
                          F.max("n").alias("mx"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs + [1.0]]).alias("q"),
                         F.concat(F.col("v"), F.array("mx")).cast("array<double>").alias("value"))
    return summary.select(F.inline(pairs))


def sends_after_unsubscribe(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per (campaign, subscriber): send events dated after the day the subscriber's rows first
    showed them unsubscribed — a consent leak in the sending pipeline.

    The unsubscribe time is the earliest ``_synced`` of a row with lower(status) =
    'unsubscribed' (any row, deleted ones included), so it is the replication time of
    the change, not the moment the person unsubscribed; only sends on later calendar days
    (UTC) count.  Events are de-duplicated and reduced per (campaign, key, day) before the
    join, so a key with very many events reaches it as a few rows.
    """
    since = (subscribers.where(F.lower("status") == F.lit("unsubscribed"))
             .groupBy("subscriber_key").agg(F.min("_synced").alias("unsubscribed_since")))
    sends = (typed_events(events)
             .where((F.col("event_type") == F.lit("send")) & F.col("campaign_id").isNotNull()
                    & F.col("subscriber_key").isNotNull() & F.col("event_date").isNotNull())
             .groupBy("campaign_id", "subscriber_key", "event_date")
             .agg(F.count(F.lit(1)).alias("sends")))
    late = (sends.join(since, "subscriber_key")
            .where(F.col("event_date") > utc_date("unsubscribed_since")))
    return late.groupBy("campaign_id", "subscriber_key").agg(
        F.sum("sends").alias("sends_after"), F.min("event_date").alias("first_send_after"),
        F.min("unsubscribed_since").alias("unsubscribed_since"))


REJECTED_EVENT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("event_id", T.StringType()), ("subscriber_key", T.StringType()),
    ("event_type", T.StringType()), ("event_date", T.DateType()),
    ("campaign_id", T.StringType()), ("_synced", T.TimestampType()),
    ("reason", T.StringType())]])


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows carry a reason; accepted rows a normalised type."""
    reason = (F.when(F.col("event_date").isNull(), F.lit("missing_event_date"))
              .when(norm_event_type("event_type").isNull(), F.lit("unknown_event_type")))
    tagged = events.select(*EVENT_COLUMNS).withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    accepted = (tagged.where(F.col("reason").isNull()).drop("reason")
                .withColumn("event_type", norm_event_type("event_type")))
    return accepted, rejected


def new_deliveries(accepted: DataFrame, landed: DataFrame) -> DataFrame:
    """Batch events that change the landed table: new ids, or strictly earlier deliveries.

    Only ``(event_id, _synced)`` of the landed rows are read.  Rerunning a batch
    finds nothing new.
    """
    batch = dedupe_events(accepted)
    known = landed.groupBy("event_id").agg(F.min("_synced").alias("_landed_synced"))
    return (batch.join(known, "event_id", "left")
            .where(F.col("_landed_synced").isNull()
                   | (F.col("_synced") < F.col("_landed_synced")))
            .select(*EVENT_COLUMNS))


def landed_events(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Next state of the landed event table: one row per event_id, earliest delivery.

    Merging with the existing state makes a rerun over the same input add nothing.
    """
    rows = accepted if existing is None else existing.select(*EVENT_COLUMNS).unionByName(accepted)
    return dedupe_events(rows)


# Expected-result SQL (DuckDB), used by the tests.

_DEDUPED_CTE = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY _synced, subscriber_key NULLS FIRST,
      event_type NULLS FIRST, event_date NULLS FIRST, campaign_id NULLS FIRST) AS rn
    FROM engagement_events) WHERE rn = 1)
"""

DEDUPE_EVENTS_SQL = f"WITH {_DEDUPED_CTE} SELECT event_id, subscriber_key, event_type, event_date, campaign_id, _synced FROM dedup"

_TYPED_CTE = _DEDUPED_CTE + """,
typed AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM dedup
          WHERE lower(trim(event_type)) IN ('open', 'click', 'send', 'bounce'))
"""

CAMPAIGN_ENGAGEMENT_SQL = f"""
WITH {_TYPED_CTE}
SELECT campaign_id, event_type, count(*) AS events, count(DISTINCT subscriber_key) AS subscribers
FROM typed WHERE campaign_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH {_TYPED_CTE}
SELECT event_date, event_type, count(*) AS events,
       count(*) FILTER (WHERE _synced >= CAST(event_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_events,
       CAST(max(CAST(_synced AT TIME ZONE 'UTC' AS DATE) - event_date) AS BIGINT) AS max_delay_days
FROM typed WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

AUDIENCE_ENGAGEMENT_SQL = """
WITH members AS (SELECT DISTINCT campaign_id, subscriber_key FROM campaign_audience
                 WHERE _deleted = false AND subscriber_key IS NOT NULL),
ev AS (SELECT subscriber_key,
              bool_or(lower(trim(event_type)) IN ('open', 'click')) AS engaged,
              bool_or(lower(trim(event_type)) = 'bounce') AS bounced
       FROM engagement_events
       WHERE event_date BETWEEN DATE '2026-03-13' AND DATE '2026-06-10'
         AND subscriber_key IS NOT NULL GROUP BY 1)
SELECT m.campaign_id, count(*) AS members,
       count(*) FILTER (WHERE coalesce(e.engaged, false)) AS engaged_members,
       count(*) FILTER (WHERE coalesce(e.bounced, false)) AS bounced_members,
       count(*) FILTER (WHERE coalesce(e.engaged, false)) / count(*) AS engaged_share
FROM members m LEFT JOIN ev e ON e.subscriber_key = m.subscriber_key GROUP BY 1
"""

TOP_ENGAGED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, subscriber_key) AS INTEGER) AS rank,
       subscriber_key, events, campaigns
FROM (SELECT subscriber_key, count(DISTINCT event_id) AS events,
             count(DISTINCT campaign_id) AS campaigns
      FROM engagement_events WHERE subscriber_key IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100
"""

EVENT_ORPHANS_SQL = f"""
WITH {_DEDUPED_CTE},
keys AS (SELECT DISTINCT subscriber_key FROM subscribers)
SELECT d.campaign_id, count(*) AS events,
       count(*) FILTER (WHERE k.subscriber_key IS NULL) AS unknown_subscriber_events,
       d.campaign_id IS NOT NULL AND d.campaign_id NOT IN (SELECT campaign_id FROM campaigns)
         AS unknown_campaign
FROM dedup d LEFT JOIN keys k ON k.subscriber_key = d.subscriber_key GROUP BY d.campaign_id
"""

INGEST_EVENTS_SQL = """
SELECT event_id, subscriber_key, event_type, event_date, campaign_id, _synced FROM (
  SELECT * REPLACE (lower(trim(event_type)) AS event_type),
         row_number() OVER (PARTITION BY event_id ORDER BY _synced, subscriber_key NULLS FIRST,
                            lower(trim(event_type)), event_date, campaign_id NULLS FIRST) AS rn
  FROM engagement_events
  WHERE event_date IS NOT NULL AND lower(trim(event_type)) IN ('open', 'click', 'send', 'bounce'))
WHERE rn = 1
"""

SENDS_AFTER_UNSUBSCRIBE_SQL = f"""
WITH {_TYPED_CTE},
since AS (SELECT subscriber_key, min(_synced) AS unsubscribed_since FROM subscribers
          WHERE lower(status) = 'unsubscribed' GROUP BY 1)
SELECT t.campaign_id, t.subscriber_key, count(*) AS sends_after,
       min(t.event_date) AS first_send_after, min(s.unsubscribed_since) AS unsubscribed_since
FROM typed t JOIN since s ON s.subscriber_key = t.subscriber_key
WHERE t.event_type = 'send' AND t.campaign_id IS NOT NULL AND t.event_date IS NOT NULL
  AND t.event_date > CAST(s.unsubscribed_since AT TIME ZONE 'UTC' AS DATE)
GROUP BY 1, 2
"""


def post_send_audit(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Per campaign: sends, recipients, repeat recipients, and sends on days that its gate was on
    hold from midnight to midnight (UTC).

    Each event id is one send, however often it was delivered.  The gate's log becomes periods of
    one status (of writes in the same second, HOLD counts), and these become whole days on hold,
    a short list per campaign that the sends are joined to by day."""
    writes = flags.groupBy("campaign_id", "updated_at").agg(F.bool_or(F.col("status") == "HOLD").alias("hold"))
    until = F.lead("updated_at").over(Window.partitionBy("campaign_id").orderBy("updated_at"))
    changes = writes.withColumn("until", until)
    before = F.lag("hold").over(Window.partitionBy("campaign_id").orderBy("updated_at"))
    turns = changes.withColumn("turn", (~before.eqNullSafe(F.col("hold"))).cast("int"))
    stretch = F.sum("turn").over(Window.partitionBy("campaign_id").orderBy("updated_at"))
    held = (turns.withColumn("stretch", stretch).where("hold").groupBy("campaign_id", "stretch")
            .agg(F.min("updated_at").alias("start"), F.max_by("until", "updated_at").alias("end")))
    sends = events.where((F.lower(F.trim("event_type")) == "send") & F.col("campaign_id").isNotNull())
    last = sends.agg(F.max("event_date")).first()[0]
    last_day = F.coalesce(utc_date("end"), F.date_add(F.lit(last).cast("date"), 1))
    first = F.date_add(utc_date(F.col("start") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    days = (held.withColumns({"from_day": first, "to_day": F.date_sub(last_day, 1)})
            .where(F.col("from_day") <= F.col("to_day"))
            .select("campaign_id", F.explode(F.sequence("from_day", "to_day")).alias("event_date"))
            .withColumn("held", F.lit(True)))
    marked = (sends.groupBy("campaign_id", "event_date", "subscriber_key", "event_id").count()
              .join(days, ["campaign_id", "event_date"], "left"))
    per_send = (marked.groupBy("campaign_id", "subscriber_key", "event_id")
                .agg(F.coalesce(F.bool_or("held"), F.lit(False)).alias("held")))
    counts = per_send.groupBy("campaign_id").agg(
        F.count_distinct("event_id").alias("sends"),
        F.count_distinct(F.when(F.col("held"), F.col("event_id"))).alias("held_sends"))
    people = (per_send.where(F.col("subscriber_key").isNotNull()).groupBy("campaign_id", "subscriber_key")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("campaign_id")
              .agg(F.count(F.lit(1)).alias("recipients"), F.count_if(F.col("n") > 1).alias("repeat_recipients")))
    on_hold = marked.where("held").groupBy("campaign_id").agg(F.count_distinct("event_date").alias("held_days"))
    return (counts.join(people, "campaign_id", "left").join(on_hold, "campaign_id", "left").fillna(0)
            .select("campaign_id", "sends", "recipients", "repeat_recipients", "held_sends", "held_days"))


#: Expected result of ``post_send_audit``, day by day instead of by periods.
POST_SEND_AUDIT_SQL = """
WITH gate AS (
  SELECT campaign_id, epoch_us(updated_at) AS t, bool_or(status = 'HOLD') AS hold
  FROM send_flags GROUP BY 1, 2),
sends AS (
  SELECT DISTINCT campaign_id, event_id, subscriber_key, event_date FROM engagement_events
  WHERE lower(trim(event_type)) = 'send' AND campaign_id IS NOT NULL),
days AS (
  SELECT DISTINCT campaign_id, event_date, epoch_us(event_date::TIMESTAMP) AS t FROM sends
  WHERE event_date IS NOT NULL),
held AS (
  SELECT d.campaign_id, d.event_date FROM days d JOIN gate g ON g.campaign_id = d.campaign_id
  GROUP BY 1, 2, d.t
  HAVING coalesce(arg_max(g.hold, g.t) FILTER (g.t <= d.t), false)
     AND count(*) FILTER (NOT g.hold AND g.t > d.t AND g.t < d.t + 86400000000) = 0),
people AS (
  SELECT campaign_id, count(*) AS recipients, count(*) FILTER (n > 1) AS repeat_recipients
  FROM (SELECT campaign_id, subscriber_key, count(DISTINCT event_id) AS n FROM sends
        WHERE subscriber_key IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT s.campaign_id, count(DISTINCT s.event_id) AS sends, coalesce(any_value(p.recipients), 0) AS recipients,
       coalesce(any_value(p.repeat_recipients), 0) AS repeat_recipients,
       count(DISTINCT s.event_id) FILTER (h.event_date IS NOT NULL) AS held_sends,
       count(DISTINCT h.event_date) AS held_days
FROM sends s LEFT JOIN held h ON h.campaign_id = s.campaign_id AND h.event_date = s.event_date
LEFT JOIN people p ON p.campaign_id = s.campaign_id
GROUP BY 1
"""
