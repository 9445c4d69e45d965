"""Synthetic subscribers, engagement events and campaign audiences with planted defects.

Each generator is a distributed job: ``spark.range`` supplies ids and every
random value is a hash of (seed, id, field), so the output does not depend on
the number of partitions.  The audience plants an exact number of duplicate
rows and unsubscribed members; sampling without replacement uses exact global
positions (``operators.ranking``), never a single-partition sort.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import DEFAULT_AS_OF, is_live, is_missing, ts_lit
from sendready.operators.ranking import global_row_number, uniform
from sendready.session import materialise

SUBSCRIBER_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("subscriber_key", T.StringType()), ("email", T.StringType()), ("signup_date", T.DateType()),
    ("country", T.StringType()), ("status", T.StringType())]])
EVENT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("event_id", T.StringType()), ("subscriber_key", T.StringType()),
    ("event_type", T.StringType()), ("event_date", T.DateType()), ("campaign_id", T.StringType())]])
AUDIENCE_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("audience_row_id", T.StringType()), ("campaign_id", T.StringType()),
    ("subscriber_key", T.StringType()), ("email", T.StringType()), ("country", T.StringType()),
    ("added_date", T.DateType())]])

#: Event types and their probabilities.
EVENT_TYPES = ["open", "click", "send", "bounce"]
EVENT_WEIGHTS = [0.40, 0.15, 0.40, 0.05]
#: Values to draw from where the caller names none.
CAMPAIGN_IDS = [f"REHEARSAL-{i:02d}" for i in range(1, 9)]
COUNTRIES = ["AT", "CA", "IE", "JP"]


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(u * len(values)) + 1).cast("int"))


def _days_back(as_of: dt.datetime, days: int, u: Column) -> Column:
    """Calendar date (UTC) of ``as_of`` minus a fractional number of days."""
    micros = (u * F.lit(days * 86_400_000_000.0)).cast("long")
    t = F.timestamp_micros(F.unix_micros(ts_lit(as_of)) - micros)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def gen_subscribers(spark: SparkSession, n: int, unsub_rate: float = 0.05, seed: int = 42,
                    as_of: dt.datetime = DEFAULT_AS_OF, partitions: int | None = None,
                    countries: list[str] = COUNTRIES) -> DataFrame:
    """``n`` subscribers: sequential keys, an address of their own each, signup within 1,095
    days, and status 'unsubscribed' with probability ``unsub_rate``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    return ids.select(
        F.format_string("SUB%08d", "id").alias("subscriber_key"),
        F.format_string("person%d@example.com", "id").alias("email"),
        _days_back(as_of, 1095, uniform(seed, "id", F.lit("signup"))).alias("signup_date"),
        _pick(countries, uniform(seed, "id", F.lit("country"))).alias("country"),
        F.when(uniform(seed, "id", F.lit("status")) < unsub_rate, "unsubscribed")
        .otherwise("active").alias("status"))


def gen_events(spark: SparkSession, n: int, n_subscribers: int, seed: int = 42,
               as_of: dt.datetime = DEFAULT_AS_OF, partitions: int | None = None,
               campaign_ids: list[str] = CAMPAIGN_IDS) -> DataFrame:
    """``n`` events: uniform subscriber and campaign, weighted type, date within 90 days."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    u = uniform(seed, "id", F.lit("type"))
    kind, edge = None, 0.0
    for t, w in zip(EVENT_TYPES, EVENT_WEIGHTS):
        edge += w
        kind = (F.when(u < edge, t) if kind is None else kind.when(u < edge, t))
    kind = kind.otherwise(EVENT_TYPES[-1])
    sub = F.floor(uniform(seed, "id", F.lit("subscriber")) * n_subscribers).cast("long")
    return ids.select(
        F.format_string("EVT%08d", "id").alias("event_id"),
        F.format_string("SUB%08d", sub).alias("subscriber_key"),
        kind.alias("event_type"),
        _days_back(as_of, 90, uniform(seed, "id", F.lit("date"))).alias("event_date"),
        _pick(campaign_ids, uniform(seed, "id", F.lit("campaign"))).alias("campaign_id"))


#: Ranges of random numbers that are counted to find where a draw ends.
DRAW_RANGES = 1 << 10


def _drawn(members: DataFrame, n: int, seed: int, name: str) -> DataFrame:
    """``n`` members drawn at random without replacement: those with the smallest random numbers.

    Counts per range of numbers tell in which range the draw ends; only that range is sorted."""
    if n < 0:
        raise ValueError(f"cannot draw {n} {name} subscribers")
    numbered = members.withColumn("number", uniform(seed, "subscriber_key", F.lit(name)))
    place, taken, end = F.floor(F.col("number") * DRAW_RANGES), 0, DRAW_RANGES
    for size in numbered.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n")).orderBy("place").collect():
        if taken + size.n > n:
            end = size.place
            break
        taken += size.n
    if taken < n and end == DRAW_RANGES:
        raise ValueError(f"{n} {name} subscribers are needed to build this audience")
    rest = numbered.where(place == end).orderBy("number", "subscriber_key").limit(n - taken)
    return numbered.where(place < end).unionByName(rest).drop("number")


def rehearsal_audience(subscribers: DataFrame, rows: int, repeated: int, unsubscribed: int, seed: int = 42,
                       as_of: dt.datetime = DEFAULT_AS_OF, countries: list[str] = COUNTRIES) -> DataFrame:
    """An audience drawn from replicated ``subscribers`` with known defects.

    Of ``rows`` rows, ``repeated`` hold a key a second time and ``unsubscribed`` keys belong to
    people who left; all other keys are active in each of their live rows.  Members have an
    email.  The same seed gives the same rows.  Too few such subscribers is an error."""
    live = subscribers.where(is_live())
    status = F.lower("status")
    members = materialise(live.groupBy("subscriber_key").agg(
                   F.min(F.when(~is_missing("email"), F.col("email"))).alias("email"),
                   F.bool_or(F.coalesce(status == "unsubscribed", F.lit(False))).alias("left"),
                   F.bool_and(F.coalesce(status == "active", F.lit(False))).alias("active"))
                          .where(F.col("email").isNotNull()))
    groups = [(members.where("left"), unsubscribed, "left"),
              (members.where("active"), rows - repeated - unsubscribed, "active")]
    if repeated > rows - repeated:
        raise ValueError("a key can be repeated only once")
    drawn = reduce(DataFrame.unionByName, [_drawn(g, n, seed, name) for g, n, name in groups])
    both = drawn.withColumn("copy", F.lit(0)).unionByName(
        _drawn(drawn, repeated, seed, "repeated").withColumn("copy", F.lit(1)))
    own = ["subscriber_key", "copy"]
    placed = global_row_number(both.withColumns({
        "place": uniform(seed, *own, F.lit("place")), "tie": F.concat_ws("/", *own)}), "place", "tie")
    return placed.select(
        F.concat(F.lit("ROW"), F.lpad(F.col("position").cast("string"), F.greatest(
            F.lit(7), F.length(F.col("position").cast("string"))), F.lit("0"))).alias("audience_row_id"),
        "subscriber_key", "email", _pick(countries, uniform(seed, *own, F.lit("country"))).alias("country"),
        _days_back(as_of, 30, uniform(seed, *own, F.lit("added"))).alias("added_date"))


def as_replicated(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stamp generated rows as a live warehouse copy synced at ``as_of``."""
    return df.withColumns({"_deleted": F.lit(False), "_synced": ts_lit(as_of)})
