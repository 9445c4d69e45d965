"""Replication freshness from polled connection status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.functions import minutes_between, ts_lit

DEFAULT_THRESHOLD_MINUTES = 480


def stale_expr(last_success: F.Column, as_of: dt.datetime,
               threshold_minutes: int = DEFAULT_THRESHOLD_MINUTES) -> F.Column:
    """Stale when never succeeded or strictly older than the threshold."""
    limit = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(threshold_minutes))
    return last_success.isNull() | (last_success < limit)


def connection_freshness(sync_log: DataFrame, as_of: dt.datetime,
                         threshold_minutes: int = DEFAULT_THRESHOLD_MINUTES) -> DataFrame:
    """Per connection: last success and failure observed by ``as_of``, age and staleness."""
    polls = sync_log.where(F.col("observed_at") <= ts_lit(as_of))
    last = polls.groupBy("connection_id").agg(
        F.max("succeeded_at").alias("last_success_at"),
        F.max("failed_at").alias("last_failure_at"))
    return last.select(
        "connection_id", "last_success_at", "last_failure_at",
        minutes_between("last_success_at", ts_lit(as_of)).alias("age_minutes"),
        stale_expr(F.col("last_success_at"), as_of, threshold_minutes).alias("stale"))
