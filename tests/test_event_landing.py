"""Incremental event landing equals a full recompute and appends only what changes."""

import datetime as dt
import glob

from sql_expect import assert_same
from sendready import jobs
from sendready.plans import engagement
from sendready.sources.tables import SCHEMAS, read_table


def test_rerun_adds_nothing(spark, odd, tmp_path):
    target = str(tmp_path / "events")
    first = jobs.ingest_engagement_events(spark, odd, target)
    n = first.count()
    files = set(glob.glob(f"{target}/landed/data/*/*/*.parquet"))
    second = jobs.ingest_engagement_events(spark, odd, target)
    assert second.count() == n
    # Every earlier file is still there; the rerun committed an empty batch.
    assert files <= set(glob.glob(f"{target}/landed/data/*/*/*.parquet"))
    assert_same(second, engagement.landed_events(engagement.split_events(
        read_table(spark, odd, "engagement_events"))[0]).toPandas())


def test_later_batch_with_earlier_redeliveries(spark):
    # Made-up events: a batch lands, then a second batch brings an earlier delivery of
    # one event, a later delivery of another, and a new event.
    t = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    d1, d2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)

    def events(rows):
        return spark.createDataFrame(
            [(e, "SUB1", "open", d, "C1", t + dt.timedelta(hours=h)) for e, d, h in rows],
            SCHEMAS["engagement_events"])

    first = events([("E1", d1, 5), ("E2", d1, 1), ("E3", d2, 1)])
    second = events([("E1", d1, 2), ("E2", d1, 9), ("E4", d2, 3)])
    landed = engagement.landed_events(first)
    changes = engagement.new_deliveries(second, landed)
    assert {r.event_id for r in changes.collect()} == {"E1", "E4"}
    merged = engagement.dedupe_events(landed.unionByName(changes))
    assert_same(merged, engagement.landed_events(first.unionByName(second)).toPandas())
    assert {r.event_id: r._synced.hour for r in merged.collect()} == {"E1": 14, "E2": 13,
                                                                      "E3": 13, "E4": 15}
