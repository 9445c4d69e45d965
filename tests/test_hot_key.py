"""A key holding most of the audience rows (made-up rows) still gives exact results."""

import datetime as dt

from pyspark.sql import functions as F

from sendready.plans import repair
from sendready.sources.tables import SCHEMAS

SYNCED = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_hot_key_repair_audit_and_stats(spark):
    subs = spark.createDataFrame(
        [("HOT", "hot@x", None, "NO", "active", False, SYNCED),
         ("B", "b@x", None, "NO", "unsubscribed", False, SYNCED)], SCHEMAS["subscribers"])
    added = dt.datetime(2026, 6, 1)
    rows = [(f"R{i:05d}", "C1", "HOT", f"hot{i % 7}@x", "NO", added, False, SYNCED)
            for i in range(3000)]
    rows += rows[:500]                       # identical repeats of the hot key's rows
    rows += [(f"S{i:05d}", "C2", "HOT", "hot@x", "NO", added, False, SYNCED) for i in range(50)]
    rows += [("T00001", "C1", "B", "b@x", "NO", added, False, SYNCED),
             ("T00002", "C1", None, "n@x", "NO", added, False, SYNCED)]
    audience = spark.createDataFrame(rows, SCHEMAS["campaign_audience"]).repartition(6)

    repaired = {(r.campaign_id, r.subscriber_key, r.email)
                for r in repair.repaired_audience(audience, subs).collect()}
    assert repaired == {("C1", "HOT", "hot0@x"), ("C2", "HOT", "hot@x")}

    audit = repair.repair_audit(audience, subs)
    per_class = {r["class"]: r.n for r in audit.groupBy("class")
                 .agg(F.sum("rows").alias("n")).collect()}
    # C1: 3,500 hot rows keep one; C2: 50 hot rows keep one.
    assert per_class == {"kept": 2, "duplicate": 3499 + 49, "unsubscribed": 1, "null_key": 1}
    assert audit.where((F.col("audience_row_id") == "R00000")).collect()[0]["class"] == "kept"
    assert {r["class"]: r.rows for r in audit.where(F.col("audience_row_id") == "R00001")
            .collect()} == {"duplicate": 2}

    stats = {r.campaign_id: r for r in repair.repair_stats(audience, subs).collect()}
    assert (stats["C1"].audience_rows, stats["C1"].repaired_rows, stats["C1"].duplicate_rows,
            stats["C1"].unsubscribed_members) == (3502, 1, 3500, 1)
    assert (stats["C2"].audience_rows, stats["C2"].duplicate_rows) == (50, 49)
