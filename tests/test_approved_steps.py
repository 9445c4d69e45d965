"""Steps before a send run only as far as people approved them."""

from pyspark.sql import functions as F

from sendready import jobs
from sendready.operators.gate import current_gate
from sendready.plans import publish
from sendready.sources.tables import TABLE_NAMES, DataSet, read_table


def test_steps_with_every_approval(spark, small, tmp_path):
    root, work = str(tmp_path / "data"), str(tmp_path / "work")
    for name in TABLE_NAMES:
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    half = DataSet(spark, small).campaigns.where(F.crc32("campaign_id") % 2 == 0).select("campaign_id")
    actions = F.explode(F.array(*[F.lit(a) for a in ("sync", "repair", "PUBLISH", "release")]))
    (half.select("campaign_id", actions.alias("action"), F.expr("timestamp_seconds(1781085600)").alias("approved_at"),
                 F.lit("made up for the test").alias("approved_by"), F.lit(None).cast("string").alias("note"))
     .write.mode("append").parquet(f"{root}/send_approvals.parquet"))
    rows = {r.campaign_id: r for r in jobs.run_approved_steps(spark, root, work).collect()}
    approved = {r.campaign_id for r in half.collect()}
    exported = {r.campaign_id for r in DataSet(spark, root).audience_export.select("campaign_id").distinct().collect()}
    assert all(rows[c].gate == "RELEASE" and rows[c].stopped_at is None for c in approved & exported)
    assert any(rows[c].published_rows for c in approved)
    gates = {r.campaign_id: r.status for r in current_gate(spark.read.parquet(f"{work}/send_flags")).collect()}
    assert gates == {c: r.gate for c, r in rows.items() if r.gate}
    landed = publish.destination_table(spark, f"{work}/destination").read().groupBy("campaign_id").count()
    assert {r["campaign_id"]: r["count"] for r in landed.collect()} == {c: r.published_rows for c, r in rows.items() if r.published_rows}
