"""Laws of the table-changing jobs: reruns, round trips and the gate rule."""

import datetime as dt

from pyspark.sql import functions as F

from sql_expect import assert_same
from sendready import jobs
from sendready.functions import DEFAULT_AS_OF
from sendready.operators import gate
from sendready.operators.audience import live_rows
from sendready.plans import decisions, publish, repair, validate
from sendready.sources.tables import DataSet


def test_audit_kept_rows_are_the_repair(spark, odd):
    ds = DataSet(spark, odd)
    audit = repair.repair_audit(ds.campaign_audience, ds.subscribers)
    live = live_rows(ds.campaign_audience).groupBy("campaign_id").count()
    per = audit.groupBy("campaign_id").agg(F.sum("rows").alias("count"))
    assert sorted(live.collect()) == sorted(per.collect())
    kept = audit.where(F.col("class") == "kept").agg(F.sum("rows")).first()[0]
    assert kept == repair.repaired_audience(ds.campaign_audience, ds.subscribers).count()


def test_repaired_keys_are_unique_and_pass_integrity(spark, odd):
    ds = DataSet(spark, odd)
    repaired = repair.repaired_audience(ds.campaign_audience, ds.subscribers)
    assert repaired.count() == repaired.select("campaign_id", "subscriber_key").distinct().count()
    as_audience = repaired.select("campaign_id", "subscriber_key", "email",
                                  F.col("subscriber_key").alias("audience_row_id"),
                                  F.lit(False).alias("_deleted"))
    counts = validate.integrity_counts(as_audience, ds.subscribers)
    assert counts.where("duplicate_rows > 0 or missing_emails > 0 "
                        "or unsubscribed_members > 0").count() == 0


def test_publish_twice_updates_nothing_and_verifies(spark, odd, tmp_path):
    ds = DataSet(spark, odd)
    repaired = repair.repaired_audience(ds.campaign_audience, ds.subscribers)
    dest = publish.destination_table(spark, str(tmp_path / "dest"))
    first = publish.publish_mirror(repaired, dest)
    assert first.agg(F.sum("records_updated")).first()[0] == repaired.count()
    second = publish.publish_mirror(repaired, dest)
    assert second.agg(F.sum("records_updated")).first()[0] == 0
    check = publish.verify_landing(repaired, dest.read())
    assert check.where(~F.col("passed")).count() == 0


def test_publish_mirror_removes_rows_that_left(spark, tmp_path):
    dest = publish.destination_table(spark, str(tmp_path / "dest"))
    schema = "campaign_id string, subscriber_key string, email string"
    publish.publish_mirror(spark.createDataFrame(
        [("C1", "A", "a@x"), ("C1", "B", "b@x"), ("C2", "Z", "z@x")], schema), dest)
    counters = publish.publish_mirror(spark.createDataFrame(
        [("C1", "A", "a2@x"), ("C1", "C", "c@x")], schema), dest)
    assert sorted(tuple(r) for r in dest.read().select("campaign_id", "subscriber_key").collect()) \
        == [("C1", "A"), ("C1", "C")]
    (c,) = counters.collect()
    assert (c.source_record_count, c.records_processed, c.records_updated) == (2, 2, 2)
    # A landing that lost a row and gained another fails verification.
    landed = spark.createDataFrame([("C1", "A", "a2@x"), ("C1", "D", "d@x")], schema)
    (v,) = publish.verify_landing(dest.read(), landed).collect()
    assert (v.difference, v.missing_rows, v.extra_rows, v.passed) == (0, 1, 1, False)


def test_no_release_without_approval_freshness_and_parity(spark, odd):
    ds = DataSet(spark, odd)
    verdicts = validate.validate_campaign_audiences(ds.campaigns, ds.sync_log, ds.audience_export,
                                                    ds.campaign_audience, ds.subscribers)
    everyone_landed = verdicts.select("campaign_id", F.lit(True).alias("passed"))
    rows = decisions.gate_decisions(verdicts, everyone_landed, ds.send_approvals)
    approved = decisions.approved_campaigns(ds.send_approvals)
    released = (rows.where(F.col("status") == "RELEASE").join(verdicts, "campaign_id")
                .join(approved, "campaign_id", "left"))
    assert released.where(~F.col("fresh") | ~F.col("parity")
                          | F.col("approved").isNull()).count() == 0
    assert rows.count() == ds.campaigns.count()


def test_ingest_events_rerun_adds_no_rows(spark, odd, tmp_path):
    target = str(tmp_path / "events")
    first = jobs.ingest_engagement_events(spark, odd, target).count()
    second = jobs.ingest_engagement_events(spark, odd, target).count()
    assert first == second


def test_load_snapshot_twice_gives_the_same_table(spark, odd, tmp_path):
    a = jobs.load_audience_snapshot(spark, odd, str(tmp_path / "a"))
    b = jobs.load_audience_snapshot(spark, odd, str(tmp_path / "b"))
    assert_same(a, b.toPandas())


def test_preflight_run_laws(spark, odd, tmp_path):
    ds = DataSet(spark, odd)
    out = jobs.preflight_campaign_run(spark, odd, str(tmp_path / "run"))
    rows = out.collect()
    assert len(rows) == ds.campaigns.count()
    approved = {r.campaign_id for r in decisions.approved_campaigns(ds.send_approvals).collect()}
    for r in rows:
        if r.status == "RELEASE":
            assert r.campaign_id in approved and (r.verdict == "PASS" or r.landed)
        if r.verdict == "FAIL":
            assert r.held and r.status == "HOLD" or r.campaign_id in approved
    # Failing campaigns were put on hold first; the later decision is what the gate answers.
    log = spark.read.parquet(str(tmp_path / "run" / "send_flags"))
    assert log.count() == len(rows) + sum(1 for r in rows if r.initial_verdict == "FAIL")
    answers = {r.campaign_id: r.status for r in gate.current_gate(log).collect()}
    assert answers == {r.campaign_id: r.status for r in rows}


def test_readiness_board_covers_the_next_two_weeks(spark, odd):
    board = jobs.campaign_readiness_board(spark, odd)
    start = DEFAULT_AS_OF
    end = DEFAULT_AS_OF + dt.timedelta(days=14)
    scheduled = (DataSet(spark, odd).campaigns
                 .where(F.col("scheduled_at").between(F.lit(start), F.lit(end))).count())
    assert board.count() == scheduled
    assert board.where(F.col("verdict").isNull()).count() == 0


def test_gate_holds_when_the_destination_was_tampered_with(spark, small, tmp_path):
    dest = str(tmp_path / "dest")
    jobs.publish_repaired_audience(spark, small, dest)
    table = publish.destination_table(spark, dest)
    table.replace(table.read().withColumn("email", F.lit("changed@example.com")), table.parts().select("campaign_id"))
    rows = jobs.gate_decisions(spark, small, str(tmp_path / "flags"), destination=dest)
    assert rows.where(F.col("reason").contains("repaired audience verified")).count() == 0
    assert rows.where(F.col("reason").contains("verdict FAIL") & (F.col("status") == "RELEASE")).count() == 0
