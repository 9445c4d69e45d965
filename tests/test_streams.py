"""Streams equal their batch forms whatever the arrival order, across restarts."""

import pytest
from pyspark.sql import functions as F

from sql_expect import assert_same
from sendready import jobs
from sendready.operators import gate, runs
from sendready.plans import engagement
from sendready.sources.tables import SCHEMAS, read_table
from sendready.streaming import queries as streams
from sendready.streaming.io import UpdateLog, run_to_log, stream_folder


def arrive_in_waves(spark, df, folder, waves=3, seed=7):
    """Write ``df`` as ``waves`` groups of files in shuffled order (late rows first)."""
    shuffled = df.withColumn("_wave", (F.rand(seed) * waves).cast("int"))
    paths = []
    for w in range(waves):
        path = f"{folder}/wave{w}"
        shuffled.where(F.col("_wave") == w).drop("_wave").repartition(2).write.parquet(path)
        paths.append(path)
    return paths


def run_waves(spark, name, updates_fn, tmp_path, df):
    """Feed the waves one at a time into one landing folder, restarting the query each time."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    log = UpdateLog(spark, f"{work}/log")
    staged = arrive_in_waves(spark, df, str(tmp_path / "staged"))
    for i, path in enumerate(staged):
        spark.read.parquet(path).write.mode("append").parquet(landing)
        source = stream_folder(spark, landing, SCHEMAS[name], max_files_per_trigger=1)
        run_to_log(updates_fn(source), log, f"{work}/checkpoint").awaitTermination()
    return log


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/odd"


def test_gate_stream_with_restarts(spark, root, tmp_path):
    flags = read_table(spark, root, "send_flags")
    log = run_waves(spark, "send_flags", streams.gate_updates, tmp_path, flags)
    assert_same(streams.gate_result(log), gate.current_gate(flags).toPandas())


def test_event_dedupe_stream_with_restarts(spark, root, tmp_path):
    events = read_table(spark, root, "engagement_events")
    log = run_waves(spark, "engagement_events", streams.event_dedupe_updates, tmp_path, events)
    assert_same(streams.event_dedupe_result(log), engagement.dedupe_events(events).toPandas())


def test_hourly_arrivals_stream_with_restarts(spark, root, tmp_path):
    events = read_table(spark, root, "engagement_events")
    log = run_waves(spark, "engagement_events", streams.arrival_updates, tmp_path, events)
    expected = (events.where(F.col("campaign_id").isNotNull())
                .groupBy("campaign_id", F.window("_synced", "1 hour").start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("arrivals"),
                     F.count_distinct("event_id").alias("distinct_events")))
    assert_same(streams.arrival_result(log), expected.toPandas())


def test_run_status_stream_with_restarts(spark, root, tmp_path):
    runs_df = read_table(spark, root, "publish_runs")
    log = run_waves(spark, "publish_runs", streams.run_status_updates, tmp_path, runs_df)
    assert_same(streams.run_status_result(log), runs.run_outcomes(runs_df).toPandas())


def test_sync_outcomes_stream_with_restarts(spark, root, tmp_path):
    polls = read_table(spark, root, "sync_log")
    log = run_waves(spark, "sync_log", streams.outcome_updates, tmp_path, polls)
    batch = streams.decide_outcomes(streams.outcome_updates(polls))
    assert_same(streams.outcome_result(log), batch.toPandas())
    assert streams.outcome_result(log).count() > 0


def test_freshness_stream_with_restarts(spark, root, tmp_path):
    polls = read_table(spark, root, "sync_log")
    log = run_waves(spark, "sync_log", streams.freshness_updates, tmp_path, polls)
    expected = jobs.freshness_by_connection(spark, root).drop("age_minutes")
    assert_same(streams.freshness_result(log), expected.toPandas())


def test_replayed_batch_is_not_duplicated(spark, root, tmp_path):
    log = UpdateLog(spark, str(tmp_path / "log"))
    rows = read_table(spark, root, "send_flags").groupBy("campaign_id").agg(
        F.max(F.struct("updated_at", F.lit(True).alias("is_hold"), "status", "reason")).alias("w"))
    log.write_batch(rows, 0)
    log.write_batch(rows, 0)
    assert log.read(streams.GATE_LOG).count() == rows.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, root, tmp_path):
    """Tables written by Spark are folders of part files; the stream reads all of them."""
    flags = read_table(spark, root, "send_flags")
    flags.repartition(3).write.parquet(str(tmp_path / "data" / "send_flags.parquet"))
    got = jobs.send_gate_stream(spark, str(tmp_path / "data"), str(tmp_path / "work"))
    assert_same(got, gate.current_gate(flags).toPandas())
