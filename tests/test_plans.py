"""Plan shape: batch jobs stay in the JVM, nothing funnels row-level data through one
partition, and filters and projections reach the scan."""

import inspect
import re

import pytest

from sendready import jobs
from sendready.plans import engagement

STREAMS = {"send_gate_stream", "freshness_stream", "engagement_events_stream_dedupe",
           "hourly_arrivals_stream", "sync_outcomes_stream", "publish_run_status_stream"}
# A single partition is fine where the rows reaching it are bounded by design:
# the top-100 ranking and the 200-row preview.
BOUNDED_SINGLE_PARTITION = {"top_engaged_subscribers", "preview_sql"}

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and name not in STREAMS)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def physical_nodes(df):
    """Every node of the physical plan (the initial plan under adaptive execution)."""
    root = df._jdf.queryExecution().executedPlan()
    if root.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        root = root.inputPlan()
    stack, out = [root], []
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_plan_shape(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    p = plan(df)
    assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p
    unpartitioned = [n for n in physical_nodes(df) if n.getClass().getSimpleName() == "WindowExec"
                     and n.partitionSpec().isEmpty()]
    if name not in BOUNDED_SINGLE_PARTITION:
        assert not unpartitioned


def test_live_filter_and_projection_reach_the_scan(spark, small):
    p = plan(jobs.key_profile(spark, small))
    assert "PushedFilters: [EqualNullSafe(_deleted,false)]" in p
    assert "ReadSchema: struct<campaign_id:string,subscriber_key:string,_deleted:boolean>" in p


def test_event_scan_reads_only_needed_columns(spark, small):
    p = plan(jobs.campaign_reach_approx(spark, small))
    assert "ReadSchema: struct<subscriber_key:string,campaign_id:string>" in p


def test_repair_aggregates_before_shuffling_by_key(spark, small):
    p = plan(jobs.repair_stats(spark, small))
    assert "partial_min" in p and "partial_max" in p


def test_top_subscribers_count_events_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(engagement, "EVENTS_PER_TASK", 2, raising=False)
    rows = [("e1", "a", "c1"), ("e1", "a", "c2"), ("e2", "a", None), ("e3", "b", "c1"), ("e3", "b", "c1"), ("e4", "b", "c1"),
            (None, "z", None), ("e5", None, "c3")]
    top = engagement.top_engaged_subscribers(spark.createDataFrame(rows, "event_id string, subscriber_key string, campaign_id string"))
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, "a", 2, 2), (2, "b", 2, 1), (3, "z", 0, 0)]
    assert re.search(r"hashpartitioning\(subscriber_key#\d+, event_id#\d+, 4\)", plan(top))
