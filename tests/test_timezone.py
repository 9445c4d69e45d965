"""Clock-sensitive jobs give UTC results whatever the session time zone."""

import pytest

from sql_expect import assert_same, duckdb_frame
from sendready import jobs
from sendready.operators import gate, sync_log
from sendready.plans import engagement, validate


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", [
    (jobs.freshness_by_connection, validate.FRESHNESS_SQL),
    (jobs.stale_connection_intervals, sync_log.STALE_INTERVALS_SQL),
    (jobs.daily_event_counts, engagement.DAILY_EVENT_COUNTS_SQL),
    (jobs.release_without_approval, gate.RELEASE_WITHOUT_APPROVAL_SQL),
    (jobs.post_send_audit, engagement.POST_SEND_AUDIT_SQL),
    (jobs.sends_after_unsubscribe, engagement.SENDS_AFTER_UNSUBSCRIBE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_results_do_not_depend_on_the_session_zone(new_york, small, job, sql):
    assert_same(job(new_york, small), duckdb_frame(small, sql))
