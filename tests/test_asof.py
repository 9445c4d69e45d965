"""The bucketed as-of lookup equals a brute-force search on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sendready.operators.asof import latest_at_or_before

BASE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
times = st.integers(min_value=0, max_value=72 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), times), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_matches_brute_force(spark, left, right):
    ldf = spark.createDataFrame(left, "k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, at timestamp")
    got = sorted((r.k, r.t, r.asof_time) for r in
                 latest_at_or_before(ldf, rdf, ["k"], "t", "at").collect())
    want = sorted((k, t.replace(tzinfo=None),
                   max((a for kk, a in right if kk == k and a <= t), default=None))
                  for k, t in left)
    want = [(k, t, None if a is None else a.replace(tzinfo=None)) for k, t, a in want]
    got = [(k, t.replace(tzinfo=None), None if a is None else a.replace(tzinfo=None))
           for k, t, a in got]
    assert got == want
