"""Approximate reports stay inside their stated error against exact counts."""

from pyspark.sql import functions as F

from sendready import jobs
from sendready.sources.tables import read_table


def test_reach_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    est = {r.campaign_id: r.reach_estimate for r in jobs.campaign_reach_approx(spark, root).collect()}
    exact = {r.campaign_id: r.n for r in read_table(spark, root, "engagement_events")
             .where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
             .agg(F.count_distinct("subscriber_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_activity_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.q: r.value for r in jobs.subscriber_activity_quantiles(spark, root).collect()}
    counts = sorted(r.n for r in read_table(spark, root, "engagement_events")
                    .where(F.col("subscriber_key").isNotNull()).groupBy("subscriber_key")
                    .agg(F.count_distinct("event_id").alias("n")).collect())
    m = len(counts)

    def exact(q):
        return counts[min(m - 1, max(0, int(q * m + 0.999999) - 1))]

    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        assert exact(max(0.0, q - 0.01)) <= got[q] <= exact(min(1.0, q + 0.01)), q
