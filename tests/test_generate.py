"""Generated data carries exactly the planted defects, independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from sendready.operators.ranking import global_row_number, uniform
from sendready.plans import manifest, repair
from sendready.sources.generate import as_replicated, gen_events, gen_subscribers, rehearsal_audience


@pytest.fixture(scope="module")
def small_world(spark):
    subs = gen_subscribers(spark, 10_000, partitions=3).cache()
    events = gen_events(spark, 15_000, 10_000, partitions=2)
    audience = (rehearsal_audience(as_replicated(subs), 2_000, 80, 50)
                .withColumn("campaign_id", F.lit("REHEARSAL")).cache())
    return subs, events, audience


def test_small_workload_counts(small_world):
    subs, events, audience = small_world
    assert subs.select("subscriber_key").distinct().count() == 10_000
    assert subs.select("email").distinct().count() == 10_000
    assert events.count() == 15_000
    assert audience.count() == 2_000
    assert audience.select("subscriber_key").distinct().count() == 1_920
    assert audience.select("audience_row_id").distinct().count() == 2_000
    unsub = subs.where(F.col("status") == "unsubscribed").select("subscriber_key")
    assert audience.join(unsub, "subscriber_key", "left_semi").select(
        "subscriber_key").distinct().count() == 50


def test_repair_of_generated_audience(small_world):
    subs, _, audience = small_world
    repaired = repair.repaired_audience(as_replicated(audience), as_replicated(subs))
    assert repaired.count() == 1_870
    (m,) = manifest.defect_manifest(as_replicated(subs), small_world[1],
                                    as_replicated(audience)).collect()
    assert (m.audience_rows, m.unique_subscriber_keys, m.duplicate_rows,
            m.unsubscribed_members) == (2_000, 1_920, 80, 50)


def test_partitioning_does_not_change_the_output(spark):
    a = gen_subscribers(spark, 3_000, partitions=1).collect()
    b = gen_subscribers(spark, 3_000, partitions=7).collect()
    assert sorted(a) == sorted(b)


def test_event_type_shares(spark):
    shares = {r.event_type: r.n / 20_000 for r in gen_events(spark, 20_000, 100)
              .groupBy("event_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    for t, w in {"open": 0.40, "click": 0.15, "send": 0.40, "bounce": 0.05}.items():
        assert abs(shares[t] - w) < 0.02


def test_impossible_sizes_are_rejected(spark, small_world):
    subs = as_replicated(small_world[0])
    with pytest.raises(ValueError):
        rehearsal_audience(subs, 100, 60, 50)
    with pytest.raises(ValueError):
        rehearsal_audience(subs, 5_000, 10, 4_000)


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(5_000).withColumn("u", uniform(3, "id"))
    got = global_row_number(df, "u", "id", buckets=16)
    pos = [r.position for r in got.orderBy("u", "id").collect()]
    assert pos == list(range(5_000))
