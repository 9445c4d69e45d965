"""Results do not depend on how the input is partitioned."""

import pytest

from sql_expect import assert_same
from sendready.plans import engagement, repair, validate
from sendready.sources.tables import DataSet


@pytest.mark.parametrize("parts", [1, 7])
def test_repair_family_is_partition_independent(spark, odd, parts):
    ds = DataSet(spark, odd)
    aud, subs = ds.campaign_audience, ds.subscribers
    spread_aud, spread_subs = aud.repartition(parts), subs.repartition(parts)
    for fn in (repair.repaired_audience, repair.repair_audit, repair.repair_stats,
               repair.defect_samples):
        assert_same(fn(spread_aud, spread_subs), fn(aud, subs).toPandas())
    assert_same(validate.integrity_counts(spread_aud, spread_subs),
                validate.integrity_counts(aud, subs).toPandas())


@pytest.mark.parametrize("parts", [1, 5])
def test_event_dedupe_is_partition_independent(spark, odd, parts):
    events = DataSet(spark, odd).engagement_events
    assert_same(engagement.dedupe_events(events.repartition(parts)),
                engagement.dedupe_events(events).toPandas())
