"""Tables in parts: only what changed is written, and what broke off is not seen."""
from sendready.plans import publish

MIRROR = "campaign_id string, subscriber_key string, email string"


def written(folder, part):
    return sorted(p.name.split("=")[1] for p in folder.glob(f"rows/attempt=*/{part}=*"))


def test_publish_writes_only_changed_campaigns(spark, tmp_path):
    dest = publish.destination_table(spark, str(tmp_path))
    rows = [("A", "k1", "a@x"), ("A", "k2", None), ("B", "k1", "a@x"), ("C", "k9", ""), ("C", None, "lost@x")]
    first = publish.publish_mirror(spark.createDataFrame(rows, MIRROR), dest)
    assert {(r.campaign_id, r.records_updated, r.records_failed) for r in first.collect()} == {("A", 2, 0), ("B", 1, 0), ("C", 1, 1)}
    changed = [("A", "k2", None), ("A", "k1", "a@x"), ("B", "k1", "new@x"), ("D", "k1", "a@x")]
    second = publish.publish_mirror(spark.createDataFrame(changed, MIRROR), dest)
    assert {(r.campaign_id, r.records_updated) for r in second.collect()} == {("A", 0), ("B", 1), ("D", 1)}
    assert written(tmp_path, "campaign_id") == ["A", "B", "B", "C", "D"]
    assert sorted(map(tuple, dest.read().collect()), key=str) == sorted(changed, key=str)


def test_rows_are_not_shuffled_to_find_those_of_changed_campaigns(spark, tmp_path):
    rows = spark.createDataFrame([("A", "k1", "a@x"), ("B", "k1", "a@x")], MIRROR)
    dest, plans = publish.destination_table(spark, str(tmp_path)), []

    def plan_only(new, changed):
        found = new.join(changed, "campaign_id", "left_semi")
        plans.append(found._jdf.queryExecution().executedPlan().toString())
    dest.replace = plan_only
    publish.publish_mirror(rows, dest)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_rows_without_a_campaign_are_counted_and_not_published(spark, tmp_path):
    rows = spark.createDataFrame([("A", "k1", "a@x"), (None, "k2", "b@x"), (None, None, None)], MIRROR)
    dest = publish.destination_table(spark, str(tmp_path))
    for updated in (1, 0):
        got = {tuple(r) for r in publish.publish_mirror(rows, dest).collect()}
        assert got == {("A", "completed", 1, 1, updated, 0), (None, "failed", 2, 1, 0, 1)}
        assert [tuple(r) for r in dest.read().collect()] == [("A", "k1", "a@x")]
    assert publish.publish_mirror(rows.limit(0), dest).count() == 0 and dest.read().count() == 0


def test_a_write_that_broke_off_is_not_seen(spark, tmp_path):
    dest = publish.destination_table(spark, str(tmp_path))
    rows = spark.createDataFrame([("A", "k1", "a@x")], MIRROR)
    dest.replace(rows, rows.select("campaign_id"))
    rows.write.partitionBy("campaign_id").parquet(f"{tmp_path}/rows/attempt=broken")  # no list names it
    assert dest.read().count() == 1
    dest.replace(rows.limit(0), rows.select("campaign_id"))
    assert dest.read().count() == 0


def test_landing_compares_multisets_and_missing_values(spark):
    repaired = spark.createDataFrame([("A", "k", None), ("A", "k", None), ("A", "m", "m@x"), ("B", "k", "k@x")], MIRROR)
    landed = spark.createDataFrame([("A", "k", None), ("A", "m", "m@x"), ("B", "k", "k@x"), ("C", "z", None)], MIRROR)
    got = {tuple(r) for r in publish.verify_landing(repaired, landed).collect()}
    assert got == {("A", 3, 2, -1, 1, 0, False), ("B", 1, 1, 0, 0, 0, True), ("C", 0, 1, 1, 0, 1, False)}
