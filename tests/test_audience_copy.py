"""The audience copy kept run by run, against one batch history and expected-result SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_expect import assert_same, duckdb_frame
from sendready import jobs
from sendready.operators.merge import apply_snapshot_to_history
from sendready.plans.audience_copy import AUDIENCE_RUNS_SQL, AudienceCopy
from sendready.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_runs_match_expected_sql(spark, data_root, tmp_path, dataset):
    root, work = f"{data_root}/{dataset}", str(tmp_path / "copy")
    want = duckdb_frame(root, AUDIENCE_RUNS_SQL)
    assert_same(jobs.maintain_audience_copy(spark, root, work), want)
    before = AudienceCopy(spark, work).current().toPandas()
    assert_same(jobs.maintain_audience_copy(spark, root, work), want)
    assert_same(AudienceCopy(spark, work).current(), before)


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def export(day: int, *rows: tuple, campaign: str = "A") -> list[tuple]:
    """Lines of a made-up export: (row id, subscriber key, email, date)."""
    return [(f"{campaign}/{day}.csv", n, at(day), campaign, row, key, email, "", added)
            for n, (row, key, email, added) in enumerate([("audience_row_id", "subscriber_key", "email", "added_date"), *rows])]


DAYS = [
    export(1, ("r1", "k1", "a@x", ""), ("r2", "k2", "b@x", "2026-01-01"), ("", "k3", "c@x", "")),
    export(2, ("r1", "k1", "new@x", ""), ("", "k3", "c@x", ""), ("r9", "k9", "z@x", "31/12/2025")),
    export(3, ("r1", "k1", "new@x", ""), ("r2", "k2", "b@x", "2026-01-01"), ("", "k3", "changed@x", "")),
    export(4),
]


def test_an_attempt_that_broke_off_is_not_seen(spark, tmp_path):
    raw = spark.createDataFrame(DAYS[0], SCHEMAS["audience_export"])
    copy = AudienceCopy(spark, str(tmp_path / "copy"))
    add, copy._add = copy._add, None  # the first table is written, the next one fails
    with pytest.raises(TypeError):
        copy.apply_exports(raw)
    copy._add = add
    assert copy.current().count() == 0 and copy.runs().count() == 0
    copy.apply_exports(raw)
    assert copy.current().count() == 3 and copy.history().count() == 3


def test_only_campaigns_with_a_new_export_are_written(spark, tmp_path):
    copy = AudienceCopy(spark, str(tmp_path / "copy"))
    row = ("r1", "k1", "a@x", "")
    first = export(1, row) + export(1, row, campaign="B")
    copy.apply_exports(spark.createDataFrame(first, SCHEMAS["audience_export"]))
    copy.apply_exports(spark.createDataFrame(first + export(2, row, campaign="B"), SCHEMAS["audience_export"]))
    assert len(list((tmp_path / "copy" / "current").glob("attempt=*/campaign_id=A"))) == 1
    assert len(list((tmp_path / "copy" / "current").glob("attempt=*/campaign_id=B"))) == 2
    assert {(r.campaign_id, r.change) for r in copy.current().collect()} == {("A", "inserted"), ("B", "unchanged")}


def test_export_lines_are_not_shuffled_to_find_those_of_a_run(spark, tmp_path):
    raw = spark.createDataFrame(sum(DAYS, []), SCHEMAS["audience_export"])
    copy, plans = AudienceCopy(spark, str(tmp_path / "copy")), []

    def plan_only(lines, exports):
        found = lines.join(exports, ["campaign_id", "exported_at"], "left_semi")
        plans.append(found._jdf.queryExecution().executedPlan().toString())
    copy._run = plan_only
    copy.apply_exports(raw)
    assert len(plans) == 4
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p and "hashpartitioning" not in p for p in plans)


def test_lines_without_a_campaign_load_nothing(spark, tmp_path):
    lines = [(f, n, t, None, *rest) if n == 2 else (f, n, t, c, *rest) for f, n, t, c, *rest in DAYS[0]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["audience_export"])
    copy = AudienceCopy(spark, str(tmp_path / "copy"))
    copy.apply_exports(spark.createDataFrame(lines, schema))
    assert {(r.campaign_id, r.inserted, r.live_rows) for r in copy.runs().collect()} == {("A", 2, 2), (None, 0, 0)}
    assert {r.subscriber_key for r in copy.current().collect()} == {"k1", "k3"}


def test_history_keeps_a_version_without_a_row_id(spark):
    snap = spark.createDataFrame([("A", None, "x"), ("A", "r1", None)], "c string, id string, v string")
    history = apply_snapshot_to_history(None, snap, ["c", "id"], ["v"], at(1))
    again = apply_snapshot_to_history(history, snap, ["c", "id"], ["v"], at(2))
    assert_same(again, history.toPandas())
    changed = apply_snapshot_to_history(again, snap.where("id is null").withColumn("v", F.lit("y")), ["c", "id"], ["v"], at(3))
    assert sorted((r.id or "", r.v or "", r.is_current) for r in changed.collect()) == [
        ("", "x", False), ("", "y", True), ("r1", "", False)]


def test_data_set_schema_is_what_the_copy_keeps(spark, small):
    kept = AudienceCopy(spark, "/nowhere").current().columns
    assert set(read_table(spark, small, "campaign_audience").columns) <= set(kept)
