"""Writers that start from the same state, and keys that are missing."""

import pytest

from sendready.operators.merge import upsert
from sendready.sources.versioned import CommitConflict, VersionedTable
from sendready.streaming.io import UpdateLog


def test_two_appends_with_one_claimed_id_keep_their_rows(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "log")
    first, second = UpdateLog(spark, root), UpdateLog(spark, root)
    known = second.commits.numbers()
    first.append(spark.range(3))
    stale = [known, known]  # the second writer twice sees the log as it was before the first
    now = second.commits.numbers
    monkeypatch.setattr(second.commits, "numbers", lambda: stale.pop() if stale else now())
    second.append(spark.range(10, 12))
    rows = first.read(spark.range(0).schema).collect()
    assert sorted(r.id for r in rows) == [0, 1, 2, 10, 11] and len({r.batch for r in rows}) == 2


def test_a_version_is_never_replaced_by_a_concurrent_one(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    first, second = VersionedTable(spark, root), VersionedTable(spark, root)
    monkeypatch.setattr(second.commits, "numbers", lambda: [])
    first.write(spark.range(3))
    with pytest.raises(CommitConflict):
        second.write(spark.range(9))
    assert first.read().count() == 3


def test_missing_keys_are_updated_like_others(spark):
    target = spark.createDataFrame([("c", None, 1), ("c", "a", 1)], "campaign string, row string, v int")
    batch = spark.createDataFrame([("c", None, 2)], target.schema)
    once = upsert(target, batch, ["campaign", "row"], ["v"])
    assert sorted(map(str, once.collect())) == sorted(map(str, upsert(once, batch, ["campaign", "row"], ["v"]).collect()))
    assert once.count() == 2
