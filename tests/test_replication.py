"""What each schema-change policy lets into a copy, on made-up tables."""

import pytest

from sendready.plans.replication import column_handling, replicate

KNOWN = [("People", "Id"), ("people", "name"), ("people", "gone"), ("Lost", "id")]
SOURCE = {"PEOPLE": ["ID", "Name", "extra"], "visits": ["id", "at"]}


@pytest.mark.parametrize("policy,extra,visits", [
    ("ALLOW_ALL", "added", "added"), ("ALLOW_COLUMNS", "added", "excluded"), ("BLOCK_ALL", "excluded", "excluded")])
def test_handling_per_policy(policy, extra, visits):
    assert sorted(column_handling(KNOWN, SOURCE, policy)) == sorted([
        ("PEOPLE", "ID", "known"), ("PEOPLE", "Name", "known"), ("PEOPLE", "extra", extra), ("PEOPLE", "gone", "missing"),
        ("Lost", "id", "missing"), ("visits", "id", visits), ("visits", "at", visits)])


@pytest.mark.parametrize("policy,written", [
    ("ALLOW_ALL", {"PEOPLE": ["ID", "Name", "extra"], "visits": ["id", "at"]}),
    ("ALLOW_COLUMNS", {"PEOPLE": ["ID", "Name", "extra"]}), ("BLOCK_ALL", {"PEOPLE": ["ID", "Name"]})])
def test_copy_holds_exactly_what_is_admitted(spark, tmp_path, policy, written):
    contracts = spark.createDataFrame(KNOWN, "table_name string, field_name string")
    tables = {"PEOPLE": spark.createDataFrame([(1, "", None), (1, "", None), (2, None, 5)], "ID long, Name string, extra long"),
              "visits": spark.createDataFrame([], "id long, at timestamp")}
    report = replicate(contracts, tables, policy, str(tmp_path)).collect()
    assert {p.name: spark.read.parquet(str(p)).columns for p in tmp_path.iterdir()} == written
    copied = {(r.table_name, r.column_name): r.copied_values for r in report if r.policy == policy}
    assert copied["PEOPLE", "ID"] == 3 and copied["PEOPLE", "Name"] == 2 and copied["PEOPLE", "gone"] == 0
    assert copied["PEOPLE", "extra"] == (0 if policy == "BLOCK_ALL" else 1)
    with pytest.raises(ValueError, match="policy"):
        replicate(contracts, tables, "SOME", str(tmp_path))
