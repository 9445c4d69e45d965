"""Round trips of the writers and readers, and the schema-drift policy."""

import datetime as dt

import pytest
from pyspark.sql import types as T
from sendready import jobs
from sendready.operators.schema import conform
from sendready.plans.preview import preview_sql
from sendready.sources.tables import SCHEMAS, read_table
from sendready.sources.versioned import VersionedTable


def test_csv_chunks_each_part_has_a_header(spark, small, tmp_path):
    report = jobs.write_audience_csv_chunks(spark, small, str(tmp_path / "out"), chunk_size=50)
    for r in report.collect():
        with open(tmp_path / "out" / r.file_name) as fh:
            assert fh.readline().startswith("audience_row_id,campaign_id,")


def test_versioned_table_switches_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    table.write(spark.range(3))
    first = table.current_version()
    table.write(spark.range(5))
    assert table.current_version() != first and table.read().count() == 5
    table.append(spark.range(2))
    assert table.read().count() == 7


def test_conform_schema_on_a_made_up_batch(spark):
    known = T.StructType([T.StructField("ID", T.StringType()),
                          T.StructField("added_date", T.TimestampNTZType()),
                          T.StructField("n", T.LongType()), T.StructField("gone", T.BooleanType())])
    batch = spark.createDataFrame(
        [("1", "2026-01-02", "5", "x"), ("2", "2026-02-30", "", "y"), ("3", "", "seven", None),
         ("4", None, None, "z")], "id string, added_date string, n string, extra string")
    out, report = conform(batch, known, "ALLOW_COLUMNS", type_locked=True)
    assert {(r.column_name, r.action, r.failed_casts) for r in report.collect()} == {
        ("ID", "kept", 0), ("added_date", "cast", 1), ("n", "cast", 1), ("gone", "missing", 0),
        ("extra", "added", 0)}
    rows = {r.ID: r for r in out.collect()}
    assert rows["1"].added_date == dt.datetime(2026, 1, 2) and rows["1"].n == 5
    assert rows["2"].added_date is None and rows["3"].n is None and rows["4"].gone is None
    _, blocked = conform(batch, known, "BLOCK_ALL")
    assert ("extra", "blocked", 0) in {tuple(r) for r in blocked.collect()}


def test_preview_truncates_and_formats_dates(spark, small):
    jobs.preview_sql(spark, small, "SELECT 1 AS x")
    out = preview_sql(spark, "SELECT subscriber_key, signup_date, _synced FROM subscribers", 5)
    rows = out.collect()
    assert len(rows) == 5 and all(r.truncated for r in rows)
    assert all(r.signup_date is None or len(r.signup_date) == 10 for r in rows)
    assert all(r._synced.endswith("Z") for r in rows)
    one = preview_sql(spark, "SELECT count(*) AS n FROM campaigns", 5).collect()
    assert len(one) == 1 and not one[0].truncated


def test_table_inventory_counts_every_row(spark, odd):
    inv = {r.table_name: r.rows for r in jobs.table_inventory(spark, odd).collect()}
    assert inv["audience_export"] == read_table(spark, odd, "audience_export").count()
    assert len(inv) == len(SCHEMAS)


def test_column_policy_refuses_to_block_the_key(spark, small):
    from sendready.plans.subscribers import apply_column_policy
    with pytest.raises(ValueError):
        apply_column_policy(read_table(spark, small, "subscribers"), {"subscriber_key": "block"}, "s")


def test_catalog_inventory_over_external_tables(spark, odd, tmp_path):
    from sendready.sources.inventory import catalog_inventory
    spark.sql(f"CREATE DATABASE IF NOT EXISTS inventory_check LOCATION '{tmp_path / 'db'}'")
    for name in ("send_flags", "campaigns"):
        path = str(tmp_path / name)
        read_table(spark, odd, name).write.parquet(path)
        spark.sql(f"CREATE TABLE inventory_check.{name} USING parquet LOCATION '{path}'")
    inv = {r.table_name: (r.rows, r.last_modified_utc) for r in
           catalog_inventory(spark, "inventory_check").collect()}
    assert inv["send_flags"][0] == read_table(spark, odd, "send_flags").count()
    assert inv["campaigns"][0] == 120 and inv["campaigns"][1] is not None
