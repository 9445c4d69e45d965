"""The guard over arriving exports: restarts, replays, and one hold per defective export."""

import pytest
from pyspark.sql import functions as F

from sql_expect import assert_same, duckdb_frame
from sendready.sources.tables import SCHEMAS, read_table
from sendready.streaming import guard
from sendready.streaming.io import UpdateLog, stream_folder


@pytest.fixture(scope="module")
def subscribers(spark, odd):
    return read_table(spark, odd, "subscribers")


def test_lines_in_any_order_with_restarts(spark, odd, subscribers, tmp_path):
    lines = read_table(spark, odd, "audience_export").withColumn("wave", F.abs(F.xxhash64("export_file", "line_no")) % 3)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    held = []
    for wave in range(3):
        lines.where(F.col("wave") >= wave).drop("wave").repartition(2).write.mode("append").parquet(landing)
        got = guard.watch_exports(stream_folder(spark, landing, SCHEMAS["audience_export"], max_files_per_trigger=1), subscribers, work)
        held.append({(r.campaign_id, r.exported_at) for r in UpdateLog(spark, f"{work}/send_flags").read(guard.HOLDS).collect()})
    assert_same(got, duckdb_frame(odd, guard.EXPORT_DEFECTS_SQL))
    assert held[0] <= held[1] <= held[2] == {(r.campaign_id, r.exported_at) for r in got.where("hold").collect()}
    assert UpdateLog(spark, f"{work}/send_flags").read(guard.HOLDS).count() == len(held[2])


def test_replay_after_a_failure_between_the_two_writes(spark, odd, subscribers, tmp_path):
    batch = read_table(spark, odd, "audience_export")
    lines, holds = (UpdateLog(spark, str(tmp_path / name)) for name in ("lines", "holds"))
    lines.write_batch(batch.where("audience_row_id != 'audience_row_id'").select(*guard.LINES.names), 0)
    check = guard.check_batch(lines, holds, subscribers)
    for _ in range(2):
        check(batch, 0)
        assert holds.read(guard.HOLDS).count() == guard.export_defects(lines.read(guard.LINES), subscribers).where("hold").count() > 0
