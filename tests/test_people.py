"""Addresses shared by subscriber keys, the people behind them, and their erasure (made-up rows)."""

from sendready import jobs
from sendready.plans.subscribers import shared_email_keys

SUBSCRIBERS = "subscriber_key string, email string, _deleted boolean"


def test_blank_addresses_are_not_shared(spark):
    rows = [("A", " ", False), ("B", "  ", False), ("C", "", False), ("D", None, False), ("E", " X@y ", False),
            ("F", "x@Y", False), ("G", "x@y", None)]
    got = shared_email_keys(spark.createDataFrame(rows, SUBSCRIBERS)).collect()
    assert [(r.email_norm, r.n_keys, r.subscriber_keys) for r in got] == [("x@y", 2, ["E", "F"])]


def test_lists_of_missed_and_uncleared_people(spark, small, tmp_path):
    counts = jobs.reconcile_deliveries(spark, small, str(tmp_path / "lists")).groupBy().sum("missed", "uncleared").first()
    listed = spark.read.parquet(str(tmp_path / "lists")).groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in listed} == {"missed": counts[0], "uncleared": counts[1]}
