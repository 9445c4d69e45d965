"""Keyed import modes and incremental type-2 history."""

import datetime as dt

from sql_expect import assert_same
from sendready.operators.merge import upsert


def test_upsert_modes(spark):
    schema = "k string, v string, n int"
    target = spark.createDataFrame([("a", "old", 0), ("b", "keep", 0)], schema)
    batch = spark.createDataFrame([("a", "new1", 1), ("a", "new2", 2), ("c", "add", 1)], schema)
    got = {r.k: r.v for r in upsert(target, batch, ["k"], ["n"]).collect()}
    assert got == {"a": "new2", "b": "keep", "c": "add"}
    assert {r.k for r in upsert(target, batch, ["k"], ["n"], "overwrite").collect()} == {"a", "c"}
    assert upsert(target, batch, None, ["n"]).count() == 5
    twice = upsert(upsert(target, batch, ["k"], ["n"]), batch, ["k"], ["n"])
    assert_same(twice, upsert(target, batch, ["k"], ["n"]).toPandas())
