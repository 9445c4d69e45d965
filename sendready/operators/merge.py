"""Keyed imports and type-2 histories on immutable tables.

Both return the next state of a table; the caller writes it as a new version
(``sources.versioned``).  Joins are on the key columns only, so each is one
shuffle of both sides by key; keys never pair with more than their own rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendready.functions import ts_lit
from sendready.operators.dedupe import first_by

MODES = ("add_update", "overwrite", "append")


def without_keys(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not in ``other``; a missing key value equals a missing one."""
    taken = other.select(*[F.col(k).alias(f"_taken_{k}") for k in keys])
    same = reduce(and_, [rows[k].eqNullSafe(taken[f"_taken_{k}"]) for k in keys])
    return rows.join(taken, same, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | None, order_by: list[str],
           mode: str = "add_update") -> DataFrame:
    """Keyed import of ``batch`` into ``target``.

    ``add_update``: batch keys take the batch row (the last by ``order_by``
    among several), other target keys keep theirs.  ``overwrite``: the batch
    replaces the target.  Without keys, or in ``append`` mode, rows are added.
    """
    if mode not in MODES:
        raise ValueError(f"unknown import mode {mode!r}")
    cols = target.columns
    if mode == "append" or not keys:
        return target.unionByName(batch.select(*cols))
    latest = first_by(batch, keys, order_by, last=True).select(*cols)
    if mode == "overwrite":
        return latest
    return without_keys(target, latest, keys).unionByName(latest)


def side_by_side(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of either table: the keys, and ``old`` and ``new`` with the other columns of
    its row there, NULL where it has none.  Each table holds a key once; a missing key value
    equals a missing one.  Both tables are shuffled once and not joined."""
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))
    both = packed(old, "old").unionByName(packed(new, "new"), allowMissingColumns=True)
    return both.groupBy(*keys).agg(F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new"))


def apply_snapshot_to_history(history: DataFrame | None, snapshot: DataFrame, keys: list[str],
                              values: list[str], as_of: dt.datetime) -> DataFrame:
    """Apply one complete snapshot to a type-2 history (``valid_from``, ``valid_to``, ``is_current``).

    A new key, or a key whose values differ from its open version (NULL equals
    NULL, in keys too), opens a version at ``as_of``; the replaced version, and open versions
    of keys missing from the snapshot, close at ``as_of``.  Applying the same
    snapshot again changes nothing.
    """
    t, never = ts_lit(as_of), F.lit(None).cast("timestamp")
    snap = snapshot.select(*keys, *values)
    if history is None:
        return snap.select("*", t.alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("is_current"))

    def version(of: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{of}.{v}").alias(v) for v in values], start.alias("valid_from"),
                        end.alias("valid_to"), end.isNull().alias("is_current"))
    opened = history.where("is_current").select(*keys, *values, "valid_from")
    same = F.coalesce(F.struct(*[F.col(f"old.{v}") for v in values]) == F.col("new"), F.lit(False))
    versions = F.array_compact(F.array(
        F.when(F.col("old").isNotNull(), version("old", F.col("old.valid_from"), F.when(~same, t))),
        F.when(F.col("new").isNotNull() & ~same, version("new", t, never))))
    now = side_by_side(opened, snap, keys).select(*keys, F.inline(versions))
    return history.where(~F.col("is_current")).unionByName(now.select(*history.columns))
