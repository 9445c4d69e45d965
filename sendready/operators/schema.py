"""Schema-drift policy for incoming batches.

A batch is conformed to a known schema: ``ALLOW_ALL`` and ``ALLOW_COLUMNS``
admit new columns, ``BLOCK_ALL`` drops them; with a type lock, columns known
with another type are cast to the known type, and a failed cast gives NULL
and is counted instead of failing the load.  Names compare case-insensitively.
The report is computed in one aggregation over the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendready.functions import parse_added_date

POLICIES = ("ALLOW_ALL", "ALLOW_COLUMNS", "BLOCK_ALL")


def lock_cast(value: Column, target: T.DataType) -> Column:
    """Cast text to a locked type; zoneless times accept only 'YYYY-MM-DD[ HH:MM:SS]'."""
    if isinstance(target, T.TimestampNTZType):
        return parse_added_date(value)
    return value.try_cast(target)


def plan_columns(batch_schema: T.StructType, known: T.StructType, handling: str = "ALLOW_COLUMNS",
                 type_locked: bool = True) -> list[tuple[str, str, T.DataType]]:
    """(column, action, output type) per column of either schema.

    Actions: ``kept`` (same type), ``cast`` (type differs, locked), ``added``
    (batch only, admitted), ``blocked`` (batch only, not admitted), ``missing``
    (known only, filled with NULL).
    """
    if handling not in POLICIES:
        raise ValueError(f"unknown schema handling {handling!r}")
    batch = {f.name.lower(): f for f in batch_schema.fields}
    known_by = {f.name.lower(): f for f in known.fields}
    out = []
    for name, f in known_by.items():
        if name not in batch:
            out.append((f.name, "missing", f.dataType))
        elif batch[name].dataType == f.dataType or not type_locked:
            action = "kept" if batch[name].dataType == f.dataType else "retyped"
            out.append((f.name, action, batch[name].dataType))
        else:
            out.append((f.name, "cast", f.dataType))
    for name, f in batch.items():
        if name not in known_by:
            admitted = handling in ("ALLOW_ALL", "ALLOW_COLUMNS")
            out.append((f.name, "added" if admitted else "blocked", f.dataType))
    return out


def conform(batch: DataFrame, known: T.StructType, handling: str = "ALLOW_COLUMNS",
            type_locked: bool = True) -> tuple[DataFrame, DataFrame]:
    """(conformed batch, report with column_name, action, failed_casts)."""
    plan = plan_columns(batch.schema, known, handling, type_locked)
    by_lower = {c.lower(): c for c in batch.columns}
    cols, checks = [], []
    for name, action, dtype in plan:
        src = F.col(by_lower[name.lower()]) if name.lower() in by_lower else None
        if action == "missing":
            cols.append(F.lit(None).cast(dtype).alias(name))
            checks.append((name, action, F.lit(0).cast("long")))
        elif action == "cast":
            casted = lock_cast(src, dtype)
            cols.append(casted.alias(name))
            failed = src.isNotNull() & (src.cast("string") != F.lit("")) & casted.isNull()
            checks.append((name, action, F.count_if(failed)))
        elif action == "blocked":
            checks.append((name, action, F.lit(0).cast("long")))
        else:
            cols.append(src.alias(name))
            checks.append((name, action, F.lit(0).cast("long")))
    report = batch.agg(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(a).alias("action"),
                 c.cast("long").alias("failed_casts")) for n, a, c in checks]).alias("r")
    ).select(F.inline("r"))
    return batch.select(*cols), report
