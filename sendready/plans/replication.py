"""Replicate a set of source tables under a schema-change policy.

The known schema lists tables and their fields.  What a source holds beyond it is new, and the
policy decides what of it enters the copy: ``ALLOW_ALL`` admits new tables and new columns,
``ALLOW_COLUMNS`` new columns of known tables only, ``BLOCK_ALL`` neither.  Known columns are
always copied.  Names compare ignoring case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendready.operators.schema import POLICIES
from sendready.sources.tables import TABLE_NAMES


def column_handling(known: list[tuple[str, str]], source: dict[str, list[str]], policy: str) -> list[tuple[str, str, str]]:
    """(table, column, handling) for every column of the source or of the known schema: 'known',
    'added', 'excluded', or 'missing' for a known one that the source lacks.

    Names are spelled as in the source, missing ones as first declared."""
    if policy not in POLICIES:
        raise ValueError(f"unknown schema policy {policy!r}")
    declared = {(t.lower(), c.lower()): (t, c) for t, c in sorted(known, reverse=True)}
    tables, found = {t for t, _ in declared}, []
    for table, columns in source.items():
        new = policy == "ALLOW_ALL" or (policy == "ALLOW_COLUMNS" and table.lower() in tables)
        for column in columns:
            is_known = declared.pop((table.lower(), column.lower()), None)
            found.append((table, column, "known" if is_known else "added" if new else "excluded"))
    spelled = {t.lower(): t for t in source}
    return found + [(spelled.get(t.lower(), t), c, "missing") for t, c in declared.values()]


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, values): the non-NULL values of every column, one scan a table."""
    def counts(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(df[f"`{c}`"]).alias("values"))
                 for c in df.columns]
        return df.agg(F.array(*cells).alias("c")).select(F.inline("c"))
    return reduce(DataFrame.unionByName, [counts(name, df) for name, df in tables.items()])


def replicate(field_contracts: DataFrame, tables: dict[str, DataFrame], policy: str, target: str) -> DataFrame:
    """Write the columns that ``policy`` admits of each table as Parquet under ``target``, and report
    for every policy what it does with each column and how many values it copies.

    A table of which nothing is admitted is not written.  The known schema, a list of declared
    fields, is read on the driver."""
    spark = field_contracts.sparkSession
    known = [tuple(r) for r in field_contracts.select("table_name", "field_name").distinct().collect()]
    source = {name: df.columns for name, df in tables.items()}
    plans = {p: column_handling(known, source, p) for p in POLICIES}
    if policy not in plans:
        raise ValueError(f"unknown schema policy {policy!r}")
    for name, df in tables.items():
        admitted = [c for t, c, handling in plans[policy] if t == name and handling in ("known", "added")]
        if admitted:
            df.select(*[f"`{c}`" for c in admitted]).write.parquet(f"{target}/{name}")
    report = spark.createDataFrame([(p, *row) for p, plan in plans.items() for row in plan],
                                   "policy string, table_name string, column_name string, handling string")
    copied = F.when(F.col("handling").isin("known", "added"), F.col("values")).otherwise(0)
    return (report.join(value_counts(tables), ["table_name", "column_name"], "left")
            .select("policy", "table_name", "column_name", "handling", copied.alias("copied_values")))


def _policy_report_sql() -> str:
    counts = " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS('(.*)')) AS '\\1' FROM {t})
            ON COLUMNS(*) INTO NAME column_name VALUE n)""" for t in TABLE_NAMES if t != "field_contracts")
    return f"""
WITH source AS ({counts}),
known AS (SELECT DISTINCT table_name, field_name FROM field_contracts),
policies AS (SELECT unnest(['ALLOW_ALL', 'ALLOW_COLUMNS', 'BLOCK_ALL']) AS policy),
handled AS (
  SELECT policy, coalesce(s.table_name, k.table_name) AS table_name, coalesce(column_name, field_name) AS column_name,
         CASE WHEN s.table_name IS NULL THEN 'missing' WHEN k.table_name IS NOT NULL THEN 'known'
              WHEN policy = 'ALLOW_ALL' THEN 'added'
              WHEN policy = 'ALLOW_COLUMNS' AND lower(s.table_name) IN (SELECT lower(table_name) FROM known) THEN 'added'
              ELSE 'excluded' END AS handling, n
  FROM source s FULL JOIN known k ON lower(k.table_name) = lower(s.table_name) AND lower(field_name) = lower(column_name)
  CROSS JOIN policies)
SELECT policy, table_name, column_name, handling,
       CASE WHEN handling IN ('known', 'added') THEN n ELSE 0 END AS copied_values FROM handled
"""


#: Expected result (DuckDB) of the report.
POLICY_REPORT_SQL = _policy_report_sql()
