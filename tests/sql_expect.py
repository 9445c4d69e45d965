"""Compare a Spark DataFrame with the result of expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from sendready.sources.tables import TABLE_NAMES, table_path


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).fetchdf()


def norm(v):
    """One comparable form for values coming from Spark or DuckDB."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(norm(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, type(x).__name__, str(x)) for x in r))


def spark_frame(spark_df) -> pd.DataFrame:
    """Collect to pandas with instants in UTC, whatever the session time zone."""
    from pyspark.sql import types as T
    got = spark_df.toPandas()
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for field in spark_df.schema.fields:
        if isinstance(field.dataType, T.TimestampType) and field.name in got.columns:
            col = pd.to_datetime(got[field.name])
            if col.dt.tz is None:
                col = col.dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT")
            got[field.name] = col.dt.tz_convert("UTC").dt.tz_localize(None)
    return got


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(expected.columns)
    got = spark_frame(spark_df)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count: spark {len(a)} != duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first:\n spark : {bad[0][0]}\n duckdb: {bad[0][1]}"
