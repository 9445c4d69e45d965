"""Inventory of a data set's tables: rows and last modification of the stored files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendready.sources.tables import TABLE_NAMES, read_table


def table_inventory(spark: SparkSession, root: str, names=TABLE_NAMES) -> DataFrame:
    """One row per table: all its rows and the newest file modification time.

    Row counts need no column data, so each scan reads only file metadata.
    """
    parts = [read_table(spark, root, name).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.max("_metadata.file_modification_time").alias("last_modified_utc"))
        for name in names]
    return reduce(DataFrame.unionByName, parts)


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of a catalog database: all its rows and the newest modification
    time of its files (NULL for tables not backed by files).  Views are skipped.

    Only the catalog's table list is read on the driver; each count is a Spark job.
    """
    parts = []
    for t in spark.catalog.listTables(database):
        if t.tableType == "VIEW" or t.isTemporary:
            continue
        df = spark.table(f"`{database}`.`{t.name}`")
        try:
            modified = F.max("_metadata.file_modification_time")
            df.select(modified)
        except Exception:
            modified = F.lit(None).cast("timestamp")
        parts.append(df.agg(F.lit(t.name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            modified.alias("last_modified_utc")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows long, last_modified_utc timestamp")
    return reduce(DataFrame.unionByName, parts)
