"""Ad-hoc SQL over the tables with a bounded, JSON-friendly result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 200


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd").alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(field.name)
    return c


def preview_sql(spark: SparkSession, sql: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` rows of ``sql`` with dates as ISO text and a ``truncated`` flag.

    One extra row is fetched to detect truncation; only ``max_rows + 1`` rows
    ever reach the final single partition.
    """
    result = spark.sql(sql)
    shown = result.select(*[_as_text(f) for f in result.schema.fields]).limit(max_rows + 1)
    w = Window.orderBy(F.monotonically_increasing_id())
    numbered = shown.withColumn("_n", F.row_number().over(w))
    return (numbered.withColumn("truncated", F.max("_n").over(Window.partitionBy()) > max_rows)
            .where(F.col("_n") <= max_rows).drop("_n"))
