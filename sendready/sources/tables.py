"""Declared schemas of the replicated tables and logs, and a reader that enforces them.

Every table is read with its declared schema (never inferred), so a column that
changed its type fails loudly; new and missing columns are what ``conform_schema`` reports.  Timestamps marked UTC
are instants (``timestamp``); ``added_date`` in the warehouse audience is a
zoneless wall-clock time (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, B, I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()
TS, NTZ, D = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "campaigns": _schema(("campaign_id", S), ("campaign_name", S), ("connection_id", S),
                         ("scheduled_at", TS)),
    "field_contracts": _schema(("table_name", S), ("field_name", S), ("field_type", S),
                               ("required", B), ("primary_key", B), ("max_length", I)),
    "subscribers": _schema(("subscriber_key", S), ("email", S), ("signup_date", D),
                           ("country", S), ("status", S), ("_deleted", B), ("_synced", TS)),
    "campaign_audience": _schema(("audience_row_id", S), ("campaign_id", S),
                                 ("subscriber_key", S), ("email", S), ("country", S),
                                 ("added_date", NTZ), ("_deleted", B), ("_synced", TS)),
    "audience_export": _schema(("export_file", S), ("line_no", L), ("exported_at", TS),
                               ("campaign_id", S), ("audience_row_id", S),
                               ("subscriber_key", S), ("email", S), ("country", S),
                               ("added_date", S)),
    "engagement_events": _schema(("event_id", S), ("subscriber_key", S), ("event_type", S),
                                 ("event_date", D), ("campaign_id", S), ("_synced", TS)),
    "sync_log": _schema(("connection_id", S), ("observed_at", TS), ("succeeded_at", TS),
                        ("failed_at", TS), ("sync_state", S)),
    "publish_runs": _schema(("sync_run_id", L), ("campaign_id", S), ("observed_at", TS),
                            ("status", S), ("source_record_count", L),
                            ("records_processed", L), ("records_updated", L),
                            ("records_failed", L), ("error_message", S),
                            ("completed_at", TS)),
    "send_flags": _schema(("campaign_id", S), ("status", S), ("reason", S),
                          ("updated_at", TS)),
    "send_approvals": _schema(("campaign_id", S), ("action", S), ("approved_at", TS),
                              ("approved_by", S), ("note", S)),
}

#: The tables a data set folder holds, in dependency order.
TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data set folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class DataSet:
    """Lazy accessor for the tables of one data set folder: ``ds.subscribers`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def register_views(self, names=TABLE_NAMES) -> None:
        """Expose the tables as temporary views under their own names."""
        for name in names:
            read_table(self.spark, self.root, name).createOrReplaceTempView(name)
