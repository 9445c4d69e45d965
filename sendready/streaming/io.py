"""Stream sources and the replay-safe update log."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sendready.operators.dedupe import first_by
from sendready.sources.tables import SCHEMAS, table_path
from sendready.sources.versioned import CommitMarkers


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a data set folder as a file stream with its declared schema.

    A table stored as a folder streams every file added to it; a table stored
    as one file streams that file from its parent folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class UpdateLog:
    """Rows written per batch id, each batch committed exactly once.

    A batch is written to a fresh folder and then committed by a marker named
    after its batch id.  A replay of a committed batch writes nothing; the
    folder of an attempt that failed before its marker is never read.  Nothing
    is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = CommitMarkers(spark, f"{self.root}/_commits")

    def write_batch(self, df: DataFrame, batch_id: int,
                    partition_by: list[str] | None = None) -> bool:
        """Commit ``df`` under a stream's batch id; false when that batch is committed already."""
        if batch_id in self.commits.numbers():
            return False
        folder = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/data/{folder}")
        return self.commits.claim(batch_id, folder)

    def append(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Commit ``df`` under the next free id.  When another writer takes that id first, the
        rows are written again under the one after it, so none are lost."""
        while True:
            batch_id = max(self.commits.numbers(), default=-1) + 1
            if self.write_batch(df, batch_id, partition_by):
                return batch_id

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed rows with their ``batch`` id (empty when nothing was committed)."""
        full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        folders = [f"{self.root}/data/{f}" for f in self.commits.folders().values()]
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*folders)

    def latest(self, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest batch that updated it."""
        return first_by(self.read(schema), keys, ["batch"], last=True).drop("batch")


def run_to_log(updates: DataFrame, log: UpdateLog, checkpoint: str, output_mode: str = "update",
               after_batch: Callable[[DataFrame, int], None] | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Start ``updates`` writing each micro-batch to ``log``; with ``available_now`` the
    query processes what has arrived and stops."""
    def sink(df: DataFrame, batch_id: int) -> None:
        log.write_batch(df, batch_id)
        if after_batch is not None:
            after_batch(df, batch_id)

    writer = (updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
