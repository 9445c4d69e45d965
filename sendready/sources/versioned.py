"""Tables on plain Parquet that switch atomically between immutable versions.

Parquet has no MERGE and an overwrite is not atomic, so a job never rewrites
the table it reads.  Each write goes to a new version folder; only after the
write job has committed is a small marker added under ``_commits``.  Readers
open the version named by the newest marker, so a failed or lost job leaves
the previous version in place.  Old versions are kept (retention is the
operator's choice).  A marker's name is its number, and creating it fails if it
exists, so of two writers that started from the same state only one commits.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CommitConflict(RuntimeError):
    """Another writer committed first; read the table again before writing."""


class CommitMarkers:
    """Numbered marker files, each naming the folder that its number committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    # Hadoop file system access works for local disks, HDFS and object stores.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folder(self, number: int) -> str:
        fs, p = self._fs_path(f"{self.root}/{number:012d}")
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def numbers(self) -> list[int]:
        """Committed numbers; a marker still being written does not count."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                      if s.getPath().getName().isdigit() and s.getLen())

    def folders(self, numbers: list[int] | None = None) -> dict[int, str]:
        return {n: self._folder(n) for n in (self.numbers() if numbers is None else numbers)}

    def claim(self, number: int, folder: str) -> bool:
        """Commit ``folder`` under ``number``; false when the number is taken."""
        fs, p = self._fs_path(f"{self.root}/{number:012d}")
        try:
            stream = fs.create(p, False)
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise
        stream.write(bytearray(folder.encode()))
        stream.close()
        return True


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = CommitMarkers(spark, f"{self.root}/_commits")

    def current_version(self) -> str | None:
        numbers = self.commits.numbers()[-1:]
        return self.commits.folders(numbers)[numbers[0]] if numbers else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              schema: T.StructType | None = None) -> str:
        """Write ``df`` as the next version and switch readers to it.

        Raises ``CommitConflict``, leaving the table as it is, when another writer
        committed a version after this call began.
        """
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        seq = max(self.commits.numbers(), default=0) + 1
        version = f"v{seq:08d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            # Rebalance by the folder columns: each task writes few folders, and
            # adaptive execution splits a folder that holds a large share of rows
            # over several tasks and merges small ones.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        if not self.commits.claim(seq, version):
            raise CommitConflict(f"version {seq} of {self.root} was committed by another writer")
        return version

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{version}")

    def append(self, df: DataFrame, schema: T.StructType | None = None) -> str:
        """Append rows by writing a new version that holds the old rows and the new ones."""
        if self.exists():
            df = self.read(schema).unionByName(df.select(*self.read(schema).columns))
        return self.write(df, schema=schema)
