"""Session settings and the shared work area used for written tables and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC clock, adaptive execution with skew-join
#: splitting and partition coalescing, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sendready",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only when it is
    unset on a local master (development, tests) a private folder is created and
    registered as the checkpoint directory, so later ``checkpoint()`` calls land in
    the same place.  On a cluster every machine would have its own such folder, so
    a missing setting is an error there.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="sendready-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared area for one run of ``job``."""
    return f"{shared_dir(spark)}/sendready/{job}/run-{uuid.uuid4().hex[:12]}"


def materialise(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once and a lost executor re-reads it instead of recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
