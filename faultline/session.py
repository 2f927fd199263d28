"""Session settings and lineage cuts.

Jobs assume the session time zone is UTC (fault times are zone-less local times). Broadcasts are left
to adaptive execution, which measures the real size of a join side at runtime and only broadcasts it
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger sides fall back to a sort-merge join.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs expect; `extra` overrides or adds settings."""
    builder = SparkSession.builder.master(master).appName("faultline")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting, a fresh folder is made and registered; on a cluster the
    setting is required, since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint base for tables written by one run of a job."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, *by: str) -> DataFrame:
    """`df` written to a new folder that all executors share, in folders by the columns `by`, and read again.

    Unlike a checkpoint the table is compressed by column, so later steps read only what they need.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def stable(df: DataFrame) -> DataFrame:
    """Cut lineage before a DataFrame is reused many times (model sweeps, per-cluster loops).

    Uses a reliable checkpoint in the shared checkpoint folder, so that the loss of an executor
    does not force recomputation of the whole plan.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def cached(df: DataFrame) -> DataFrame:
    """Keep a small, cheaply recomputed DataFrame in memory and on disk for reuse."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
