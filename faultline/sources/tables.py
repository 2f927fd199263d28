"""Table access by name below a data folder, and the one place where tables are written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of a table: a Parquet file or folder named `<name>.parquet`, else a folder `<name>`."""
    root = root.rstrip("/")
    parquet = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(parquet) or not os.path.exists(f"{root}/{name}"):
        return parquet
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table. Raw business columns are text and parsed at use.

    Fault times are zone-less local times; the jobs read and compare them in UTC, so that no
    daylight-saving gap or shift of the caller's zone moves an alert across a day boundary.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a table as Parquet; with `partition_by` and dynamic overwrite only touched partitions change."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders below `base` whose write committed (they hold a _SUCCESS marker), oldest first."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        name = child.getName()
        if status.isDirectory() and name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def write_version(df: DataFrame, base: str) -> str:
    """Write `df` as a new version folder of the table at `base`.

    Readers only use folders whose write committed, so replacing a table this way is atomic for
    them, and an interrupted write leaves the previous version current.
    """
    import time
    import uuid

    path = f"{base.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, base: str, default: DataFrame | None = None, all_versions: bool = False):
    """The current version of a versioned table (or the union of all versions), else `default`."""
    versions = committed_versions(spark, base)
    if not versions:
        return default
    if all_versions:
        return spark.read.parquet(*versions)
    return spark.read.parquet(versions[-1])
