"""Fault feeds as a stream, with idempotent per-batch outputs.

The feeds are read with the file stream source (new files are new rows, in file order). Every
job writes each micro-batch into its own folder `batch=<id>` with overwrite, so a batch that is
replayed after a stop rewrites exactly its own output; the stream's offsets live in a checkpoint
folder, so a restart continues after the last committed batch without counting rows twice.

Results are read back as "latest batch wins" per key: a later batch that touches a key replaces
that key's earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import scratch_dir
from faultline.sources.faults import clean_faults, feed_patterns
from faultline.sources.tables import table_path


def fault_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw fault table as a streaming DataFrame, with the schema of the stored table."""
    path = table_path(root, "fault_events")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        # A table stored as one file: watch its folder for that file name only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key (`batch` column), for change logs written by `write_batch`."""
    last = df.groupBy(*keys).agg(F.max("batch").alias("_last"))
    return df.join(last, keys).where(F.col("batch") == F.col("_last")).drop("_last")


def daily_counts_of(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("vin", "dtc", F.to_date("ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("road_speed") == 0).alias("zero_speed"),
    )


def streaming_daily_counts(spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Daily alert counts per (vin, dtc, day, status), kept current as fault rows arrive.

    A stateful streaming aggregation without a watermark (late rows of any age still count) in
    update mode: each batch emits only the groups it changed, with their new totals. Those rows are
    written per batch and the latest total of each group wins.
    """
    work_dir = work_dir or scratch_dir(spark, "streaming_alert_counts")
    patterns = feed_patterns(spark, root)
    counts = daily_counts_of(clean_faults(fault_stream(spark, root, files_per_batch), patterns))
    out = f"{work_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keys = ["vin", "dtc", "day", "status"]
    changes = spark.read.parquet(out)
    return latest_per_key(changes, keys).select(*keys, "alerts", "zero_speed")
