"""Rolling window features maintained as fault rows arrive.

Each micro-batch appends its cleaned alerts to an alert store (one folder per batch), finds the
(vin, dtc) keys it touched, and recomputes the window features of just those keys from their
whole stored history: a late alert changes the pairing of its neighbours and the cells of every
day whose window covers it, and recomputing the key captures all of that. The recomputed cells
and the list of touched keys are written per batch; the current table takes, per key, the cells
of the latest batch that touched it. Offsets and the per-batch folders make a stopped run resume
where it left off, and a replayed batch rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.pairing import pair_next
from faultline.operators.windows import window_features
from faultline.session import scratch_dir
from faultline.sources import vehicles as vehicle_src
from faultline.sources.faults import TYPED_SCHEMA, clean_faults, feed_patterns
from faultline.streaming.faults import fault_stream, latest_per_key, write_batch

KEYS = ["vin", "dtc"]


def streaming_window_features(
    spark: SparkSession, root: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Rolling 15-day window features, equal to the batch job once all rows have arrived."""
    work_dir = work_dir or scratch_dir(spark, "streaming_window_features")
    patterns = feed_patterns(spark, root)
    service = vehicle_src.service_days(vehicle_src.raw_vehicles(spark, root))
    store, cells_dir, keys_dir = f"{work_dir}/alerts", f"{work_dir}/cells", f"{work_dir}/keys"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)
        alerts = spark.read.schema(TYPED_SCHEMA + ", batch int").parquet(store).where(F.col("batch") <= batch_id)
        touched = batch.select(*KEYS).distinct()
        history = alerts.join(touched, KEYS, "left_semi").drop("batch")
        cells = window_features(pair_next(history), service)
        write_batch(cells, cells_dir, batch_id)
        write_batch(touched, keys_dir, batch_id)

    stream = clean_faults(fault_stream(spark, root, files_per_batch), patterns)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    keys = latest_per_key(spark.read.parquet(keys_dir), KEYS)
    cells = spark.read.parquet(cells_dir)
    current = cells.join(keys.select(*KEYS, "batch"), [*KEYS, "batch"])
    return current.select(
        "vin", "dtc", "calendar_day", "window", "f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8"
    )
