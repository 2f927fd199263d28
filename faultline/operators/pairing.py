"""Next-event pairing: each alert with the following alert of the same vehicle and code.

A plain `lead` over (vin, dtc) puts every alert of one vehicle and code into one task, and a single
vehicle can hold a tenth of all alerts. The pairing is therefore done in two levels:

1. `lead` inside (vin, dtc, day) buckets, which splits a hot vehicle over its days;
2. the first alert of every bucket is looked up for the last alert of the bucket before it, with a
   `lead` over the bucket summaries (at most one row per vehicle, code and day).

Both levels order by (ts, row_id), so the result equals one global `lead` per (vin, dtc).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_next(alerts: DataFrame, keys: tuple[str, ...] = ("vin", "dtc")) -> DataFrame:
    """Add next_ts, next_status and gap_s (whole seconds, NULL for the last alert of a key)."""
    keys = list(keys)
    bucketed = alerts.withColumn("_bucket", F.to_date("ts"))

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("ts", "row_id")
    local = bucketed.withColumn("_next", F.lead(F.struct("ts", "status")).over(in_bucket))

    firsts = bucketed.groupBy(*keys, "_bucket").agg(F.min(F.struct("ts", "row_id", "status")).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    following = firsts.select(*keys, "_bucket", F.lead("_first").over(by_bucket).alias("_following"))

    joined = local.join(following, [*keys, "_bucket"], "left")
    nxt = F.when(F.col("_next").isNotNull(), F.col("_next")).otherwise(
        F.struct(F.col("_following.ts").alias("ts"), F.col("_following.status").alias("status"))
    )
    out = joined.withColumn("_pair", nxt).select(
        *[c for c in alerts.columns],
        F.col("_pair.ts").alias("next_ts"),
        F.col("_pair.status").alias("next_status"),
    )
    return out.withColumn("gap_s", F.unix_timestamp("next_ts") - F.unix_timestamp("ts"))
