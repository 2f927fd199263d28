"""Sums of interval contributions per day, without a dense day grid.

Each input row adds a value vector to every day of one or more closed day intervals [lo, hi]. The
operator emits +v at lo and -v at hi+1 (a difference array), aggregates the deltas per key and day
(map-side partial aggregation collapses hot keys before the shuffle), runs a prefix sum per key over
the distinct boundary days (at most a few thousand rows per key, however many events it holds), and
finally expands only the constant segments whose `presence` sum is positive.

All days of one value of the first key, such as a vehicle, come out of one task, so that later steps can
group or join by it without moving the expanded rows.

Cost is linear in the input plus the output, for 15-day rolling windows and for windows that grow
with the calendar day alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interval_sums(
    df: DataFrame,
    keys: list[str],
    spans: list[tuple[Column, Column, dict[str, Column]]],
    value_names: list[str],
    presence: str,
) -> DataFrame:
    """Per (keys, day): sums of the values of all spans covering that day; days with presence > 0.

    `spans` are (lo, hi, values) with inclusive integer bounds; a span with lo > hi or a NULL bound
    adds nothing. Values missing from a span's dict are 0 for it.
    """
    deltas = []
    for lo, hi, values in spans:
        empty = lo.isNull() | hi.isNull() | (lo > hi)
        plus = [F.coalesce(values.get(n, F.lit(0)), F.lit(0)).cast("bigint").alias(n) for n in value_names]
        minus = [(-F.coalesce(values.get(n, F.lit(0)), F.lit(0))).cast("bigint").alias(n) for n in value_names]
        day_lo = F.when(~empty, lo).cast("int").alias("day")
        day_hi = F.when(~empty, hi + 1).cast("int").alias("day")
        deltas.append(F.struct(day_lo, *plus))
        deltas.append(F.struct(day_hi, *minus))

    exploded = df.select(*keys, F.explode(F.array(*deltas)).alias("_d")).select(*keys, "_d.*")
    daily = exploded.where(F.col("day").isNotNull()).groupBy(*keys, "day").agg(
        *[F.sum(n).alias(n) for n in value_names]
    )
    daily = daily.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), keys[0])

    running = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy(*keys).orderBy("day")
    segments = daily.select(
        *keys,
        F.col("day").alias("seg_lo"),
        (F.lead("day").over(ordered) - 1).alias("seg_hi"),
        *[F.sum(n).over(running).alias(n) for n in value_names],
    ).where((F.col(presence) > 0) & F.col("seg_hi").isNotNull())

    return segments.select(
        *keys,
        F.explode(F.sequence("seg_lo", "seg_hi")).alias("day"),
        *value_names,
    )
