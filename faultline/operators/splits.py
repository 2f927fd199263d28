"""Reproducible splits: hash order ranks, folds, per-vehicle samples and seeded row splits.

A split that keeps "the first k rows in a stated order" needs the global position of every row.
`global_position` gets it without a single-task window: rows are range-partitioned on the order,
each range is numbered locally, and the ranges are offset by the counts of the ranges before them
(one small row per range). Range boundaries come from a sample, so the ranged rows are stored once and
both steps read the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import stable


def global_position(df: DataFrame, order: list[Column], weight: Column | None = None, parts: int | None = None) -> DataFrame:
    """Add `_before` (sum of weights of all rows strictly before, default weight 1) and `_total`.

    The order must be total (no ties) for the result to be deterministic.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weight if weight is not None else F.lit(1)
    ranged = stable(
        df.withColumn("_w", w.cast("bigint")).repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("_part").agg(F.sum("_w").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    out = numbered.join(F.broadcast(offsets), "_part").withColumn("_before", F.col("_offset") + F.col("_local"))
    return out.drop("_part", "_w", "_offset", "_local")


def first_share(df: DataFrame, order: list[Column], share: float, inside: str, outside: str, name: str = "side") -> DataFrame:
    """Label the first ceil(share * n) rows in `order` with `inside`, the rest with `outside`."""
    pos = global_position(df, order)
    cut = F.ceil(F.col("_total") * F.lit(share))
    return pos.withColumn(name, F.when(F.col("_before") + 1 <= cut, F.lit(inside)).otherwise(F.lit(outside))).drop(
        "_before", "_total"
    )


def seeded_unit(*cols: Column, seed: int = 42) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the row's values and the seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
