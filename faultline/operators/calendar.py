"""Calendar grid: the (vehicle, calendar day) cells to compute, counted back from the reference date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.times import reference_date


def each_day(vehicles: DataFrame, last: Column) -> DataFrame:
    """Every row of `vehicles` once for each calendar_day from 0 to `last`; `vehicles` has a column vin.

    Spark expects no more days than vehicles. So the vehicles are dealt over all tasks before they expand, and
    the hint keeps joins from broadcasting the days.
    """
    parts = int(vehicles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return vehicles.repartition(parts, "vin").withColumn("calendar_day", F.explode(F.sequence(F.lit(0), last))).hint("merge")


def calendar_grid(service: DataFrame) -> DataFrame:
    """One row per (vin, calendar_day) for days 0..m-1 of each vehicle of `service` (vin, ins_date, m).

    A vehicle expands to at most 2557 rows, so the explode is bounded per input row.
    """
    return each_day(service.where(F.col("m") > 0).select("vin", "m"), F.col("m") - 1).select(
        "vin",
        F.col("calendar_day").cast("int").alias("calendar_day"),
        F.date_sub(reference_date(), F.col("calendar_day")).alias("day_date"),
        F.col("m").cast("int").alias("max_day"),
    )
