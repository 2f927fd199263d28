"""Vehicles expand to days in many tasks, and their days are never broadcast."""

import re

from pyspark.sql import functions as F

from faultline.operators.calendar import each_day
from faultline.plans import ledger, splits
from faultline.plans.features import pivot_wide, vehicle_calendar_grid


def broadcast_days(df) -> bool:
    """Whether the plan broadcasts rows that an explode made."""
    depth = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(re.match(r"[\s:+|-]*", line).group())
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None and "Generate explode" in line:
            return True
    return False


def test_positional_split_broadcasts_no_days(spark, sf0001):
    assert not broadcast_days(splits.positional_day_split(spark, sf0001))


def test_bound_check_broadcasts_no_days(spark):
    vins = spark.range(50).select(F.col("id").cast("string").alias("vin"), F.lit(2000).alias("total_rows"))
    service = spark.range(100_000).select(F.col("id").cast("string").alias("vin"), F.lit("2019-01-01").cast("date").alias("ins_date"))
    kept = ledger.bound_check(each_day(vins, F.col("total_rows")), service)
    assert not broadcast_days(kept)
    assert kept.count() == 50 * 1096


def test_days_are_made_in_many_tasks(spark, sf0001):
    days = vehicle_calendar_grid(spark, sf0001)
    tasks = days.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1


def test_wide_features_keep_the_other_columns(spark):
    days = spark.createDataFrame([("A", 0, 1), ("A", 2, 0), ("B", 1, 1)], "vin string, calendar_day int, label int")
    cells = spark.createDataFrame(
        [("A", "38", 2, 2, 5, 0, 7, 0, 3.5, 0.0, 1, 0), ("A", "38", 9, 1, 4, 0, 0, 0, 0.0, 0.0, 0, 0), ("C", "38", 1, 1, 4, 0, 0, 0, 0.0, 0.0, 0, 0)],
        "vin string, dtc string, calendar_day int, window int, f1 int, f2 int, f3 bigint, f4 bigint, f5 double, f6 double, f7 int, f8 int",
    )
    wide = pivot_wide(cells, days)
    rows = {(r.vin, r.calendar_day): r for r in wide.collect()}
    assert {key: (r.label, r.f_1_38_w2, r.f_3_38_w2, r.f_5_38_w2, r.f_1_38_w1) for key, r in rows.items()} == {
        ("A", 0): (1, 0, 0, 0.0, 0),
        ("A", 2): (0, 5, 7, 3.5, 0),
        ("B", 1): (1, 0, 0, 0.0, 0),
    }
