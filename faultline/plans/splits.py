"""Vehicle and vehicle-day splits, folds, imputation and scaling of per-vehicle totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import SPLIT_SEED
from faultline.functions.hashing import md5_fold, md5_order
from faultline.functions.text import parse_decimal
from faultline.operators.calendar import calendar_grid, each_day
from faultline.operators.splits import first_share, global_position, seeded_unit
from faultline.sources import faults as fault_src
from faultline.sources import vehicles as vehicle_src
from faultline.sources.tables import read_table

TEST_SHARE = 0.2


def vehicle_sides(vins: DataFrame, seed: str = SPLIT_SEED, share: float = TEST_SHARE) -> DataFrame:
    """(vin, side): vins sorted by md5(vin || ':' || seed) then vin; the first ceil(share n) are 'test'.

    Adding a vehicle only inserts it into the order, so others keep their relative position.
    """
    order = [md5_order("vin", seed=seed), F.col("vin")]
    return first_share(vins.select("vin").distinct(), order, share, "test", "train").select("vin", "side")


def population_vins(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_src.raw_vehicles(spark, root).select("vin").distinct()


def train_test_vehicle_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 train/test split of the vehicles, by hash order."""
    return vehicle_sides(population_vins(spark, root))


def vehicle_kfold_assignment(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Ten cross-validation folds from the first 8 hex digits of md5(vin)."""
    return population_vins(spark, root).select("vin", md5_fold("vin", folds).alias("fold"))


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return calendar_grid(vehicle_src.service_days(vehicle_src.raw_vehicles(spark, root)))


def per_vehicle_day_sample(spark: SparkSession, root: str, share: float = 0.8, seed: str = SPLIT_SEED) -> DataFrame:
    """80 % of each vehicle's days as 'sample' (by hash order of vin, day, seed), the rest 'rest'.

    The per-vehicle window holds at most 2557 days.
    """
    grid = _grid(spark, root).select("vin", "calendar_day")
    key = md5_order("vin", "calendar_day", seed=seed)
    w = Window.partitionBy("vin").orderBy(key, "calendar_day")
    n = F.count(F.lit(1)).over(Window.partitionBy("vin"))
    ranked = grid.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    part = F.when(F.col("_rn") <= F.bround(F.col("_n") * F.lit(share), 0), "sample").otherwise("rest")
    return ranked.select("vin", "calendar_day", part.alias("part"))


def random_day_split(spark: SparkSession, root: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Each vehicle-day row drawn independently into 'train' with probability 0.8, else 'test'.

    The draw is a hash of (vin, day, seed), so the same seed gives the same split on any layout.
    """
    grid = _grid(spark, root).select("vin", "calendar_day")
    u = seeded_unit(F.col("vin"), F.col("calendar_day"), seed=seed)
    return grid.select("vin", "calendar_day", F.when(u < train_share, "train").otherwise("test").alias("side"))


def positional_day_split(spark: SparkSession, root: str, share: float = TEST_SHARE) -> DataFrame:
    """The first ceil(0.2 n) vehicle-day rows in (vin, calendar_day) order are 'test'.

    Positions come from per-vehicle day counts: a vehicle's rows start after the days of all
    vehicles sorted before it, so only the vehicle table is ranked, never the day grid.
    """
    svc = vehicle_src.service_days(vehicle_src.raw_vehicles(spark, root)).where(F.col("m") > 0)
    pos = global_position(svc.select("vin", "m"), [F.col("vin")], weight=F.col("m"))
    cells = each_day(pos, F.col("m") - 1)
    cut = F.ceil(F.col("_total") * F.lit(share))
    side = F.when(F.col("_before") + F.col("calendar_day") + 1 <= cut, "test").otherwise("train")
    return cells.select("vin", "calendar_day", side.alias("side"))


def engine_hp_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing engine power filled with the fleet mean of the deduplicated vehicles."""
    v = vehicle_src.dedupe_vehicles(vehicle_src.raw_vehicles(spark, root)).select(
        "vin", parse_decimal("engine_hp").alias("hp")
    )
    fleet_mean = v.agg(F.avg("hp")).first()[0]
    return v.select(
        "vin",
        "hp",
        F.coalesce(F.col("hp"), F.lit(fleet_mean).cast("double")).alias("hp_filled"),
        F.col("hp").isNull().alias("imputed"),
    )


def alert_totals(spark: SparkSession, root: str) -> DataFrame:
    """(vin, dtc, x): cleaned alerts of every population vehicle and each of the eight codes, 0 if none."""
    codes = [r["dtc"] for r in read_table(spark, root, "dtc_codes").select("dtc").collect()]
    vins = population_vins(spark, root)
    counts = fault_src.alerts(spark, root).groupBy("vin", "dtc").agg(F.count(F.lit(1)).alias("x"))
    cells = vins.select("vin", F.explode(F.array(*[F.lit(c) for c in codes])).alias("dtc"))
    return cells.join(counts, ["vin", "dtc"], "left").select("vin", "dtc", F.coalesce("x", F.lit(0)).cast("bigint").alias("x"))


def scaled_vehicle_alert_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle alert totals per code, mean-normalised and z-scored with per-code statistics."""
    t = alert_totals(spark, root)
    stats = t.groupBy("dtc").agg(
        F.avg("x").alias("_mean"),
        F.min("x").alias("_min"),
        F.max("x").alias("_max"),
        F.stddev_samp("x").alias("_sd"),
        F.stddev_pop("x").alias("_sdp"),
    )
    j = t.join(F.broadcast(stats), "dtc")
    centred = F.col("x") - F.col("_mean")
    mean_norm = F.when(F.col("_max") != F.col("_min"), F.bround(centred / (F.col("_max") - F.col("_min")), 3))
    z_samp = centred / (F.col("_sd") + F.lit(1e-100))
    z_pop = F.when(F.col("_sdp") != 0, centred / F.col("_sdp"))
    return j.select("vin", "dtc", "x", mean_norm.alias("mean_norm"), z_samp.alias("z_samp"), z_pop.alias("z_pop"))


__all__ = [
    "vehicle_sides",
    "train_test_vehicle_split",
    "vehicle_kfold_assignment",
    "per_vehicle_day_sample",
    "random_day_split",
    "positional_day_split",
    "engine_hp_imputation",
    "scaled_vehicle_alert_totals",
]
