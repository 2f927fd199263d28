"""Job-progress ledger: merge and rebuild from written feature rows, work selection and restart.

The ledger holds one row per vin text with the furthest computed day (`total_rows`) and a state:
NF not started, UP under process, FN finished. A new ledger version is written to a fresh folder
and only becomes current once complete (see `sources.tables.write_version`), so a reader never sees
a half-written ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import MAX_CALENDAR_DAYS, SPLIT_SEED
from faultline.functions.hashing import md5_order
from faultline.functions.vin import vin_valid
from faultline.operators.calendar import calendar_grid, each_day
from faultline.plans import features
from faultline.session import scratch_dir, stable
from faultline.sources import vehicles as vehicle_src
from faultline.sources.ledger import FINISHED, NOT_STARTED, UNDER_PROCESS, read_ledger
from faultline.sources.tables import read_latest_version, write_version


def _service(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_src.service_days(vehicle_src.raw_vehicles(spark, root))


def written_rows_standin(spark: SparkSession, root: str) -> DataFrame:
    """(vin, calendar_day) rows as a finished feature job would have written them: the calendar grid."""
    return calendar_grid(_service(spark, root)).select("vin", "calendar_day")


def merge_ledger(ledger: DataFrame, written: DataFrame) -> DataFrame:
    """New ledger from the old one and the written feature rows (vin, calendar_day).

    Only valid vins count on the result side. FN rows stay; NF/UP rows with results become
    (max_day, UP); result vins without a ledger row are added as (max_day, UP); others stay.
    """
    result = written.where(vin_valid("vin")).groupBy("vin").agg(F.max("calendar_day").alias("max_day"))
    j = ledger.join(result, "vin", "full_outer")
    has_result = F.col("max_day").isNotNull()
    is_new = F.col("calculation").isNull()
    update = has_result & (is_new | F.col("calculation").isin(NOT_STARTED, UNDER_PROCESS))
    return j.select(
        "vin",
        F.when(update, F.col("max_day")).otherwise(F.col("total_rows")).cast("int").alias("total_rows"),
        F.when(update, F.lit(UNDER_PROCESS)).otherwise(F.col("calculation")).alias("calculation"),
    )


def ledger_merge(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Update the ledger from the feature rows already written and store it as the new version.

    Starts from the latest version in `ledger_dir`, or from the raw ledger if there is none yet.
    """
    ledger_dir = ledger_dir or scratch_dir(spark, "ledger")
    current = read_latest_version(spark, ledger_dir, default=read_ledger(spark, root))
    merged = merge_ledger(current, written_rows_standin(spark, root))
    write_version(merged, ledger_dir)
    return read_latest_version(spark, ledger_dir)


def rebuild_ledger(ledger: DataFrame, written: DataFrame) -> DataFrame:
    """total_rows := furthest written day of the exact vin (0 if none); rows left at 0 are dropped."""
    result = written.groupBy("vin").agg(F.max("calendar_day").alias("max_day"))
    j = ledger.join(result, "vin", "left")
    total = F.coalesce(F.col("max_day"), F.lit(0)).cast("int")
    return j.select("vin", total.alias("total_rows"), "calculation").where(F.col("total_rows") != 0)


def ledger_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ledger counts from the written feature rows and drop vehicles with nothing computed."""
    return rebuild_ledger(read_ledger(spark, root), written_rows_standin(spark, root))


def select_work(ledger: DataFrame, vins: DataFrame, n: int = 50, seed: str = SPLIT_SEED) -> DataFrame:
    """The next n vehicles: UP rows first, then NF rows and untouched vehicles, in md5 order.

    Keeping the first n of a sorted candidate list is a top-n, computed per partition and merged.
    """
    known = ledger.where(F.col("calculation").isin(UNDER_PROCESS, NOT_STARTED)).select(
        "vin",
        F.when(F.col("calculation") == UNDER_PROCESS, 0).otherwise(1).alias("priority"),
        F.coalesce(F.col("total_rows"), F.lit(0)).alias("start_day"),
    )
    untouched = vins.select("vin").distinct().join(ledger.select("vin"), "vin", "left_anti").select(
        "vin", F.lit(1).alias("priority"), F.lit(0).alias("start_day")
    )
    cand = known.unionByName(untouched).withColumn("_key", md5_order("vin", seed=seed))
    top = cand.orderBy("priority", "_key", "vin").limit(n)
    rank = F.row_number().over(Window.orderBy("priority", "_key", "vin"))
    return top.select(rank.alias("rank"), "vin", F.col("priority").cast("int"), F.col("start_day").cast("int"))


def work_selection(spark: SparkSession, root: str, n: int = 50, seed: str = SPLIT_SEED) -> DataFrame:
    """Pick the next batch of vehicles to compute."""
    vins = vehicle_src.raw_vehicles(spark, root).select("vin")
    return select_work(read_ledger(spark, root), vins, n, seed)


def pending_cells(grid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Grid cells still to compute: no ledger row, NF, or UP beyond total_rows (NULL: all days)."""
    j = grid.join(ledger.select("vin", "total_rows", "calculation"), "vin", "left")
    pending = (
        F.col("calculation").isNull()
        | (F.col("calculation") == NOT_STARTED)
        | ((F.col("calculation") == UNDER_PROCESS) & (F.col("total_rows").isNull() | (F.col("calendar_day") > F.col("total_rows"))))
    )
    return j.where(pending).select("vin", "calendar_day")


def pending_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle-day cells still to compute after a stop, given the progress ledger."""
    return pending_cells(calendar_grid(_service(spark, root)).select("vin", "calendar_day"), read_ledger(spark, root))


def unprocessed_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles of the master data without a ledger row of the same exact vin text."""
    svc = _service(spark, root)
    return svc.join(read_ledger(spark, root).select("vin"), "vin", "left_anti").select("vin", "ins_date")


def ledger_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and computed days per ledger state."""
    return read_ledger(spark, root).groupBy("calculation").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("days"),
        F.count_if(F.col("total_rows").isNull()).alias("missing_counts"),
    )


def bound_check(rows: DataFrame, service: DataFrame) -> DataFrame:
    """Keep written (vin, calendar_day) rows of known vehicles within their valid calendar range."""
    bound = F.when(F.col("ins_date").isNull(), F.lit(MAX_CALENDAR_DAYS)).otherwise(
        F.greatest(F.datediff(F.to_date(F.lit("2021-12-31")), F.col("ins_date")), F.lit(0))
    )
    j = rows.join(service.select("vin", bound.alias("_bound")), "vin")
    keep = (F.col("calendar_day") <= F.col("_bound")) & (F.col("calendar_day") <= MAX_CALENDAR_DAYS)
    return j.where(keep).select("vin", "calendar_day")


def feature_day_bound_check(spark: SparkSession, root: str) -> DataFrame:
    """Drop written feature rows beyond a vehicle's valid range or of unknown vehicles.

    The written rows are stood in for by the ledger: days 0..total_rows of every ledger row.
    """
    led = read_ledger(spark, root).where(F.col("total_rows") >= 0)
    return bound_check(each_day(led, F.col("total_rows")).select("vin", "calendar_day"), _service(spark, root))


def resume_feature_build(
    spark: SparkSession, root: str, store_dir: str | None = None, n: int = 50, seed: str = SPLIT_SEED
) -> DataFrame:
    """Compute the feature rows of the selected vehicles from where each stopped, then mark them FN.

    Only cells missing from the feature store are computed, so a rerun or a restart after a stop
    adds no duplicate (vin, calendar_day); every run writes its rows as one committed folder, and
    the ledger version is written only after the feature write succeeded. A selected vehicle that the
    population lacks has no rows to compute; it is finished too, with the day count of a vehicle
    without in-service date, and so doesn't hold up the vehicles after it.
    """
    store_dir = store_dir or scratch_dir(spark, "feature_build")
    ledger = read_ledger(spark, root)
    led_versions = f"{store_dir}/ledger"
    current = read_latest_version(spark, led_versions, default=ledger)
    svc = _service(spark, root)
    chosen = stable(select_work(current, vehicle_src.raw_vehicles(spark, root).select("vin"), n, seed).select("vin"))

    grid = calendar_grid(svc.join(chosen, "vin", "left_semi")).select("vin", "calendar_day")
    todo = pending_cells(grid, current)
    written = read_latest_version(spark, f"{store_dir}/features", default=None, all_versions=True)
    if written is not None:
        todo = todo.join(written.select("vin", "calendar_day"), ["vin", "calendar_day"], "left_anti")

    rows = features.build_feature_table(spark, root, vins=chosen).join(todo, ["vin", "calendar_day"], "left_semi")
    write_version(rows, f"{store_dir}/features")

    days = F.coalesce(F.col("m"), F.lit(MAX_CALENDAR_DAYS))
    done = chosen.join(svc, "vin", "left").select("vin", F.greatest(days - 1, F.lit(0)).cast("int").alias("_new_total"))
    after = current.join(done, "vin", "full_outer").select(
        "vin",
        F.when(F.col("_new_total").isNotNull(), F.col("_new_total")).otherwise(F.col("total_rows")).cast("int").alias("total_rows"),
        F.when(F.col("_new_total").isNotNull(), F.lit(FINISHED)).otherwise(F.col("calculation")).alias("calculation"),
    )
    write_version(after, led_versions)
    return read_latest_version(spark, led_versions)

