"""Alert features: fault load, pairing, calendar grid, window features, labels and the feature table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from faultline.constants import DTC_CODES
from faultline.operators.calendar import calendar_grid
from faultline.operators.labels import forward_labels, lookback_labels, lookback_marks
from faultline.operators.pairing import pair_next
from faultline.operators.windows import FEATURE_TYPES, lookback_summary, window_features
from faultline.session import scratch_dir
from faultline.sources import claims as claim_src
from faultline.sources import faults as fault_src
from faultline.sources import vehicles as vehicle_src
from faultline.sources.tables import write_table

_SPARK_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType()}
_NUMPY_TYPES = {"int": "int32", "bigint": "int64", "double": "float64"}


def load_fault_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and type the eight fault feeds into one alert table, partitioned by code.

    Rows failing a check go to a quarantine table with the reason of their first failing check.
    Returns the stored alert table.
    """
    out_dir = out_dir or scratch_dir(spark, "fault_events")
    raw = fault_src.raw_faults(spark, root)
    patterns = fault_src.feed_patterns(spark, root)
    write_table(fault_src.clean_faults(raw, patterns), f"{out_dir}/alerts", partition_by=["dtc"])
    quarantine = raw.withColumn("reason", fault_src.reject_reason(raw, patterns)).where(F.col("reason").isNotNull())
    write_table(quarantine, f"{out_dir}/quarantine", partition_by=["reason"])
    # The stored schema is given, so that partition values such as '0401' stay text.
    stored = spark.read.schema(fault_src.TYPED_SCHEMA).parquet(f"{out_dir}/alerts")
    return stored.select(*fault_src.TYPED_COLUMNS)


def _only(df: DataFrame, vins: DataFrame | None) -> DataFrame:
    """Rows of the given vehicles only (all rows when `vins` is None)."""
    return df if vins is None else df.join(vins.select("vin").distinct(), "vin", "left_semi")


def paired_alerts(spark: SparkSession, root: str, vins: DataFrame | None = None) -> DataFrame:
    """Cleaned alerts with their next alert of the same (vin, dtc), all columns kept.

    Pairing stays inside one vehicle, so restricting to `vins` before pairing is exact.
    """
    return pair_next(_only(fault_src.alerts(spark, root), vins))


def paired_fault_events(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned alert with the next alert of the same vehicle and code, by ts then row id."""
    return paired_alerts(spark, root).select(
        "vin", "dtc", "row_id", "ts", "status", "next_ts", "next_status", F.col("gap_s").cast("bigint")
    )


def service_days(spark: SparkSession, root: str, vins: DataFrame | None = None) -> DataFrame:
    return _only(vehicle_src.service_days(vehicle_src.raw_vehicles(spark, root)), vins)


def vehicle_calendar_grid(spark: SparkSession, root: str, vins: DataFrame | None = None) -> DataFrame:
    """The calendar days to compute per vehicle: 0..m-1, counted back from the reference date."""
    return calendar_grid(service_days(spark, root, vins))


def window_alert_features(
    spark: SparkSession, root: str, mode: str = "rolling", vins: DataFrame | None = None
) -> DataFrame:
    """Per vehicle, code, calendar day and window: the eight alert features (two 15-day windows)."""
    return window_features(paired_alerts(spark, root, vins), service_days(spark, root, vins), mode=mode)


def window_alert_features_expanding(spark: SparkSession, root: str) -> DataFrame:
    """The same features with windows that grow with the calendar day (window 1 reaches back d days)."""
    return window_alert_features(spark, root, mode="expanding")


def lookback_alert_summary(
    spark: SparkSession, root: str, lo: str = "2021-12-01 00:00:00", hi: str = "2021-12-16 00:00:00"
) -> DataFrame:
    """Per vehicle and code, alert features of one given time window (lo, hi).

    Only alerts inside the window are paired: a next alert that counts lies in it, too.
    """
    inside = fault_src.alerts(spark, root).where((F.col("ts") > F.to_timestamp(F.lit(lo))) & (F.col("ts") < F.to_timestamp(F.lit(hi))))
    return lookback_summary(pair_next(inside), lo, hi)


def feature_names() -> list[tuple[str, str, int, str, str]]:
    """(column, feature, window, dtc, type) of the 128 wide feature columns, in table order."""
    out = []
    for dtc in DTC_CODES:
        for w in (1, 2):
            for i in range(1, 9):
                f = f"f{i}"
                out.append((f"f_{i}_{dtc}_w{w}", f, w, dtc, FEATURE_TYPES[f]))
    return out


def pivot_wide(long: DataFrame, grid: DataFrame) -> DataFrame:
    """Every grid row, with its other columns, and the 128 named features, 0 where a cell has no alert.

    Both sides meet by vehicle. A vehicle has at most 2557 days and 16 cells a day, so one task fills its
    columns with numpy, and the wide rows are neither sorted nor merged.
    """
    names = feature_names()
    schema = StructType([*grid.schema, *[StructField(name, _SPARK_TYPES[kind]) for name, _, _, _, kind in names]])

    def fill(days: pa.Table, cells: pa.Table) -> pa.Table:
        day = days["calendar_day"].to_numpy()
        size = int(day.max()) + 1 if len(day) else 0
        cells = cells.filter(pc.less(cells["calendar_day"], size))
        at = cells["calendar_day"].to_numpy()
        code = pc.fill_null(pc.index_in(cells["dtc"], value_set=pa.array(DTC_CODES)), -1).to_numpy()
        window = cells["window"].to_numpy()
        rows = {(dtc, w): np.flatnonzero((code == i) & (window == w)) for i, dtc in enumerate(DTC_CODES) for w in (1, 2)}
        values = {feature: cells[feature].to_numpy() for feature in FEATURE_TYPES}
        none = {kind: pa.array(np.zeros(len(day), dtype)) for kind, dtype in _NUMPY_TYPES.items()}
        columns = list(days.columns)
        for _, feature, w, dtc, kind in names:
            held = rows[dtc, w]
            if len(held):
                by_day = np.zeros(size, _NUMPY_TYPES[kind])
                by_day[at[held]] = values[feature][held]
                columns.append(pa.array(by_day[day]))
            else:
                columns.append(none[kind])
        return pa.table(columns, names=schema.names)

    return grid.groupBy("vin").cogroup(long.groupBy("vin")).applyInArrow(fill, schema)


def feature_wide_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Rolling window features pivoted to one row per vehicle and day with 128 fixed feature names."""
    return pivot_wide(window_alert_features(spark, root), vehicle_calendar_grid(spark, root).select("vin", "calendar_day"))


def replacement_days(spark: SparkSession, root: str) -> DataFrame:
    """(vin, days_back) of the distinct part replacements with a parsed date."""
    return claim_src.replacements(claim_src.raw_claims(spark, root)).select("vin", "days_back")


def replacement_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: was a part replaced inside window 1 / window 2 (claim paid over 1000 USD)."""
    return lookback_labels(vehicle_calendar_grid(spark, root), replacement_days(spark, root))


def forward_replacement_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: a replacement within the next 30 days, and one 15 to 44 days ahead."""
    return forward_labels(vehicle_calendar_grid(spark, root), replacement_days(spark, root))


def build_feature_table(
    spark: SparkSession, root: str, mode: str = "rolling", vins: DataFrame | None = None
) -> DataFrame:
    """The main job: one row per vehicle and day with build data, 128 window features and 2 labels.

    With `vins`, only those vehicles are computed (every step stays inside one vehicle).

    The labels join the days while these are narrow. The build options follow as they stand in the vehicle
    table; they take far more memory than in its compressed files, so the hint keeps Spark from broadcasting
    them and from sorting the wide rows.
    """
    labelled = lookback_labels(vehicle_calendar_grid(spark, root, vins), _only(replacement_days(spark, root), vins))
    wide = pivot_wide(window_alert_features(spark, root, mode=mode, vins=vins), labelled)
    raw = _only(vehicle_src.raw_vehicles(spark, root), vins)
    options = vehicle_src.option_columns(raw)
    typed = vehicle_src.typed_vehicles(raw).select("vin", "engine_size", "engine_hp", "veh_type", "assemb_year", "ins_date")
    vehicles = typed.join(vehicle_src.dedupe_vehicles(raw).select("vin", *options), "vin")
    return wide.join(vehicles.hint("shuffle_hash"), "vin", "left").select(
        "vin",
        "calendar_day",
        "engine_size",
        "engine_hp",
        "veh_type",
        "assemb_year",
        "ins_date",
        *[name for name, *_ in feature_names()],
        F.col("label_1").alias("if_parts_replaced_in_w1"),
        F.col("label_2").alias("if_parts_replaced_in_w2"),
        *options,
    )


def vehicle_feature_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle, code and window: totals of the rolling window features over all computed days.

    The long table holds only non-empty cells, so `days` counts the days with at least one alert.
    """
    long = window_alert_features(spark, root)
    return long.groupBy("vin", "dtc", "window").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(f"f{i}").cast("double" if i in (5, 6) else "bigint").alias(f"s{i}") for i in range(1, 9)],
    )


def vehicle_label_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: any day with a replacement label, any day without one, and first build attributes.

    Marked days come from the replacements (at most 45 days per claim) and are counted against
    each vehicle's number of days, so the dense vehicle-day grid is never built for this rollup.
    """
    svc = service_days(spark, root).where(F.col("m") > 0).select("vin", "m")
    marks = lookback_marks(replacement_days(spark, root)).join(svc, "vin").where(F.col("calendar_day") < F.col("m"))
    marked = marks.groupBy("vin").agg(
        F.sum("label_1").alias("_n1"), F.sum("label_2").alias("_n2")
    )
    per_vin = svc.join(marked, "vin", "left").select(
        "vin",
        F.when(F.col("_n1") > 0, 1).otherwise(0).alias("any_1"),
        F.when(F.col("_n2") > 0, 1).otherwise(0).alias("any_2"),
        F.when(F.coalesce(F.col("_n1"), F.lit(0)) < F.col("m"), 1).otherwise(0).alias("zero_1"),
        F.when(F.coalesce(F.col("_n2"), F.lit(0)) < F.col("m"), 1).otherwise(0).alias("zero_2"),
    )
    first = vehicle_src.dedupe_vehicles(vehicle_src.raw_vehicles(spark, root)).select("vin", "engine_size", "veh_type")
    return per_vin.join(first, "vin", "left").select(
        "vin",
        "engine_size",
        "veh_type",
        *[F.col(c).cast("int").alias(c) for c in ("any_1", "any_2", "zero_1", "zero_2")],
    )
