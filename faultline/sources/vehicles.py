"""The vehicle master: deduplication, typing, build options and service-day bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import MAX_CALENDAR_DAYS
from faultline.functions.text import blank_to_null, parse_decimal
from faultline.functions.times import days_before, parse_service_date
from faultline.sources.tables import read_table

OPTION_PREFIX = "kola_"


def raw_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicle_population")


def option_columns(df: DataFrame) -> list[str]:
    """The build-option columns, in table order."""
    return [c for c in df.columns if c.lower().startswith(OPTION_PREFIX)]


def dedupe_vehicles(raw: DataFrame) -> DataFrame:
    """One row per vin text: smallest parsed in-service date (NULL last), then smallest date text.

    A vin appears at most a few times, so the per-vin window stays small whatever the fleet size.
    """
    order = [
        parse_service_date("ins_date").asc_nulls_last(),
        F.col("ins_date").asc_nulls_last(),
        F.col("chassis_id").asc_nulls_last(),
    ]
    w = Window.partitionBy("vin").orderBy(*order)
    return raw.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def options_map(df: DataFrame) -> Column:
    """Map of option name to value, leaving out NULL and '' cells."""
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in option_columns(df)])
    kept = F.filter(entries, lambda e: e["v"].isNotNull() & (e["v"] != ""))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def typed_vehicles(raw: DataFrame) -> DataFrame:
    """Typed vehicle rows, one per vin, with parsed dates, engine data and the options map."""
    v = dedupe_vehicles(raw)
    return v.select(
        "vin",
        "chassis_id",
        blank_to_null("engine_size").alias("engine_size"),
        parse_decimal("engine_hp").alias("engine_hp"),
        blank_to_null("veh_type").alias("veh_type"),
        F.year(F.try_to_date("veh_assemb_date", "yyyy-MM-dd")).alias("assemb_year"),
        parse_service_date("ins_date").alias("ins_date"),
        options_map(v).alias("options"),
    )


def service_days(raw: DataFrame) -> DataFrame:
    """Per distinct vin: in-service date (smallest parsable over its rows) and day count m.

    m = days from the in-service date to the reference date, clamped to 0..2557; 2557 when no row
    has a parsable date. Calendar days of the vehicle are 0..m-1. The vehicles are dealt over all tasks,
    however few bytes they take, since each may expand to thousands of days.
    """
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_vin = raw.select("vin", "ins_date").repartition(parts, "vin").groupBy("vin").agg(F.min(parse_service_date("ins_date")).alias("ins_date"))
    m = F.when(F.col("ins_date").isNull(), F.lit(MAX_CALENDAR_DAYS)).otherwise(
        F.least(F.greatest(days_before("ins_date"), F.lit(0)), F.lit(MAX_CALENDAR_DAYS))
    )
    return per_vin.select("vin", "ins_date", m.cast("int").alias("m"))


def options_long(vehicles: DataFrame) -> DataFrame:
    """Unpivot the option columns to (vin, option, value); '' and NULL cells become NULL."""
    cols = option_columns(vehicles)
    long = vehicles.select("vin", *cols).unpivot("vin", cols, "option", "value")
    return long.select("vin", "option", blank_to_null("value").alias("value"))
