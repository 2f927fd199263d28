"""The eight fault feeds: cleaning rules, reject reasons and the typed alert table.

The feeds arrive stacked in one table with a `dtc` column. An alert is usable when its row id is
present, message id, time, status and vehicle id are not missing (NULL, '' or 'NA'), the vehicle id
has at least 17 characters and the time parses with the pattern of its feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.constants import MINUTE_FEED, MINUTE_PATTERN, SECOND_PATTERN, VIN_LENGTH
from faultline.functions.text import missing, parse_decimal
from faultline.functions.times import parse_fault_time
from faultline.sources.tables import read_table

TYPED_COLUMNS = ["vin", "dtc", "row_id", "message_id", "ts", "status", "road_speed"]
TYPED_SCHEMA = (
    "vin string, dtc string, row_id bigint, message_id string, ts timestamp, status string, road_speed double"
)


def raw_faults(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fault_events")


def feed_patterns(spark: SparkSession, root: str) -> dict[str, str]:
    """Time pattern per feed from the fixed eight-row code list.

    Second-precision feeds also accept a fractional-second part, as the feeds write one.
    """
    rows = read_table(spark, root, "dtc_codes").select("dtc", "time_format").collect()
    patterns = {}
    for r in rows:
        fmt = r["time_format"]
        patterns[r["dtc"]] = SECOND_PATTERN if fmt.endswith("ss") else fmt
    return patterns or {MINUTE_FEED: MINUTE_PATTERN}


def reject_reason(raw: DataFrame, patterns: dict[str, str] | None = None, exact_length: bool = False) -> Column:
    """The first failing check of a raw fault row, or NULL when the row passes.

    Cleaning keeps ids of 17 or more characters; the audit (`exact_length`) demands exactly 17.
    """
    length_bad = (F.length("vin") != VIN_LENGTH) if exact_length else (F.length("vin") < VIN_LENGTH)
    ts = parse_fault_time("dtc", "fault_date_time", patterns)
    return (
        F.when(F.col("row_id").isNull(), F.lit("row_id"))
        .when(missing("message_id"), F.lit("message_id"))
        .when(missing("fault_date_time"), F.lit("fault_date_time"))
        .when(missing("fault_status"), F.lit("fault_status"))
        .when(missing("vin"), F.lit("vin"))
        .when(length_bad, F.lit("vin_length"))
        .when(ts.isNull(), F.lit("bad_time"))
    )


def typed_projection(patterns: dict[str, str] | None = None) -> list[Column]:
    return [
        F.col("vin"),
        F.col("dtc"),
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("message_id"),
        parse_fault_time("dtc", "fault_date_time", patterns).alias("ts"),
        F.col("fault_status").alias("status"),
        parse_decimal("road_speed_mph").alias("road_speed"),
    ]


def clean_faults(raw: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Typed, usable alerts; repeated rows stay repeated."""
    checks = (
        F.col("row_id").isNotNull()
        & ~missing("message_id")
        & ~missing("fault_date_time")
        & ~missing("fault_status")
        & ~missing("vin")
        & (F.length("vin") >= VIN_LENGTH)
    )
    return raw.where(checks).select(*typed_projection(patterns)).where(F.col("ts").isNotNull())


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed alerts of all feeds."""
    return clean_faults(raw_faults(spark, root), feed_patterns(spark, root))
