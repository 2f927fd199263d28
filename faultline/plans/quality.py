"""Data-quality and monitoring jobs over the raw feeds: rejects, copies, late arrivals, vehicle ids,
daily alert volume and approximate fleet-wide trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import ACTIVE
from faultline.functions.text import missing
from faultline.functions.vin import vin_key, vin_norm, vin_repaired, vin_valid
from faultline.operators.near_texts import near_pairs
from faultline.session import stored
from faultline.sources import claims as claim_src
from faultline.sources import faults as fault_src
from faultline.sources import vehicles as vehicle_src
from faultline.sources.ledger import read_ledger

# Row-id block size of the out-of-order scan: each task orders at most one block of a feed.
ARRIVAL_BLOCK = 1 << 16


def fault_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (dtc, first failing check), 'ok' for rows passing every check."""
    raw = fault_src.raw_faults(spark, root)
    reason = fault_src.reject_reason(raw, fault_src.feed_patterns(spark, root), exact_length=True)
    return raw.select("dtc", F.coalesce(reason, F.lit("ok")).alias("reason")).groupBy("dtc", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )


def fault_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Row contents that occur more than once in the fault feeds, with their number of copies.

    Nearly all rows occur once. So the rows' hashes are counted first, and only rows whose hash repeats are
    compared whole. Partial aggregation collapses copies inside each task before the shuffle, so a row repeated
    very often costs no more than one repeated twice.
    """
    raw = fault_src.raw_faults(spark, root)
    content = F.xxhash64(*raw.columns).alias("content")
    repeated = stored(raw.select(content).groupBy("content").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("content"), "repeated-rows")
    likely = raw.select("*", content).join(repeated, "content", "left_semi")
    g = likely.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("dtc", "row_id", "vin", "fault_date_time", "copies")


def late_fault_arrivals(spark: SparkSession, root: str, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Per feed: cleaned alerts, alerts that arrive after a later-timed alert, and the largest delay.

    The running maximum of ts in row-id order is computed in two levels: inside row-id blocks, and
    across blocks from the block maxima (one row per block), so no task holds a whole feed.
    """
    a = fault_src.alerts(spark, root).select("dtc", "row_id", "ts").withColumn(
        "_blk", F.floor(F.col("row_id") / F.lit(block))
    )
    blocks = a.groupBy("dtc", "_blk").agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy("dtc").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("dtc", "_blk", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("dtc", "_blk").orderBy("row_id").rangeBetween(Window.unboundedPreceding, -1)
    local = a.withColumn("_prev", F.max("ts").over(inside))
    j = local.join(carry, ["dtc", "_blk"], "left")
    prev = F.greatest(F.col("_prev"), F.col("_carry"))
    late = F.coalesce(prev > F.col("ts"), F.lit(False))
    delay = F.floor((F.unix_timestamp(prev) - F.unix_timestamp("ts")) / F.lit(86400.0))
    return j.groupBy("dtc").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(late).alias("late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def vin_lookup_by_prefix(spark: SparkSession, root: str, prefix: str = "ZR9") -> DataFrame:
    """All fault and claim rows of vehicles whose raw id starts with `prefix` (case-sensitive)."""
    faults = fault_src.raw_faults(spark, root).where(F.col("vin").startswith(prefix))
    claims = claim_src.raw_claims(spark, root).where(F.col("vin").startswith(prefix))
    f = faults.groupBy("vin").agg(F.count(F.lit(1)).alias("rows"), F.min("fault_date_time").alias("first_text"))
    c = claims.groupBy("vin").agg(F.count(F.lit(1)).alias("rows"), F.min("claim_reg_date").alias("first_text"))
    return f.select(F.lit("fault").alias("source"), "*").unionByName(c.select(F.lit("claim").alias("source"), "*"))


def _all_vins(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        fault_src.raw_faults(spark, root).select("vin"),
        claim_src.raw_claims(spark, root).select("vin"),
        vehicle_src.raw_vehicles(spark, root).select("vin"),
        read_ledger(spark, root).select("vin"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("vin").isNotNull()).distinct()


def vin_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every raw vehicle id of any table, its normal form, validity and repaired form."""
    return _all_vins(spark, root).select(
        "vin", vin_norm("vin").alias("norm"), vin_valid("vin").alias("valid"), vin_repaired("vin").alias("repaired")
    )


def cross_table_vin_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Valid normalised vehicle ids and where they appear: master data, faults, claims."""
    master = vehicle_src.raw_vehicles(spark, root).select(vin_key("vin").alias("key")).where("key IS NOT NULL").distinct()
    faults = (
        fault_src.raw_faults(spark, root)
        .select(vin_key("vin").alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("faults"))
    )
    claims = (
        claim_src.raw_claims(spark, root)
        .select(vin_key("vin").alias("key"), "claim_job_id")
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.countDistinct("claim_job_id").alias("claims"))
    )
    j = master.withColumn("_m", F.lit(True)).join(faults, "key", "full_outer").join(claims, "key", "full_outer")
    return j.select(
        F.col("key").alias("vin"),
        F.coalesce(F.col("_m"), F.lit(False)).alias("in_master"),
        F.col("faults").isNotNull().alias("in_faults"),
        F.col("claims").isNotNull().alias("in_claims"),
        F.coalesce(F.col("faults"), F.lit(0)).cast("bigint").alias("faults"),
        F.coalesce(F.col("claims"), F.lit(0)).cast("bigint").alias("claims"),
    )


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily alert volume per vehicle, code and status."""
    a = fault_src.alerts(spark, root)
    return a.groupBy("vin", "dtc", F.to_date("ts").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("road_speed") == 0).alias("zero_speed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def approx_vehicles_per_code_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles and alerts per code and month.

    Alerts are counted per vehicle first, which leaves one row per vehicle to count. That costs no more
    than an estimate would save, so the numbers are exact at every size.
    """
    a = fault_src.alerts(spark, root).select("dtc", F.trunc("ts", "month").alias("month"), "vin")
    per_vehicle = a.groupBy("dtc", "month", "vin").agg(F.count(F.lit(1)).alias("alerts"))
    return per_vehicle.groupBy("dtc", "month").agg(F.count("vin").alias("vehicles"), F.sum("alerts").alias("alerts"))


def vehicle_id_repair_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts per repaired vehicle id and code, merging ids that differ by a trailing ' 1'."""
    a = fault_src.alerts(spark, root).select(
        vin_repaired("vin").alias("_rep"), F.col("vin").alias("_raw"), "dtc", "status"
    ).where(F.col("_rep").isNotNull())
    g = a.groupBy("_rep", "dtc").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("status") == ACTIVE).alias("active"),
        F.countDistinct("_raw").alias("raw_ids"),
    )
    return g.select(F.col("_rep").alias("vin"), "dtc", "alerts", "active", "raw_ids")



def vehicle_id_matching(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """The vehicle meant by each id in alerts and claims that the population lacks.

    Ids are compared without spaces at either end and without regard to the case of a-z. distance is the
    smallest number of edits to any population id, NULL above `max_distance`; vin is given only if a single
    vehicle is that close. alerts and claims tell how many rows a repair would save.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"

    def compared(c: str) -> Column:
        return F.translate(F.trim(F.col(c)), letters, letters.upper()).alias("text")

    known = vehicle_src.raw_vehicles(spark, root).select("vin").distinct()
    alerts = fault_src.raw_faults(spark, root).where(~missing("vin")).groupBy("vin").agg(F.count(F.lit(1)).alias("alerts"))
    claims = claim_src.raw_claims(spark, root).where(~missing("vin")).groupBy("vin").agg(F.countDistinct("claim_job_id").alias("claims"))
    unknown = alerts.join(claims, "vin", "full_outer").join(known, "vin", "left_anti")

    pairs = near_pairs(unknown.select(F.col("vin").alias("id"), compared("vin")), known.select(F.col("vin").alias("id"), compared("vin")), max_distance)
    by_distance = pairs.groupBy("left_id", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("right_id").alias("match"))
    closest = by_distance.groupBy(F.col("left_id").alias("vin")).agg(F.min(F.struct("distance", "candidates", "match")).alias("best"))
    return unknown.join(closest, "vin", "left").select(
        F.col("vin").alias("raw_vin"),
        F.when(F.col("best.candidates") == 1, F.col("best.match")).alias("vin"),
        F.col("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
    )
