"""Which alerts, fault sequences and builds go along with part replacements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import ACTIVE, INTERMITTENT, REFERENCE_DATE_TEXT
from faultline.plans import features
from faultline.sources import claims as claim_src
from faultline.sources import faults as fault_src
from faultline.sources import vehicles as vehicle_src
from faultline.sources.tables import read_table


def alerts_around_replacement(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per part replacement and code, the alerts in the `days` days before and after the day it was registered.

    lead_days is how long before the replacement the first of these alerts came, NULL if there was none.
    Alerts are counted per vehicle and day first, and each replacement asks for its own days only, so a
    vehicle with very many alerts and claims stays cheap.
    """
    replaced = claim_src.replacements(claim_src.raw_claims(spark, root)).select("claim_job_id", "claim_type", "vin", "reg_date")
    alerts = fault_src.alerts(spark, root).where(F.col("status").isin(ACTIVE, INTERMITTENT))
    daily = alerts.groupBy("vin", "dtc", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))

    offsets = replaced.select("claim_job_id", "vin", "reg_date", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("offset")).where("offset <> 0")
    near = offsets.withColumn("day", F.date_add("reg_date", F.col("offset"))).join(daily, ["vin", "day"])
    counted = near.groupBy("claim_job_id", "dtc").agg(
        F.sum(F.when(F.col("offset") < 0, F.col("alerts"))).alias("before"),
        F.sum(F.when(F.col("offset") > 0, F.col("alerts"))).alias("after"),
        F.max(F.when(F.col("offset") < 0, -F.col("offset"))).alias("lead_days"),
    )
    codes = [F.lit(row["dtc"]) for row in read_table(spark, root, "dtc_codes").select("dtc").collect()]
    every_code = replaced.withColumn("dtc", F.explode(F.array(*codes).cast("array<string>")))
    return every_code.join(counted, ["claim_job_id", "dtc"], "left").select(
        "claim_job_id",
        "dtc",
        "claim_type",
        "vin",
        "reg_date",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("alerts_before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("alerts_after"),
        F.col("lead_days").cast("int"),
    )


def build_option_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per value of every build option, how many of its vehicles had active alerts and part replacements.

    A lift is the share among these vehicles divided by the share in the whole fleet, NULL if the fleet has
    none. NULL and '' are one value, written ''.
    """
    vehicles = vehicle_src.dedupe_vehicles(vehicle_src.raw_vehicles(spark, root))
    alerting = fault_src.alerts(spark, root).where(F.col("status") == ACTIVE).select("vin").distinct().withColumn("_alerting", F.lit(1))
    replaced = claim_src.distinct_claims(claim_src.raw_claims(spark, root)).where("part_repl").select("vin").distinct().withColumn("_replaced", F.lit(1))
    marked = vehicles.join(alerting, "vin", "left").join(replaced, "vin", "left")

    # The marks are set before the options become rows, which then only have to be counted.
    options = vehicle_src.option_columns(vehicles)
    cells = marked.select("_alerting", "_replaced", *options).unpivot(["_alerting", "_replaced"], options, "option", "value")
    counts = cells.groupBy("option", F.coalesce("value", F.lit("")).alias("value")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("_alerting").alias("alerting"), F.count("_replaced").alias("replaced")
    )
    fleet = Window.partitionBy("option")

    def lift(name: str, alias: str) -> Column:
        return F.try_divide(F.col(name) / F.col("vehicles"), F.sum(name).over(fleet) / F.sum("vehicles").over(fleet)).alias(alias)

    return counts.select("*", lift("alerting", "alert_lift"), lift("replaced", "replaced_lift"))


def part_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long parts last: per claim type, origin and age, the share of parts still in use after it.

    Every vehicle in service has one factory part per claim type, fitted on its in-service date. A replacement
    ends the part in use and fits a new one; several on one day count as one. Parts still in use on the reference
    date count as at risk up to their age then (Kaplan-Meier). Parts are counted by age before ages are ordered.
    """
    last = F.lit(REFERENCE_DATE_TEXT).cast("date")
    claims = claim_src.raw_claims(spark, root)
    vehicles = features.service_days(spark, root).where(F.col("ins_date") <= last).select("vin", "ins_date")
    factory = vehicles.crossJoin(F.broadcast(claims.select("claim_type").distinct())).select("vin", "claim_type", F.col("ins_date").alias("fitted"), F.lit("factory").alias("origin"))
    dates = claim_src.replacements(claims).select("vin", "claim_type", "reg_date").distinct()
    later = dates.join(vehicles, "vin").where((F.col("reg_date") > F.col("ins_date")) & (F.col("reg_date") <= last))
    parts = factory.union(later.select("vin", "claim_type", "reg_date", F.lit("replacement")))

    ended = F.lead("fitted").over(Window.partitionBy("vin", "claim_type").orderBy("fitted"))
    ages = parts.withColumn("ended", ended).groupBy("claim_type", "origin", F.date_diff(F.coalesce("ended", last), "fitted").alias("age"))
    ages = ages.agg(F.count("*").alias("parts"), F.count("ended").alias("replaced"))
    group = Window.partitionBy("claim_type", "origin")
    at_risk = ages.withColumn("at_risk", F.sum("parts").over(group.orderBy(F.desc("age")))).where("replaced > 0")
    survival = F.product(1 - F.col("replaced") / F.col("at_risk")).over(group.orderBy("age"))
    return at_risk.select("claim_type", "origin", "age", "at_risk", "replaced", survival.alias("survival"))


def fault_sequences_before_replacement(spark: SparkSession, root: str, days: int = 30, share: float = 0.01) -> DataFrame:
    """Orders in which fault codes first appear in an episode, and how often a part replacement follows.

    An episode is a run of a vehicle's active alerts, each at most 24 hours after the one before. It holds a
    sequence if the first alerts of its codes have strictly rising times, and is followed if a replacement is
    registered 1 to `days` days after its last alert. Sequences held by less than `share` of the episodes are
    left out. lift compares the followed share with that of all episodes, NULL if no episode is followed.

    Alerts of one day are never more than 24 hours apart, so an episode can only end between days: alerts are
    counted down to days and codes first, which keeps vehicles with very many alerts cheap.
    """
    alerts = fault_src.alerts(spark, root).where(F.col("status") == ACTIVE)
    daily = alerts.groupBy("vin", F.unix_date(F.to_date("ts")).alias("day"), "dtc").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_day = Window.partitionBy("vin").orderBy("day")
    earlier = F.max("last").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    day_start = F.min("first").over(by_day.rangeBetween(0, 0))
    begins = earlier.isNull() | (day_start > earlier + F.expr("INTERVAL 24 HOURS"))
    marked = daily.withColumn("begins", F.when(begins, F.col("day"))).withColumn("episode", F.max("begins").over(by_day))

    firsts = marked.groupBy("vin", "episode", "dtc").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    place = F.dense_rank().over(Window.partitionBy("vin", "episode").orderBy("first"))
    episodes = firsts.withColumn("place", place).groupBy("vin", "episode").agg(
        F.sort_array(F.collect_list(F.struct("place", "dtc"))).alias("faults"), F.to_date(F.max("last")).alias("day")
    )
    replaced = claim_src.replacements(claim_src.raw_claims(spark, root)).select("vin", "reg_date").distinct()
    before = replaced.select("vin", F.explode(F.sequence(F.date_sub("reg_date", days), F.date_sub("reg_date", 1))).alias("day"))
    marks = before.distinct().withColumn("_followed", F.lit(1))
    # Equal episodes are counted before their sequences are listed.
    patterns = episodes.join(marks, ["vin", "day"], "left").groupBy("faults").agg(
        F.count(F.lit(1)).alias("episodes"), F.count("_followed").alias("followed")
    )

    none = F.expr("array(named_struct('place', 0, 'codes', cast(array() AS array<string>)))")

    def extend(held: Column, fault: Column) -> Column:
        open_ones = F.filter(held, lambda s: s["place"] < fault["place"])
        return F.concat(held, F.transform(open_ones, lambda s: F.struct(fault["place"].alias("place"), F.concat(s["codes"], F.array(fault["dtc"])).alias("codes"))))

    held = patterns.select(F.explode(F.aggregate("faults", none, extend)["codes"]).alias("listed"), "episodes", "followed")
    counts = held.groupBy("listed").agg(F.sum("episodes").alias("episodes"), F.sum("followed").alias("followed"))
    # Every episode holds the empty sequence, whose counts are thus those of all episodes. The eight feeds
    # limit the number of sequences, whatever the number of alerts.
    everything = Window.partitionBy()
    counts = counts.withColumn("all_episodes", F.max("episodes").over(everything)).withColumn("all_followed", F.max("followed").over(everything))
    lift = F.try_divide(F.col("followed") / F.col("episodes"), F.col("all_followed") / F.col("all_episodes"))
    return counts.where((F.size("listed") > 0) & (F.col("episodes") >= F.lit(share) * F.col("all_episodes"))).select(
        F.array_join("listed", ">").alias("sequence"), F.size("listed").alias("codes"), "episodes", "followed", lift.alias("lift")
    )
