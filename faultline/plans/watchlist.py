"""The probability that a vehicle needs a part replacement within 30 days, and how well it did in the past.

Time is cut into blocks of 30 days, counted back from the date of a forecast: block 0 holds the 30 days
before it, block -1 the 30 days that it speaks of. A model for that date learns from earlier dates, 1 to
`LESSONS` blocks back, whose 30 following days were over by then. Nothing later enters a probability.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import ACTIVE, REFERENCE_DATE, STUDY_START_TEXT
from faultline.operators.splits import global_position
from faultline.plans.features import service_days
from faultline.session import stable
from faultline.sources import claims as claim_src
from faultline.sources import faults as fault_src

BLOCK_DAYS = 30
LESSONS = 12
YEAR_OF_BLOCKS = 12
# Probabilities are rounded, since sums over many tasks differ in their last digits from run to run.
PROB_DIGITS = 6
FEATURES = ["alerts_30", "alerts_90", "alerts_year", "codes_90", "replaced_90", "replaced_before", "years"]


def _blocks(events: DataFrame, dates: DataFrame) -> DataFrame:
    """`events` (with a `day`) once for each forecast date, with the block that they fall into."""
    block = F.floor((F.date_diff("as_of", "day") - 1) / BLOCK_DAYS).cast("int")
    return events.crossJoin(F.broadcast(dates)).withColumn("back", block).where(F.col("back") >= -1)


def vehicle_histories(spark: SparkSession, root: str, as_of: list[datetime.date], lessons: int = LESSONS) -> DataFrame:
    """Per forecast date, vehicle and number of blocks back (0 to `lessons`): what was known then, and `replaced`.

    `replaced` tells whether a part was replaced in the 30 days that began at that point. `served` is false
    before the vehicle entered service. Alerts are counted by day first, then by block, so no task sees the
    single alerts of a vehicle.
    """
    dates = spark.createDataFrame([(d,) for d in as_of], "as_of date")
    alerts = fault_src.alerts(spark, root).where(F.col("status") == ACTIVE).groupBy("vin", "dtc", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))
    replaced = claim_src.replacements(claim_src.raw_claims(spark, root)).select("vin", F.col("reg_date").alias("day")).distinct()

    key = ["as_of", "vin", "back"]
    alert_blocks = _blocks(alerts, dates).where(F.col("back") < lessons + YEAR_OF_BLOCKS).groupBy(*key).agg(F.sum("alerts").alias("alerts"), F.collect_set("dtc").alias("codes"))
    part_blocks = _blocks(replaced, dates).groupBy(*key).agg(F.count(F.lit(1)).alias("parts"))
    vehicles = service_days(spark, root).select("vin", F.coalesce("ins_date", F.lit(STUDY_START_TEXT).cast("date")).alias("since"))
    points = vehicles.crossJoin(F.broadcast(dates)).withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(lessons)))).withColumn("asked", F.lit(True))
    events = alert_blocks.join(part_blocks, key, "full_outer").join(points, key, "full_outer")

    # A vehicle has one row for each block, so these windows stay small.
    by_block = Window.partitionBy("as_of", "vin").orderBy("back")

    def total(name: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(name).over(by_block.rangeBetween(first, last)), F.lit(0)).cast("double")

    codes = F.size(F.array_distinct(F.flatten(F.collect_list("codes").over(by_block.rangeBetween(0, 2)))))
    known = events.select(
        *key,
        "asked",
        "since",
        F.log1p(total("alerts", 0, 0)).alias("alerts_30"),
        F.log1p(total("alerts", 0, 2)).alias("alerts_90"),
        F.log1p(total("alerts", 0, YEAR_OF_BLOCKS - 1)).alias("alerts_year"),
        codes.cast("double").alias("codes_90"),
        total("parts", 0, 2).alias("replaced_90"),
        F.log1p(total("parts", 0, Window.unboundedFollowing)).alias("replaced_before"),
        (total("parts", -1, -1) > 0).cast("int").alias("replaced"),
    ).where("asked")
    days = F.date_diff(F.date_sub("as_of", F.col("back") * BLOCK_DAYS), "since")
    return known.select(*key, *FEATURES[:-1], (F.greatest(days, F.lit(0)) / 365.25).alias("years"), (days > 0).alias("served"), "replaced")


def replacement_probabilities(histories: DataFrame) -> DataFrame:
    """(as_of, vin, served, replaced, prob) at each forecast date, learned from the points before it.

    The model is a logistic regression, whose mean probability equals the share of replacements it learned from.
    """
    table = stable(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories).select("as_of", "vin", "back", "served", "replaced", *FEATURES, "features"))
    learner = LogisticRegression(labelCol="replaced", featuresCol="features", regParam=0.01, maxIter=50)
    forecasts = None
    for (as_of,) in table.select("as_of").distinct().orderBy("as_of").collect():
        part = table.where(F.col("as_of") == F.lit(as_of))
        lessons, now = part.where("back > 0 AND served"), part.where("back = 0")
        outcomes = [row.replaced for row in lessons.select("replaced").distinct().collect()]
        if len(outcomes) == 2:
            model = learner.fit(lessons)
            terms = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
            prob = F.round(1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept))))), PROB_DIGITS)
        else:
            prob = F.lit(float(outcomes[0]) if outcomes else 0.0)
        scored = now.select("as_of", "vin", "served", "replaced", prob.alias("prob"))
        forecasts = scored if forecasts is None else forecasts.union(scored)
    return forecasts if forecasts is not None else table.select("as_of", "vin", "served", "replaced", F.lit(0.0).alias("prob"))


def fleet_replacement_watchlist(spark: SparkSession, root: str, as_of: datetime.date = REFERENCE_DATE) -> DataFrame:
    """All vehicles by their probability of a part replacement in the 30 days from `as_of`, highest first.

    replaced_30 tells whether one came. It serves to judge the list and takes no part in it.
    """
    scored = replacement_probabilities(vehicle_histories(spark, root, [as_of]))
    ranked = global_position(scored, [F.desc("prob"), F.col("vin")])
    return ranked.select((F.col("_before") + 1).cast("int").alias("rank"), "vin", "prob", F.col("replaced").alias("replaced_30"))


def watchlist_backtest(spark: SparkSession, root: str, year: int = REFERENCE_DATE.year, one_in: int = 10) -> DataFrame:
    """For the first day of each month of `year`, how many replacements the first
    tenth (one vehicle in `one_in`, rounded up) of the list would have named.

    Only vehicles in service by then are counted. brier is the mean squared error of the probabilities.
    """
    months = [datetime.date(year, month, 1) for month in range(1, 13)]
    scored = replacement_probabilities(vehicle_histories(spark, root, months)).where("served")
    placed = global_position(scored, [F.col("as_of"), F.desc("prob"), F.col("vin")])
    sizes = placed.groupBy("as_of").agg(F.min("_before").alias("start"), F.count(F.lit(1)).alias("vehicles"))
    sizes = sizes.withColumn("watched", F.ceil(F.col("vehicles") / one_in))
    named = F.col("_before") - F.col("start") < F.col("watched")
    found = placed.join(F.broadcast(sizes.drop("vehicles")), "as_of").groupBy("as_of").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("replaced").alias("replaced"),
        F.max("watched").alias("watched"),
        F.sum(F.when(named, F.col("replaced")).otherwise(0)).alias("caught"),
        F.avg((F.col("prob") - F.col("replaced")) ** 2).alias("brier"),
    )
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("vehicles", "replaced", "watched", "caught")]
    return spark.createDataFrame([(m,) for m in months], "as_of date").join(found, "as_of", "left").select("as_of", *counts, "brier")
