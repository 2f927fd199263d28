"""Warranty claims of the four part families: parsing and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.constants import REPLACEMENT_USD
from faultline.functions.text import parse_amount
from faultline.functions.times import days_before, parse_claim_date
from faultline.sources.tables import read_table


def raw_claims(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warranty_claims")


def parsed_claims(raw: DataFrame) -> DataFrame:
    """Every raw claim row with parsed date, payment, hours, replacement flag and claim day."""
    paid = parse_amount("tot_claim_payment_usd")
    return raw.select(
        "claim_job_id",
        "claim_type",
        "vin",
        parse_claim_date("claim_reg_date").alias("reg_date"),
        paid.alias("paid_usd"),
        parse_amount("tot_labor_hours").alias("labor_hours"),
        (paid > F.lit(REPLACEMENT_USD)).alias("part_repl"),
        "claim_reg_date",
        "tot_claim_payment_usd",
    ).withColumn("days_back", days_before("reg_date"))


def distinct_claims(raw: DataFrame) -> DataFrame:
    """One row per claim_job_id: exact repeats are one claim; differing rows keep the largest payment.

    Copies of one claim are few, so the per-id window is small.
    """
    p = parsed_claims(raw)
    w = Window.partitionBy("claim_job_id").orderBy(
        F.col("paid_usd").desc_nulls_last(),
        F.col("reg_date").asc_nulls_last(),
        F.col("vin").asc_nulls_last(),
        F.col("claim_type").asc_nulls_last(),
    )
    return p.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def replacements(raw: DataFrame) -> DataFrame:
    """Distinct claims that are part replacements (payment strictly above 1000 USD, date parsed)."""
    return distinct_claims(raw).where(F.col("part_repl") & F.col("reg_date").isNotNull())
