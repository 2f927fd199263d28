"""The job-progress ledger: one row per vin text with computed days and state NF / UP / FN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.tables import read_table

NOT_STARTED, UNDER_PROCESS, FINISHED = "NF", "UP", "FN"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "progress_ledger").select(
        "vin", F.col("total_rows").cast("int").alias("total_rows"), "calculation"
    )
