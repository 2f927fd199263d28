"""A ledger merge goes on from the stored ledger, and row positions don't depend on sampling."""

from pyspark.sql import functions as F

from faultline.operators.splits import global_position
from faultline.plans import ledger
from faultline.session import scratch_dir
from faultline.sources.tables import committed_versions


def test_positions_hold_without_exchange_reuse(spark):
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key"), F.col("id").alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = [row._before for row in global_position(rows, [F.col("key")]).orderBy("key").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == list(range(20_000))


def test_a_second_merge_starts_from_the_first(spark, sf0001):
    store = scratch_dir(spark, "merge")
    finished = ledger.read_ledger(spark, sf0001).withColumn("calculation", F.lit("FN")).withColumn("total_rows", F.lit(7))
    ledger.write_version(finished, store)
    merged = ledger.ledger_merge(spark, sf0001, store)
    assert len(committed_versions(spark, store)) == 2
    assert merged.join(finished.select("vin"), "vin").where("calculation <> 'FN' OR total_rows <> 7").isEmpty()
