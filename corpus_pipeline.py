"""Turns the documents table into a training corpus, stage by stage.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read again as
the documents of the next one, so a failed run can go on from the last stage that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from faultline.llm.jobs import read
from faultline.session import scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = quality_rules.rule_ledger(docs, into="_ledger")
    return ledger.where(quality_rules.passes("_ledger.failed_rules")).drop("_ledger")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return mixing.mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return sharding.assign_shards(docs).drop("hops")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus of the documents table. Stages are written to a new folder of the checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
