"""The operators applied to whole tables. Each job takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import decontamination, exact_duplicates, mixing, near_duplicates, quality_classifier, quality_rules, ranked_search, repeated_passages, sharding, token_files, warc
from faultline.session import scratch_dir, stable


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hops")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(read(spark, root, "documents").select("doc_id", "text"))
    base = F.lit(quality_rules.mask(quality_rules.BASE_RULES)).cast("long")
    return ledger.select(
        "doc_id",
        *[f"ledger.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.col("ledger.failed_rules").bitwiseAND(base) != 0).alias("base_failed"),
        quality_rules.passes("ledger.failed_rules").alias("kept"),
        "ledger.failed_rules",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix takes each document, and its source's target."""
    return mixing.mix(read(spark, root, "documents"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), shingle_words=2)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that documents share with others."""
    return repeated_passages.repeated_passages(read(spark, root, "documents"))


def token_shards(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenizes all documents into compressed shards, and reads back where each one's ids lie.

    The vocabulary is byte_bpe_50k.json in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names.
    """
    path = scratch_dir(spark, "token-shards")
    token_files.write_shards(read(spark, root, "documents"), path, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_files.read_shards(spark, path)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages into web archives, and reads back what each record holds."""
    archives = stable(warc.write_archives(read(spark, root, "pages"), scratch_dir(spark, "archives")))
    return warc.read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from trees that never saw the held-out fifth of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scores = quality_classifier.quality_scores(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates.exact_duplicates(read(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
