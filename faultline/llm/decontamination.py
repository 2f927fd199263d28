"""Benchmark items inside training documents, by MinHash containment search.

A short item hardly resembles a long document that holds it, so signatures of whole documents can't find
it. Instead each item keeps the minima of its own shingle hashes, and a document that contains the item
contains nearly all of these. Items are partitioned by size, which sets how many minima they keep.
Documents that hold enough of them are checked on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 1_000_000


def with_shingles(rows: DataFrame, text: str, into: str) -> DataFrame:
    """`rows` with an array of hashes, one for each run of five words of the lower-cased text.

    A text of one to four words has one shingle, all of it. Null and blank texts have none.
    """
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD), F.lit(0))

    def windows(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))

    # As the variable of a function over a one-element array, the words are found once, not for each shingle.
    return rows.withColumn(into, F.flatten(F.transform(F.array(words), lambda words: F.when(F.size(words) > 0, windows(words)))))


def item_sketches(items: DataFrame) -> DataFrame:
    """Per item its shingles, their number, and a sketch: the smallest 16 hashes, 4 more per doubling beyond 16.

    Items whose sketch holds all their shingles are searched exactly.
    """
    return items.withColumn("n_shingles", F.size("shingles")).withColumn("size_class", F.greatest(F.ceil(F.log2("n_shingles")), F.lit(4)).cast("int")).withColumn(
        "sketch", F.slice(F.array_sort("shingles"), F.lit(1), F.col("size_class") * 4)
    )


def _lookup(table: DataFrame, rows: int) -> DataFrame:
    """`table`, broadcast if it is known to be small; else the join shuffles both sides."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains: doc_id, item_id, n_shingles, n_found.

    An item counts as contained if the document holds at least `containment` of its distinct five-word
    shingles, anywhere in the text and in any case. A quarter of the sketch makes a candidate, so a
    contained item is missed with a chance below one in a million. Rows that share a key are one
    document, null keys too; null and blank texts contain nothing. Other columns are ignored.
    """
    items = with_shingles(benchmark.select(F.col("item_id"), F.col("text").alias("text")), "text", "shingles").where("size(shingles) > 0")
    items = item_sketches(items.select("item_id", F.array_distinct("shingles").alias("shingles"))).persist()
    sketched, listed = items.agg(F.sum(F.size("sketch")), F.sum("n_shingles")).first()
    sketch = items.select("item_id", F.size("sketch").alias("n_sketch"), F.explode("sketch").alias("hash"))
    full = items.select("item_id", "n_shingles", F.explode("shingles").alias("hash"))

    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    in_docs = lambda rows: with_shingles(rows, "text", "shingles").select("doc_id", F.explode("shingles").alias("hash"))
    candidates = (
        in_docs(texts)
        .join(_lookup(sketch, sketched or 0), "hash")
        .groupBy("doc_id", "item_id", "n_sketch")
        .agg(F.countDistinct("hash").alias("n_found"))
        .where("4 * n_found >= n_sketch")
    )
    suspects = candidates.select(F.col("doc_id").alias("suspect")).distinct()
    return (
        in_docs(texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi"))
        .join(_lookup(full, listed or 0), "hash")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.countDistinct("hash").alias("n_found"))
        .where(F.col("n_found") >= F.lit(containment) * F.col("n_shingles"))
        .select("doc_id", "item_id", F.col("n_shingles").cast("long").alias("n_shingles"), "n_found")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the documents that contain a benchmark item."""
    found = contaminated(docs, benchmark, key=key, text=text).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col(key).eqNullSafe(F.col("_found")), "left_anti")
