"""Source mixing by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target. Serving documents by finish
time takes from every source in proportion to its target; the mix ends where its word budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import stable

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, epochs: int = 2, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source, the words that the mix should take: columns source, source_size, target.

    Sources in code point order, null last, weigh `weights` in turn. They divide `share` times all words
    by weight; no source gets more than `epochs` times its own words, and what it can't use goes to the
    others by weight. In the solution every target is min(limit, level * weight): going through the
    sources by limit / weight, the level is fixed by the first source that stays under its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(epochs))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = lambda c: F.sum(c).over(by_limit) - F.col(c)
    levels = (
        sources.withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("budget") - before("limit")) / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, share: float = 1.5, epochs: int = 2, seed: int = 17, slots: int = 4096, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row of `docs`: doc_id, source, size, source_size, target, copies, taken, finish.

    `copies` (0 to `epochs`) says how often the mix takes the document, `taken` the words that makes, and
    `finish` the virtual time of its first copy, by which a mix is to be sorted. Documents are taken
    whole. The shuffle is a hash of the key, so reruns agree. Queues are cut into `slots` pieces by that
    hash, and only piece totals are summed in order, so that no task holds a whole source. Null keys and
    repeated rows are documents of their own; null sources are one source; documents without words count
    nothing and are taken with their neighbours. Columns of `docs` other than the three named are ignored.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(key))
    sized = stable(
        docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), shuffled.alias("turn"))
        .withColumn("slot", F.pmod(F.shiftright("turn", 40), F.lit(slots)).cast("int"))
    )
    targets = source_targets(sized, share, epochs)
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")).withColumn("before", F.sum("slot_size").over(so_far) - F.col("slot_size"))
    pieces = pieces.withColumnsRenamed({"source": "piece_source", "slot": "piece_slot"}).drop("slot_size")
    targets = targets.withColumnRenamed("source", "target_source")
    in_slot = Window.partitionBy("source", "slot").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = stable(
        sized.withColumn("end", F.sum("size").over(in_slot))
        .join(pieces, F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("slot") == F.col("piece_slot")))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("end", F.col("end") + F.col("before"))
        .select("doc_id", "source", "turn", "size", "source_size", "target", "end")
    )

    def finish(epoch: int) -> Column:
        return F.when(F.col("target") > 0, (F.col("end") + F.col("source_size") * epoch) / F.col("target"))

    copies = queued.select("turn", "size", "target", F.explode(F.array(*[finish(i) for i in range(epochs)])).alias("finish")).where("finish IS NOT NULL")
    cut = _cut_time(copies, targets.agg(F.sum("target")).first()[0] or 0.0)
    taken = sum((F.when(finish(i) <= cut, 1).otherwise(0) for i in range(epochs)), F.lit(0))
    return queued.withColumn("copies", taken).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), finish(0).alias("finish")
    )


def _cut_time(copies: DataFrame, budget: float, ticks: int = 1 << 12) -> float:
    """The finish time at which the copies served so far use up the budget.

    Time is first cut into ticks, whose totals are few; only the tick in which the budget ends is sorted.
    """
    ticked = copies.withColumn("tick", F.least(F.floor(F.col("finish") * ticks), F.lit(4 * ticks)).cast("long"))
    in_order = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ticked.groupBy("tick").agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
    totals = totals.withColumn("served", F.sum("words").over(in_order)).withColumn("before", F.lag("last").over(in_order.rowsBetween(-1, -1)))
    full = totals.where(F.col("served") > budget).orderBy("tick").first()
    if full is None:
        return float("inf")
    in_order = Window.orderBy("finish", "turn", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ticked.where(F.col("tick") == full.tick)
        .withColumn("served", F.sum("size").over(in_order) + (full.served - full.words))
        .where(F.col("served") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return last if last is not None else (full.before or 0.0)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with the columns of `docs`; one that is taken twice is there twice.

    Takes the settings of `mix`. Rows that agree in key, source and number of words are taken alike.
    """
    key, text, source = (F.col(settings.get(name, default)) for name, default in (("key", "doc_id"), ("text", "text"), ("source", "source")))
    plan = mix(docs, **settings).groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
    plan = plan.toDF("_id", "_source", "_size", "_copies")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), key.alias("id"), source.alias("source"), word_count(text).alias("size"))
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return rows.join(plan, same).select("doc", F.explode(F.sequence(F.lit(1), "_copies"))).select("doc.*")
