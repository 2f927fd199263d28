"""Pairs of short texts within a small edit distance, found without comparing all pairs.

Two texts at most `distance` edits apart have a text in common that each reaches by deleting at most
`distance` characters. Both sides list these shorter texts, meet on them, and are then compared exactly.
A common start, as vehicle ids of one maker have, makes no frequent key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(text: Column, distance: int) -> Column:
    """Every text left after deleting at most `distance` characters of `text`."""

    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = level = F.array(text)
    for _ in range(distance):
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        found = F.concat(found, level)
    return found


def near_pairs(left: DataFrame, right: DataFrame, distance: int = 2) -> DataFrame:
    """(left_id, right_id, distance) of all pairs at most `distance` edits apart.

    Both sides have columns `id`, unique, and `text`. Left texts that are too long for any match are not
    expanded, so stray long texts on that side do no harm. Spark expects no more keys than texts, though an id of
    17 characters has 154, so the hint keeps it from broadcasting them.
    """
    longest = right.agg(F.max(F.length("text")).alias("longest"))
    fitting = left.crossJoin(F.broadcast(longest)).where(F.length("text") <= F.col("longest") + distance)

    def keyed(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("id").alias(f"{name}_id"), F.col("text").alias(f"{name}_text"), F.explode(deletions(F.col("text"), distance)).alias("key")).withColumn("key", F.xxhash64("key"))

    met = keyed(fitting, "left").join(keyed(right, "right").hint("merge"), "key")
    compared = met.withColumn("distance", F.levenshtein("left_text", "right_text", distance)).where("distance >= 0")
    return compared.select("left_id", "right_id", "distance").distinct()
