"""How many principal components of the build options separate vehicle clusters best."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.pairwise import blocked_cogroup, vectors_matrix
from faultline.plans.options import option_components, project
from faultline.session import stable

SEED = 42
# Coordinates that agree to this many digits are the same; their last digits depend on the order of sums.
DIGITS = 9


def pca_component_sweep(
    spark: SparkSession, root: str, components: Iterable[int] = range(6, 16), clusters: int = 10, starts: int = 3, block_rows: int = 2048
) -> DataFrame:
    """For each number of components: its share of the variance, and the silhouette of k-means clusters in them.

    The best of `starts` clusterings counts. Without more than `clusters` different vehicles the silhouette is
    NULL. `best` marks the highest silhouette, the fewest components if tied.
    """
    components = sorted(components)
    idx, variances, basis, mean = option_components(spark, root)
    missing = max(components[-1] - basis.shape[1], 0)
    basis = np.pad(basis, ((0, 0), (0, missing)))[:, : components[-1]]
    held = np.cumsum(np.pad(variances, (0, missing)))
    shares = {n: min(float(held[n - 1] / held[-1]), 1.0) if held[-1] > 0 else 1.0 for n in components}

    names = [f"pca_{i + 1}" for i in range(components[-1])]
    # Adding 0 turns -0 into 0.
    points = stable(project(idx, basis, mean).select("vin", *[(F.round(c, DIGITS) + F.lit(0.0)).alias(c) for c in names]))
    fitted, labelled = [], points
    for n in components:
        # More components never make different vehicles equal.
        if fitted or points.select(names[:n]).distinct().limit(clusters + 1).count() > clusters:
            data = VectorAssembler(inputCols=names[:n], outputCol="features").transform(points)
            fits = [KMeans(k=clusters, seed=SEED + start, predictionCol=f"cluster_{n}").fit(data) for start in range(starts)]
            best = min(fits, key=lambda model: model.summary.trainingCost)
            labelled = best.transform(VectorAssembler(inputCols=names[:n], outputCol="features").transform(labelled)).drop("features")
            fitted.append(n)

    scores = {}
    if fitted:
        rows = labelled.select("vin", F.array(*names).alias("x"), F.array(*[f"cluster_{n}" for n in fitted]).alias("labels"))
        scores = {row.n: row.silhouette for row in silhouettes(stable(rows), fitted, block_rows).collect()}
    top = min(scores, key=lambda n: (-scores[n], n)) if scores else None
    return spark.createDataFrame([(n, shares[n], scores.get(n), n == top) for n in components], "n int, variance double, silhouette double, best boolean")


def silhouettes(rows: DataFrame, lengths: list[int], block_rows: int = 2048) -> DataFrame:
    """(n, silhouette): the mean Euclidean silhouette of several clusterings, from one pass over all distances.

    `rows` has a vin, coordinates `x`, and in `labels` one cluster for each of `lengths`, which says how many of
    the coordinates that clustering uses. A vehicle alone in its cluster counts 0. The exact silhouette needs
    every pair of vehicles, so time grows with the square of their number; blocks bound the memory.
    """

    def sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        frames = []
        if len(left) and len(right):
            a, b = vectors_matrix(left["x"]), vectors_matrix(right["x"])
            own, other = np.stack(left["labels"].to_numpy()), np.stack(right["labels"].to_numpy())
            squares, used = np.zeros((len(a), len(b))), 0
            for i, n in enumerate(lengths):
                for used in range(used, n):
                    squares += (a[:, used, None] - b[None, :, used]) ** 2
                used = n
                found, member = np.unique(other[:, i], return_inverse=True)
                per_cluster = np.sqrt(squares) @ np.eye(len(found))[member]
                for j, cluster in enumerate(found):
                    frames.append(pd.DataFrame({"vin": left["vin"], "n": n, "own": own[:, i], "other": cluster, "distance": per_cluster[:, j]}))
        return pd.concat(frames) if frames else pd.DataFrame({"vin": [], "n": [], "own": [], "other": [], "distance": []})

    parts = blocked_cogroup(rows, rows, sums, "vin string, n int, own int, other int, distance double", block_rows)
    distances = parts.groupBy("n", "vin", "own", "other").agg(F.sum("distance").alias("distance"))
    pairs = F.arrays_zip(F.lit(lengths).alias("n"), F.col("labels").alias("other"))
    sizes = rows.select(F.inline(pairs)).groupBy("n", "other").agg(F.count(F.lit(1)).alias("size"))
    same = F.col("own") == F.col("other")
    per_vehicle = distances.join(F.broadcast(sizes), ["n", "other"]).groupBy("n", "vin").agg(
        F.max(F.when(same & (F.col("size") > 1), F.col("distance") / (F.col("size") - 1))).alias("inside"),
        F.min(F.when(~same, F.col("distance") / F.col("size"))).alias("nearest"),
    )
    score = F.try_divide(F.col("nearest") - F.col("inside"), F.greatest("nearest", "inside"))
    alone = F.col("inside").isNull() | F.col("nearest").isNull()
    return per_vehicle.groupBy("n").agg(F.avg(F.when(alone, 0.0).otherwise(F.coalesce(score, F.lit(0.0)))).alias("silhouette"))
