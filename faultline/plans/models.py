"""Clustering of vehicles and replacement models, with Spark ML.

Sweeps and per-cluster or per-fold training loop over a handful of model settings on the driver;
every fit and every prediction is a distributed Spark ML job over the whole training table, which
is checkpointed first so that each fit rereads it instead of recomputing its lineage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.constants import DTC_CODES
from faultline.functions.hashing import md5_fold
from faultline.functions.text import parse_decimal
from faultline.operators.mixture import fit_mixture
from faultline.plans import features
from faultline.plans.options import vehicle_pca_coordinates
from faultline.plans.splits import alert_totals, population_vins, vehicle_sides
from faultline.session import cached, stable
from faultline.sources import vehicles as vehicle_src

SEED = 42
K_RANGE = range(2, 11)
CLUSTERS = 4
KMEANS_STARTS = 10

# Category level of NULL and '' build data in the clustering pipeline (ML attributes need a name).
MISSING_LEVEL = "(missing)"


def reduced_options(spark: SparkSession, root: str) -> DataFrame:
    """(vin, features) of the principal-component coordinates of the one-hot build options."""
    coords = vehicle_pca_coordinates(spark, root)
    names = [c for c in coords.columns if c != "vin"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(coords).select("vin", "features")


def _sweep(data: DataFrame, fit, k_values) -> list[tuple]:
    """(k, model, silhouette, cluster sizes) for each k; without more than k vehicles, all but k are None."""
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction", metricName="silhouette")
    n = data.count()
    rows = []
    for k in k_values:
        if k >= n:
            rows.append((k, None, None, None))
            continue
        model = fit(k)
        pred = cached(model.transform(data).select("features", "prediction"))
        sizes = {row.prediction: row["count"] for row in pred.groupBy("prediction").count().collect()}
        rows.append((k, model, float(evaluator.evaluate(pred)) if len(sizes) > 1 else 0.0, [sizes.get(j, 0) for j in range(k)]))
        pred.unpersist()
    return rows


def _best(rows: list[tuple]) -> int | None:
    best = None
    for k, _, sil, _ in rows:
        if sil is not None and (best is None or sil > best[1]):
            best = (k, sil)
    return best[0] if best else None


def kmeans_cluster_sweep(spark: SparkSession, root: str, k_values=K_RANGE, starts: int = KMEANS_STARTS) -> DataFrame:
    """K-means for k = 2..10 on reduced options: within-cluster cost, silhouette and the best k.

    Of `starts` fits per k, the one of lowest cost counts. The silhouette is Spark's (squared Euclidean
    distance); ties pick the smallest k. Without more than k vehicles, cost and silhouette are NULL.
    """
    data = stable(reduced_options(spark, root))

    def fit(k: int):
        fits = [KMeans(k=k, seed=SEED + start, featuresCol="features").fit(data) for start in range(starts)]
        return min(fits, key=lambda model: model.summary.trainingCost)

    rows = _sweep(data, fit, k_values)
    best = _best(rows)
    out = [(k, float(m.summary.trainingCost) if m else None, sil, k == best) for k, m, sil, _ in rows]
    return spark.createDataFrame(out, "k int, cost double, silhouette double, best boolean")


def gmm_cluster_sweep(spark: SparkSession, root: str, k_values=K_RANGE) -> DataFrame:
    """Gaussian mixtures for k = 2..10 on reduced options, scored by hard-label silhouette.

    Without more than k vehicles, all but k is NULL and `best` is false.
    """
    data = reduced_options(spark, root).select("vin", vector_to_array("features").alias("features"))
    # As many parts as there are cores: each adds up the moments of all components once a round.
    data = stable(data.repartition(spark.sparkContext.defaultParallelism, "vin"))
    rows = _sweep(data, lambda k: fit_mixture(data, k, SEED), k_values)
    best = _best(rows)
    out = [(k, m.log_likelihood if m else None, sil, k == best, sizes) for k, m, sil, sizes in rows]
    return spark.createDataFrame(out, "k int, log_likelihood double, silhouette double, best boolean, sizes array<int>")


def clustering_pipeline(option_cols: list[str], k: int = CLUSTERS) -> Pipeline:
    """Impute and scale engine power, one-hot encode build data, then k-means.

    Categories of a column that are unseen in training share one slot of their own.
    """
    cats = ["engine_size", "veh_type", *option_cols]
    idx = [f"{c}__i" for c in cats]
    vec = [f"{c}__v" for c in cats]
    return Pipeline(
        stages=[
            Imputer(inputCols=["engine_hp"], outputCols=["engine_hp_f"], strategy="mean"),
            VectorAssembler(inputCols=["engine_hp_f"], outputCol="num"),
            StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True),
            StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="keep"),
            VectorAssembler(inputCols=["num_s", *vec], outputCol="features"),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
        ]
    )


def vehicle_clusters(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """(vin, side, cluster): pipeline fitted on training vehicles, applied to all vehicles."""
    raw = vehicle_src.raw_vehicles(spark, root)
    v = vehicle_src.dedupe_vehicles(raw)
    option_cols = vehicle_src.option_columns(v)
    cats = ["engine_size", "veh_type", *option_cols]
    prepared = v.select(
        "vin",
        parse_decimal("engine_hp").alias("engine_hp"),
        *[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(MISSING_LEVEL)).otherwise(F.col(c)).alias(c) for c in cats],
    )
    sides = vehicle_sides(prepared.select("vin"))
    data = stable(prepared.join(sides, "vin"))
    model = clustering_pipeline(option_cols, k).fit(data.where("side = 'train'"))
    return model.transform(data).select("vin", "side", F.col("cluster").cast("int"))


def vehicle_clustering(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Every vehicle's cluster from a model fitted on training vehicles, with the cluster's size."""
    c = vehicle_clusters(spark, root, k)
    sizes = c.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return c.join(F.broadcast(sizes), "cluster").select("vin", "side", "cluster", "cluster_size")


def _daily_table(spark: SparkSession, root: str) -> DataFrame:
    return features.pivot_wide(features.window_alert_features(spark, root), features.replacement_labels(spark, root))


def _feature_cols() -> list[str]:
    return [c for c, _, _, _, _ in features.feature_names()]


def _fit_forest(forest: RandomForestClassifier, train: DataFrame) -> RandomForestClassificationModel:
    """The fitted forest without its training summary.

    The summary refers to the session, which can't be sent to tasks once any query in it was observed.
    """
    return forest.fit(train).copy()


def replacement_forest_per_cluster(spark: SparkSession, root: str, k: int = CLUSTERS, trees: int = 100, depth: int = 5) -> DataFrame:
    """Per vehicle cluster, two random forests predicting label_1 and label_2 from the 128 features.

    Trained on training vehicles of the cluster, applied to its test vehicles. A forest has `trees` trees
    of at most `depth` levels below the root. Without training vehicles in a cluster, p1 and p2 are NULL.
    """
    clusters = vehicle_clusters(spark, root, k)
    daily = _daily_table(spark, root).join(clusters, "vin")
    assembled = stable(VectorAssembler(inputCols=_feature_cols(), outputCol="features").transform(daily).select(
        "vin", "calendar_day", "side", "cluster", "features", "label_1", "label_2"
    ))
    out = None
    for (cluster,) in assembled.select("cluster").distinct().orderBy("cluster").collect():
        part = assembled.where(F.col("cluster") == cluster)
        train, test = part.where("side = 'train'"), part.where("side = 'test'")
        pred = test.select("vin", "calendar_day", "cluster", "label_1", "label_2", "features")
        has_train = train.limit(1).count() > 0
        for label, name in (("label_1", "p1"), ("label_2", "p2")):
            if has_train:
                rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth, seed=SEED)
                model = _fit_forest(rf, train)
                pred = model.transform(pred).select(
                    *[c for c in pred.columns], F.col("prediction").cast("int").alias(name)
                ).drop("rawPrediction", "probability")
            else:
                pred = pred.withColumn(name, F.lit(None).cast("int"))
        pred = pred.drop("features")
        out = pred if out is None else out.unionByName(pred)
    return out


def prediction_error_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of the two 0/1 replacement predictions per test vehicle."""
    p = replacement_forest_per_cluster(spark, root)
    err = ((F.col("label_1") - F.col("p1")) ** 2 + (F.col("label_2") - F.col("p2")) ** 2) / 2.0
    return p.groupBy("vin").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(err).alias("mse"),
        F.count_if(F.col("label_1") == 1).alias("positives"),
    )


def replacement_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 trees, depth 2) of next-30-day replacement from window-1 alert counts."""
    labels = features.forward_replacement_labels(spark, root).select("vin", "calendar_day", F.col("next_30").alias("label"))
    wide = features.pivot_wide(features.window_alert_features(spark, root), labels)
    cols = [f"f_{i}_{dtc}_w1" for dtc in DTC_CODES for i in (1, 2)]
    sides = vehicle_sides(population_vins(spark, root))
    data = wide.select("vin", "calendar_day", "label", *cols).join(sides, "vin")
    data = stable(VectorAssembler(inputCols=cols, outputCol="features").transform(data).select(
        "vin", "calendar_day", "side", "label", "features"
    ))
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100, maxDepth=2, seed=SEED)
    model = _fit_forest(rf, data.where("side = 'train'"))
    pred = model.transform(data.where("side = 'test'"))
    return pred.select(
        "vin",
        F.col("calendar_day").cast("int"),
        F.col("label").cast("int"),
        F.col("prediction").cast("int").alias("pred"),
        F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("prob"),
    )


def kfold_forest_regression(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Ten-fold random forest regression (50 trees) of a vehicle's replacement share from alert totals."""
    totals = alert_totals(spark, root).groupBy("vin").pivot("dtc", DTC_CODES).agg(F.first("x"))
    grid = features.vehicle_calendar_grid(spark, root)
    labels = features.lookback_labels(grid, features.replacement_days(spark, root))
    y = labels.groupBy("vin").agg(F.avg("label_1").alias("y"))
    names = [f"x_{d}" for d in DTC_CODES]
    data = totals.select("vin", *[F.coalesce(F.col(d), F.lit(0)).cast("double").alias(n) for d, n in zip(DTC_CODES, names)])
    data = data.join(y, "vin").withColumn("fold", md5_fold("vin", folds))
    data = stable(VectorAssembler(inputCols=names, outputCol="features").transform(data).select("vin", "fold", "y", "features"))
    out = None
    for f in range(folds):
        train, test = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        if train.isEmpty():
            pred = test.select("vin", "fold", "y", F.lit(None).cast("double").alias("pred"))
        else:
            model = RandomForestRegressor(labelCol="y", featuresCol="features", numTrees=50, seed=SEED).fit(train)
            pred = model.transform(test).select("vin", "fold", "y", F.col("prediction").alias("pred"))
        out = pred if out is None else out.unionByName(pred)
    return out


def claims_by_cluster_side(spark: SparkSession, root: str) -> DataFrame:
    """Enriched claims with their vehicle's cluster, for per-cluster modelling on each side."""
    from faultline.plans.claims import claim_enrichment

    claims = claim_enrichment(spark, root)
    clusters = vehicle_clusters(spark, root).select("vin", "cluster")
    return claims.join(clusters, "vin", "left")
