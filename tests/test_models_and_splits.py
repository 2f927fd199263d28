"""Invariants of the model and split jobs, and vehicle counts per code and month."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from faultline.plans import models, quality, splits
from faultline.plans.reference_sql import after_prefix
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_replacement_forest_beats_majority(spark, root):
    # Forests also work in a session in which some query was observed.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = models.replacement_forest(spark, root).collect()
    assert rows
    assert all(r.pred in (0, 1) and 0.0 <= r.prob <= 1.0 for r in rows)
    acc = sum(r.pred == r.label for r in rows) / len(rows)
    ones = sum(r.label for r in rows) / len(rows)
    assert acc >= max(ones, 1 - ones) - 0.01


def test_kfold_predictions_within_training_range(spark, root):
    out = models.kfold_forest_regression(spark, root).toPandas()
    assert set(out["fold"]) <= set(range(10))
    for f, part in out.groupby("fold"):
        train = out[out["fold"] != f]
        assert part["pred"].between(train["y"].min() - 1e-9, train["y"].max() + 1e-9).all()


def test_kmeans_sweep_scores(spark, root):
    rows = models.kmeans_cluster_sweep(spark, root).collect()
    assert [r.k for r in rows] == list(range(2, 11))
    vehicles = models.population_vins(spark, root).distinct().count()
    assert all((r.silhouette is None and r.cost is None) if r.k >= vehicles else (-1.0 <= r.silhouette <= 1.0 and r.cost >= 0) for r in rows)
    assert sum(r.best for r in rows) == 1


def test_clustering_assigns_every_vehicle(spark, root):
    c = models.vehicle_clustering(spark, root).toPandas()
    n = spark.read.parquet(os.path.join(root, "vehicle_population.parquet")).select("vin").distinct().count()
    assert len(c) == n and c["vin"].is_unique
    assert (c.groupby("cluster").size() == c.groupby("cluster")["cluster_size"].first()).all()


def test_prediction_error_in_unit_interval(spark, root):
    rows = models.prediction_error_per_vehicle(spark, root).collect()
    assert all(0.0 <= r.mse <= 1.0 and r.days > 0 for r in rows)


def test_random_day_split_share():
    from faultline.session import build_session

    spark = build_session("local[*]", 8)
    big = os.path.join(data_root(), "sf0.1")
    s = splits.random_day_split(spark, big)
    total = s.count()
    train = s.where(F.col("side") == "train").count()
    if total >= 100_000:
        assert abs(train / total - 0.8) <= 0.01
    again = splits.random_day_split(spark, big).where(F.col("side") == "train").count()
    assert again == train


def test_vehicles_per_code_and_month_are_exact(spark, root):
    exact = duck(root).sql(
        after_prefix(
            """
            SELECT dtc, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT vin), count(*)
            FROM alerts GROUP BY 1, 2
            """
        )
    ).fetchall()
    want = {(d, m.isoformat()): (v, n) for d, m, v, n in exact}
    got = {(r.dtc, r.month.isoformat()): (r.vehicles, r.alerts) for r in quality.approx_vehicles_per_code_month(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (v, n) in want.items():
        assert got[k] == (v, n)


def test_only_rows_with_a_repeated_hash_are_compared_whole(spark, tmp_path):
    schema = "dtc string, row_id bigint, message_id string, vin string, fault_date_time string, fault_status string, road_speed_mph string"
    # Rows made up for the test. The last two have the same hash, since it passes over nulls, but differ.
    rows = [("38", 1, "m", "A", None, "Y", "0")] * 3 + [("38", 2, "m", "A", None, "Y", "0"), ("77", 3, "x", None, "t", "Y", "0"), ("77", 3, None, "x", "t", "Y", "0")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fault_events.parquet")
    report = quality.fault_duplicate_report(spark, str(tmp_path))
    assert [tuple(row) for row in report.collect()] == [("38", 1, "A", None, 3)]
    assert "LeftSemi" in report._jdf.queryExecution().executedPlan().toString()
