"""Silhouettes of several clusterings, and the sweep over the number of components."""

import os

import numpy as np
from faultline.plans.component_sweep import pca_component_sweep, silhouettes
from tests.conftest import data_root


def direct(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    scores = []
    for i, own in enumerate(labels):
        means = {c: d[i, labels == c].sum() / max((labels == c).sum() - (c == own), 1) for c in set(labels)}
        inside = means.pop(own)
        alone = (labels == own).sum() == 1 or not means
        scores.append(0.0 if alone or max(inside, *means.values()) == 0 else (min(means.values()) - inside) / max(inside, min(means.values())))
    return float(np.mean(scores))


def test_silhouettes_equal_direct_computation(spark):
    rng = np.random.default_rng(3)
    x, labels = rng.normal(size=(60, 4)), rng.integers(0, 4, size=(60, 2))
    x[5] = x[6]
    labels[0, 0] = 9
    rows = spark.createDataFrame([(f"v{i}", x[i].tolist(), labels[i].tolist()) for i in range(60)], "vin string, x array<double>, labels array<int>")
    for block_rows in (7, 2048):
        got = {r.n: r.silhouette for r in silhouettes(rows, [2, 4], block_rows).collect()}
        assert np.allclose([got[2], got[4]], [direct(x[:, :2], labels[:, 0]), direct(x, labels[:, 1])])


def test_sweep(spark):
    few = pca_component_sweep(spark, os.path.join(data_root(), "sf0.001"), clusters=500).collect()
    assert [r.n for r in few] == list(range(6, 16)) and all(r.silhouette is None and not r.best for r in few)
    rows = pca_component_sweep(spark, os.path.join(data_root(), "sf0.01"), starts=1).collect()
    shares = [r.variance for r in rows]
    assert shares == sorted(shares) and 0 < shares[0] and shares[-1] <= 1
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    assert [r.n for r in rows if r.best] == [max(rows, key=lambda r: (r.silhouette, -r.n)).n]
