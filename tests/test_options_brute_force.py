"""Option jobs without a SQL statement, checked against direct numpy computations on small tables."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from faultline.plans import options
from tests.compare import duck
from tests.conftest import data_root

ONEHOT_SQL = """
WITH veh AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vin ORDER BY
      CAST(coalesce(try_strptime(ins_date, '%Y-%m-%d'), try_strptime(ins_date, '%m/%d/%Y')) AS DATE) ASC NULLS LAST,
      ins_date ASC NULLS LAST) AS rn
    FROM vehicle_population) WHERE rn = 1
)
SELECT vin, option, coalesce(nullif(value, ''), '') AS category
FROM (SELECT vin, COLUMNS('^kola_') FROM veh) UNPIVOT INCLUDE NULLS (value FOR option IN (COLUMNS('^kola_')))
"""


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def onehot(root):
    """(vins, column names, 0/1 matrix) with columns ordered by option, then category."""
    rows = duck(root).sql(ONEHOT_SQL).fetchall()
    vins = sorted({r[0] for r in rows})
    cols = sorted({(r[1], r[2]) for r in rows})
    vi = {v: i for i, v in enumerate(vins)}
    ci = {c: j for j, c in enumerate(cols)}
    x = np.zeros((len(vins), len(cols)))
    for v, o, c in rows:
        x[vi[v], ci[(o, c)]] = 1.0
    return vins, [f"{o}_{c}" for o, c in cols], x


def test_crc_codes_equal_zlib(spark, root):
    for r in options.option_crc_encoding(spark, root).collect():
        assert r.code == zlib.crc32(r.value.encode("utf-8")) / 4294967296.0
        assert 0.0 <= r.code < 1.0


def test_similar_groups_equal_direct_greedy(spark, root, onehot):
    _, names, x = onehot
    n = x.shape[0]
    y = x.copy()
    y[:, y.sum(axis=0) == n] = 0.0
    rep = [-1] * y.shape[1]
    for i in range(y.shape[1]):
        if rep[i] >= 0:
            continue
        rep[i] = i
        for j in range(i + 1, y.shape[1]):
            if rep[j] < 0 and (y[:, i] == y[:, j]).mean() >= 0.8:
                rep[j] = i
    want = {names[j]: names[rep[j]] for j in range(len(names))}
    got = {r.column: r.representative for r in options.similar_option_groups(spark, root).collect()}
    assert got == want


def test_pca_variance_equals_numpy(spark, root, onehot):
    x = onehot[2]
    vals = np.clip(np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1], 0, None)
    ratios = vals / vals.sum()
    k = int(np.nonzero(np.cumsum(ratios) > 0.95)[0][0] + 1)
    got = sorted(options.option_pca_variance(spark, root).collect(), key=lambda r: r.component)
    assert len(got) == k and all(r.kept == k for r in got)
    assert np.allclose([r.ratio for r in got], ratios[:k], atol=1e-9)


def test_svd_spectrum_equals_numpy(spark, root, onehot):
    x = onehot[2]
    sigma = np.linalg.svd(x, compute_uv=False)
    got = sorted(options.option_svd_spectrum(spark, root).collect(), key=lambda r: r.component)
    assert np.allclose([r.sigma for r in got], sigma[: len(got)], rtol=1e-7)
    assert np.allclose([r.energy for r in got], sigma[: len(got)] ** 2 / x.sum(), rtol=1e-7)
