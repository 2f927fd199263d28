"""Build-option analytics: long form, value counts, encodings, similar-column groups, PCA and SVD,
similarity ranking of vehicles and the exact silhouette of engine groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.hashing import crc_unit
from faultline.functions.vin import vin_norm
from faultline.operators import encoding
from faultline.operators.matrix import covariance, descending_eigenvalues, gramian, top_eigenvectors
from faultline.operators.pairwise import blocked_cogroup, codes_matrix, equal_counts
from faultline.plans.splits import vehicle_sides
from faultline.session import cached, scratch_dir, stable
from faultline.sources import vehicles as vehicle_src
from faultline.sources.tables import write_table

SIMILAR_SHARE = 0.80
VARIANCE_KEPT = 0.95


def _vehicles(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_src.dedupe_vehicles(vehicle_src.raw_vehicles(spark, root))


def load_vehicle_population(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed vehicle master, one row per vin, stored as a table for the later jobs; returns the stored table."""
    out_dir = out_dir or scratch_dir(spark, "vehicle_population")
    typed = vehicle_src.typed_vehicles(vehicle_src.raw_vehicles(spark, root))
    write_table(typed, f"{out_dir}/vehicles")
    return spark.read.parquet(f"{out_dir}/vehicles")


def vehicle_options_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per (vehicle, option) with the cell text, '' and NULL as NULL."""
    return vehicle_src.options_long(_vehicles(spark, root))


def _categories(spark: SparkSession, root: str) -> DataFrame:
    """(vin, option, category) of the deduplicated vehicles.

    The unpivot of the 588 option columns is the costly step, and every option job uses its result
    at least twice (category table and encoding), so it is computed once and checkpointed.
    """
    return stable(encoding.option_categories(vehicle_options_long(spark, root)))


def _table(spark: SparkSession, cats: DataFrame) -> DataFrame:
    """The one-hot column table, small (one row per option value of the catalogue)."""
    return encoding.category_table(cats)


def option_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per (option, value) and their share of the fleet; NULL and '' are written ''."""
    cats = _categories(spark, root)
    n = _vehicles(spark, root).count()
    g = cats.groupBy("option", F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("vehicles"))
    return g.withColumn("share", F.col("vehicles") / F.lit(float(n)))


def option_category_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Category index of every option of every vehicle (sparse one-hot with all categories kept)."""
    cats = _categories(spark, root)
    table = _table(spark, cats)
    return encoding.encode(cats, table).select("vin", "option", "category", "idx", "n_cat")


def option_crc_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Stable numeric code in [0, 1) of each non-NULL option value, from its CRC-32."""
    raw = vehicle_src.raw_vehicles(spark, root)
    cols = vehicle_src.option_columns(raw)
    long = raw.select(*cols).unpivot([], cols, "option", "value").where(F.col("value").isNotNull()).distinct()
    return long.select("option", "value", crc_unit("value").alias("code"))


def _onehot(spark: SparkSession, root: str):
    """(indices per vehicle, one-hot column table as pandas, vehicle count)."""
    cats = _categories(spark, root)
    table = _table(spark, cats)
    cols = table.select("column", "col_idx", "option", "category").toPandas().sort_values("col_idx")
    idx = cached(encoding.onehot_indices(encoding.encode(cats, table)))
    return idx, cols.reset_index(drop=True), idx.count()


def group_columns(g: np.ndarray, n: int, threshold: float = SIMILAR_SHARE) -> np.ndarray:
    """Greedy grouping of one-hot columns by agreement share; returns each column's representative.

    share(i, j) = (n - s_i - s_j + 2 c_ij) / n from the Gramian (s on the diagonal). A column that is
    1 for every vehicle counts as all 0. Column i, if still ungrouped, takes every later ungrouped
    column j with share >= threshold.
    """
    g = g.copy()
    s = np.diag(g).copy()
    full = s >= n
    g[full, :] = 0.0
    g[:, full] = 0.0
    s[full] = 0.0
    share = (n - s[:, None] - s[None, :] + 2.0 * g) / float(n)
    size = len(s)
    rep = np.full(size, -1, dtype=np.int64)
    for i in range(size):
        if rep[i] >= 0:
            continue
        rep[i] = i
        later = np.arange(i + 1, size)
        take = later[(rep[later] < 0) & (share[i, later] >= threshold - 1e-12)]
        rep[take] = i
    return rep


def _groups(spark: SparkSession, root: str, threshold: float) -> pd.DataFrame:
    idx, cols, n = _onehot(spark, root)
    rep = group_columns(gramian(idx, len(cols)), n, threshold)
    out = pd.DataFrame({"column": cols["column"], "representative": cols["column"].to_numpy()[rep]})
    sizes = pd.Series(rep).value_counts()
    out["size"] = pd.Series(rep).map(sizes).astype("int32").to_numpy()
    return out


def similar_option_groups(spark: SparkSession, root: str, threshold: float = SIMILAR_SHARE) -> DataFrame:
    """One-hot option columns grouped by >= 80 % agreement, with one representative per group."""
    return spark.createDataFrame(_groups(spark, root, threshold), "column string, representative string, size int")


def option_group_size_histogram(spark: SparkSession, root: str, threshold: float = SIMILAR_SHARE) -> DataFrame:
    """Number of similarity groups of each size."""
    groups = similar_option_groups(spark, root, threshold)
    reps = groups.where(F.col("column") == F.col("representative")).select("size")
    return reps.groupBy("size").agg(F.count(F.lit(1)).alias("groups")).select(
        "size", "groups", (F.col("size") * F.col("groups")).cast("bigint").alias("columns")
    )


def option_components(spark: SparkSession, root: str) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """One-hot options of each vehicle, the variance along each principal component, the components, the column means."""
    idx, cols, n = _onehot(spark, root)
    gram = gramian(idx, len(cols))
    variances, components = top_eigenvectors(covariance(gram, n), len(cols))
    return idx, np.clip(variances, 0.0, None), components, np.diag(gram) / max(n, 1)


def kept_components(ratios: np.ndarray, share: float = VARIANCE_KEPT) -> int:
    cum = np.cumsum(ratios)
    above = np.nonzero(cum > share)[0]
    return int(above[0] + 1) if len(above) else len(ratios)


def option_pca_variance(spark: SparkSession, root: str, share: float = VARIANCE_KEPT) -> DataFrame:
    """Explained variance ratio per principal component of the one-hot options, up to 95 %."""
    _, vals, _, _ = option_components(spark, root)
    ratios = vals / vals.sum() if vals.sum() > 0 else vals
    k = kept_components(ratios, share)
    cum = np.cumsum(ratios)
    rows = [(j + 1, float(ratios[j]), float(cum[j]), k) for j in range(k)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, kept int")


def vehicle_pca_coordinates(spark: SparkSession, root: str, share: float = VARIANCE_KEPT) -> DataFrame:
    """Each vehicle's centred one-hot options projected onto the kept principal components.

    A one-hot row is a set of column numbers, so its projection is a sum of rows of the component
    matrix, computed per partition with numpy; the matrix (columns x components) is broadcast.
    """
    idx, vals, components, mean = option_components(spark, root)
    ratios = vals / vals.sum() if vals.sum() > 0 else vals
    return project(idx, components[:, : kept_components(ratios, share)], mean)


def project(indices: DataFrame, basis: np.ndarray, mean: np.ndarray) -> DataFrame:
    """(vin, pca_1, pca_2, ...): centred one-hot rows projected onto the columns of `basis`."""
    k = basis.shape[1]
    bc = indices.sparkSession.sparkContext.broadcast((basis, mean @ basis))
    names = [f"pca_{j + 1}" for j in range(k)]
    schema = "vin string, " + ", ".join(f"{c} double" for c in names)

    def coordinates(batches):
        b, off = bc.value
        for pdf in batches:
            coords = np.stack([b[np.asarray(c, dtype=np.int64)].sum(axis=0) - off for c in pdf["cols"]]) if len(pdf) else np.zeros((0, k))
            out = pd.DataFrame(coords, columns=names)
            out.insert(0, "vin", pdf["vin"].to_numpy())
            yield out

    return indices.mapInPandas(coordinates, schema)


def option_svd_spectrum(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Leading singular values of the uncentred one-hot matrix and their share of the energy."""
    idx, cols, n = _onehot(spark, root)
    g = gramian(idx, len(cols))
    vals = descending_eigenvalues(g)
    total = float(np.trace(g))
    rank = int(np.sum(vals > max(vals.max(), 1.0) * 1e-9)) if len(vals) else 0
    rows = [(j + 1, float(np.sqrt(vals[j])), float(vals[j] / total)) for j in range(min(k, rank))]
    return spark.createDataFrame(rows, "component int, sigma double, energy double")


def _codes(spark: SparkSession, root: str) -> DataFrame:
    cats = _categories(spark, root)
    table = _table(spark, cats)
    return cached(encoding.option_codes(encoding.encode(cats, table)))


def option_similarity_top_k(spark: SparkSession, root: str, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """For each test vehicle, the k training vehicles sharing the most build options.

    Exact: every test block is compared with every train block, each comparison keeps the best k
    per test vehicle, and the final ranking takes the best k of those candidates.
    """
    codes = _codes(spark, root)
    sides = vehicle_sides(codes.select("vin"))
    test = codes.join(sides.where("side = 'test'"), "vin").select("vin", "codes")
    train = codes.join(sides.where("side = 'train'"), "vin").select("vin", "codes")
    n_options = len(vehicle_src.option_columns(vehicle_src.raw_vehicles(spark, root)))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"test_vin": [], "train_vin": [], "similarity": []})
        eq = equal_counts(codes_matrix(left["codes"]), codes_matrix(right["codes"]))
        rv = right["vin"].to_numpy()
        order_r = np.argsort(rv, kind="stable")
        eq, rv = eq[:, order_r], rv[order_r]
        keep = min(k, len(rv))
        top = np.argsort(-eq, axis=1, kind="stable")[:, :keep]
        rows = np.repeat(np.arange(len(left)), keep)
        return pd.DataFrame(
            {
                "test_vin": left["vin"].to_numpy()[rows],
                "train_vin": rv[top.ravel()],
                "similarity": eq[rows, top.ravel()] / float(n_options),
            }
        )

    cand = blocked_cogroup(test, train, best, "test_vin string, train_vin string, similarity double", block_rows)
    w = Window.partitionBy("test_vin").orderBy(F.desc("similarity"), "train_vin")
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("test_vin", F.col("rank").cast("int"), "train_vin", "similarity")


def silhouette_by_engine(spark: SparkSession, root: str, block_rows: int = 2048) -> DataFrame:
    """Exact Euclidean silhouette of vehicles grouped by engine size over their one-hot options.

    Two one-hot rows with one category per option are sqrt(2 x differing options) apart. Blocks of
    vehicles are compared pairwise; each comparison emits per-vehicle distance sums per group.
    """
    v = _vehicles(spark, root).select("vin", vin_norm("engine_size").alias("grp")).where(
        F.col("grp").isNotNull() & (F.col("grp") != "")
    )
    codes = _codes(spark, root).join(v, "vin").select("vin", "grp", "codes")
    n_options = len(vehicle_src.option_columns(vehicle_src.raw_vehicles(spark, root)))

    def sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"vin": [], "other": [], "dist": []})
        eq = equal_counts(codes_matrix(left["codes"]), codes_matrix(right["codes"]))
        dist = np.sqrt(np.clip(2.0 * (n_options - eq), 0.0, None))
        groups = right["grp"].to_numpy()
        frames = []
        for g in np.unique(groups):
            frames.append(pd.DataFrame({"vin": left["vin"].to_numpy(), "other": g, "dist": dist[:, groups == g].sum(axis=1)}))
        return pd.concat(frames, ignore_index=True)

    per = blocked_cogroup(codes, codes, sums, "vin string, other string, dist double", block_rows)
    per = per.groupBy("vin", "other").agg(F.sum("dist").alias("dist"))
    sizes = codes.groupBy(F.col("grp").alias("other")).agg(F.count(F.lit(1)).alias("n_other"))
    j = per.join(F.broadcast(sizes), "other").join(codes.select("vin", "grp"), "vin")
    own = j.where(F.col("other") == F.col("grp")).select(
        "vin", "grp", F.when(F.col("n_other") > 1, F.col("dist") / (F.col("n_other") - 1)).alias("a"), (F.col("n_other") == 1).alias("single")
    )
    other = j.where(F.col("other") != F.col("grp")).groupBy("vin").agg(F.min(F.col("dist") / F.col("n_other")).alias("b"))
    s = own.join(other, "vin", "left").select(
        "grp",
        F.when(F.col("single") | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest("a", "b") == 0, F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
        .alias("s"),
    )
    return s.groupBy("grp").agg(F.count(F.lit(1)).alias("vehicles"), F.avg("s").alias("mean_s"))
