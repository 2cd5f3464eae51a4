"""Detectors against brute-force NumPy versions and their stated laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from refundlens.operators import dbscan, iforest, regions, scoring
from refundlens.operators.quantiles import exact_percentiles
from refundlens.operators.sampling import exact_sample
from refundlens.operators.vectors import moments, with_scaled, zscores

COLS = ["a", "b", "c"]


def points_frame(spark, x, ids=None):
    ids = ids or [f"id{i:04d}" for i in range(len(x))]
    rows = [(i, *map(float, v)) for i, v in zip(ids, x)]
    return spark.createDataFrame(rows, "customer_id string, a double, b double, c double")


def brute_dbscan(x, eps, min_samples):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_samples
    border = ~core & (near & core[None, :]).any(axis=1)
    return np.where(core, "core", np.where(border, "border", "noise"))


def clustered(seed=7, n=300):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 3, size=(4, 3))
    x = np.concatenate([c + rng.normal(0, 0.3, size=(n // 4, 3)) for c in centers])
    x = np.concatenate([x, rng.uniform(-8, 8, size=(40, 3)), x[:10]])  # noise and identical copies
    return np.round(x, 3)


def test_dbscan_one_dimensional_example(spark):
    xs = [0, 0.125, 0.25, 0.375, 0.5, 1, 1.5, 5]
    df = spark.createDataFrame([(f"p{i}", float(v)) for i, v in enumerate(xs)], "customer_id string, a double")
    got = {r["customer_id"]: r["point_type"] for r in dbscan.point_types(df, ["a"], eps=0.5).collect()}
    assert [got[f"p{i}"] for i in range(8)] == ["core"] * 5 + ["border", "noise", "noise"]


@pytest.mark.parametrize("eps", [0.5, 1.0])
def test_dbscan_matches_brute_force(spark, eps):
    x = clustered()
    df = points_frame(spark, x)
    got = {r["customer_id"]: r["point_type"] for r in dbscan.point_types(df, COLS, eps=eps, grid_dims=2).collect()}
    expected = brute_dbscan(x, eps, 5)
    assert [got[f"id{i:04d}"] for i in range(len(x))] == list(expected)


def test_dbscan_clusters_match_brute_force_components(spark):
    x = clustered(seed=3, n=200)
    eps = 0.5
    ids = [f"id{i:04d}" for i in range(len(x))]
    got = {r["customer_id"]: r for r in dbscan.clusters(points_frame(spark, x, ids), COLS, eps=eps).collect()}
    types = brute_dbscan(x, eps, 5)
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    core = np.flatnonzero(types == "core")
    parent = {i: i for i in core}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in core:
        for j in core:
            if i < j and d2[i, j] <= eps * eps:
                parent[find(i)] = find(j)
    label = {}
    for i in core:
        label.setdefault(find(i), []).append(ids[i])
    cluster_of = {i: min(label[find(i)]) for i in core}
    for i in range(len(x)):
        row = got[ids[i]]
        assert row["point_type"] == types[i]
        if types[i] == "core":
            assert row["cluster_id"] == cluster_of[i]
        elif types[i] == "border":
            near = [j for j in core if d2[i, j] <= eps * eps]
            best = min(near, key=lambda j: (d2[i, j], cluster_of[j]))
            assert row["cluster_id"] == cluster_of[best]
        else:
            assert row["cluster_id"] is None
    sizes = {}
    for r in got.values():
        if r["cluster_id"] is not None:
            sizes[r["cluster_id"]] = sizes.get(r["cluster_id"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster_id"]] for r in got.values() if r["cluster_id"])


def test_sampled_noise_takes_nearest_sampled_label(spark):
    x = clustered(seed=11)
    df = points_frame(spark, x)
    sample_size = 120
    got = {r["customer_id"]: r["dbscan_anomaly"]
           for r in dbscan.sampled_noise(df, COLS, sample_size=sample_size, seed=5).collect()}
    sample_ids = sorted(r["customer_id"] for r in exact_sample(df, sample_size, 5).collect())
    idx = [int(s[2:]) for s in sample_ids]
    sx = x[idx]
    noise = brute_dbscan(sx, 0.5, 5) == "noise"
    for i in range(len(x)):
        d2 = ((sx - x[i]) ** 2).sum(axis=1)
        assert got[f"id{i:04d}"] == bool(noise[int(np.argmin(d2))])
    for j, sid in enumerate(sample_ids):
        assert got[sid] == bool(noise[j])


def test_exact_sample_is_exact_and_stable(spark):
    df = spark.range(5000).select(F.format_string("C%05d", "id").alias("customer_id"))
    a = {r[0] for r in exact_sample(df, 700, 42).collect()}
    b = {r[0] for r in exact_sample(df.repartition(13), 700, 42).collect()}
    c = {r[0] for r in exact_sample(df, 700, 43).collect()}
    assert len(a) == 700 and a == b and a != c
    assert len(exact_sample(df, 10_000, 42).collect()) == 5000


def test_exact_sample_is_roughly_uniform(spark):
    df = spark.range(20000).select(F.format_string("C%05d", "id").alias("customer_id"))
    picked = [int(r[0][1:]) for r in exact_sample(df, 4000, 1).collect()]
    counts = np.bincount(np.array(picked) // 2000, minlength=10)
    assert counts.min() > 300 and counts.max() < 500


def test_zscore_uses_population_deviation(spark):
    vals = [0.0] * 9 + [1.0, 10.0]
    df = spark.createDataFrame([(f"c{i}", v, 1) for i, v in enumerate(vals)],
                               "customer_id string, a double, total_returns long")
    got = {r["customer_id"]: r for r in zscores(df, ["a"]).collect()}
    assert [cid for cid, r in got.items() if r["statistical_anomaly"]] == ["c10"]
    assert math.isclose(got["c10"]["max_z"], 3.146, abs_tol=1e-3)


def test_standardisation_constant_column_is_zero(spark):
    df = spark.createDataFrame([("x", 1.0, 5.0), ("y", 3.0, 5.0)], "customer_id string, a double, b double")
    out = with_scaled(df, ["a", "b"], moments(df, ["a", "b"])).collect()
    assert sorted((r["s_a"], r["s_b"]) for r in out) == [(-1.0, 0.0), (1.0, 0.0)]


def test_isolation_forest_laws(spark):
    x = clustered(seed=5, n=400)
    df = points_frame(spark, x)
    out = iforest.isolation_forest(df, COLS, n_trees=50, seed=3).collect()
    scores = np.array([r["anomaly_score"] for r in out])
    flags = np.array([r["isolation_anomaly"] for r in out])
    assert (scores > 0).all() and (scores <= 1).all()
    assert flags.sum() <= 0.1 * len(out)
    cut = np.percentile(scores, 90)
    assert (flags == (scores > cut)).all()
    again = {r["customer_id"]: r["anomaly_score"] for r in iforest.isolation_forest(
        df.repartition(7), COLS, n_trees=50, seed=3).collect()}
    assert all(math.isclose(again[r["customer_id"]], r["anomaly_score"]) for r in out)
    # Uniform background points lie far from the clusters and score higher on average.
    assert scores[-50:-10].mean() > scores[:400].mean()


def test_isolation_tree_path_lengths_by_hand():
    x = np.array([[0.0], [1.0], [2.0], [10.0]])
    nodes = iforest.grow_tree(x, np.random.default_rng(0), max_depth=2)
    table = pd.DataFrame([(0, *n) for n in nodes],
                         columns=["tree", "node", "feature", "threshold", "left", "right", "path"])
    forest = iforest._forest_arrays(table, 1)
    paths = iforest.path_lengths(x, forest, 2)
    leaves = [n for n in nodes if n[1] == -1]
    assert sum(1 for _ in leaves) >= 2
    assert paths.min() >= 1.0 and paths.max() <= 2.0 + 1.0


@pytest.mark.parametrize("small", [0, 10**6])
def test_exact_percentiles_match_numpy(spark, small):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 7)]).astype(float)
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    out = exact_percentiles(df, "v", [0.0, 0.25, 0.5, 0.9, 1.0], by=["g"], accuracy=200,
                            small_group_values=small).collect()
    for r in out:
        sel = vals[groups == r["g"]]
        for i, p in enumerate([0.0, 0.25, 0.5, 0.9, 1.0]):
            assert math.isclose(r[f"_p{i}"], np.percentile(sel, 100 * p), rel_tol=1e-12), (r["g"], p)
        assert r["n"] == len(sel)


def test_composite_score_laws(spark):
    rows = [("a", 0, True, True, True), ("b", 2, True, False, True), ("c", 1, False, False, False),
            ("d", 3, True, True, True)]
    df = spark.createDataFrame(rows, "customer_id string, total_returns long, isolation_anomaly boolean, "
                                     "dbscan_anomaly boolean, statistical_anomaly boolean")
    got = {r["customer_id"]: r for r in scoring.composite(df).collect()}
    assert got["a"]["fraud_score"] == 0.0 and not got["a"]["isolation_anomaly"]
    assert math.isclose(got["b"]["fraud_score"], 2 / 3)
    assert got["c"]["fraud_score"] == 0.0
    assert got["d"]["fraud_score"] == 1.0


def test_nearest_index_compares_without_a_pass_per_dimension():
    rng = np.random.default_rng(12)
    ref = np.round(rng.normal(0, 2, (500, 15)), 1) * np.r_[1e4, np.ones(14)]
    ref[300:350] = ref[:50]
    x = np.concatenate([np.round(rng.normal(0, 2, (700, 15)), 1), ref, (ref[0] + ref[1:40]) / 2])
    exact = ((x[:, None, :] - ref[None, :, :]) ** 2).sum(axis=2)
    got = dbscan.nearest_index(x, ref)
    assert (exact[np.arange(len(x)), got] <= exact.min(axis=1) * (1 + 1e-12)).all()
    assert (got[700:1200] == np.where((np.arange(500) >= 300) & (np.arange(500) < 350), np.arange(500) - 300, np.arange(500))).all()


def test_nearest_index_visits_only_blocks_near_by(monkeypatch):
    rng = np.random.default_rng(14)
    centres = rng.permutation(np.arange(40))[:, None] * 100.0
    ref = np.concatenate([c + np.round(rng.normal(0, 1, (100, 4)), 1) for c in centres])
    x = np.concatenate([ref[::50], centres[:, [0] * 4] + 0.05, rng.uniform(0, 4000, (50, 4))])
    compared = []
    real = np.flatnonzero
    monkeypatch.setattr(dbscan.np, "flatnonzero", lambda a: (compared.append(a.size if a.ndim == 2 else 0), real(a))[1])
    got = dbscan.nearest_index(x, ref)
    exact = ((x[:, None, :] - ref[None, :, :]) ** 2).sum(axis=2)
    assert (got == exact.argmin(axis=1)).all()
    assert 0 < sum(compared) < exact.size / 4


def test_pairs_at_the_limit_are_decided_exactly():
    rng = np.random.default_rng(15)
    x = rng.integers(0, 4, (300, 5)) * 0.125 + 1000.0  # many distances are exactly 0.5
    exact = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2) <= 0.25
    for distances in (True, False):
        found = np.zeros_like(exact)
        for rows, at, _ in regions.pairs_within(x, x, 0.5, distances):
            found[rows, at] = True
        assert (found == exact).all()


def test_clusters_do_not_depend_on_the_regions(spark, monkeypatch):
    rng = np.random.default_rng(13)
    chain = np.column_stack([np.linspace(0, 20, 200), np.zeros(200), np.zeros(200)])
    x = np.round(np.concatenate([clustered(seed=13), chain, rng.normal(9, 0.5, (80, 3))]), 3)
    df = points_frame(spark, x)
    found = []
    for size in (10**6, 15):
        monkeypatch.setattr(regions, "REGION_POINTS", size)
        found.append(sorted(dbscan.clusters(df, COLS).collect()))
    assert found[0] == found[1] and len(found[0]) == len(x)
    assert [r["point_type"] for r in found[1]] == list(brute_dbscan(x, 0.5, 5))


def test_searches_visit_few_regions(spark):
    x = np.random.default_rng(14).uniform(0, 100, (20_000, 3))
    df = spark.createDataFrame(pd.DataFrame(x, columns=COLS)).select(F.xxhash64(*COLS).alias("_vid"), *COLS)
    tree = regions.cut(df, COLS)
    assert tree.depth >= 4
    assert regions.around(df, tree, COLS, 0.5).count() < 1.2 * len(x)
