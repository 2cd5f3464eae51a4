"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) grown and applied on Spark.

* Sampling: one scan keeps a row for tree t when its hash of (seed, t, id) is
  under a threshold that passes slightly more than psi = min(max_samples, N)
  rows, and each tree takes the psi rows with the smallest hashes.  Every
  tree's sample is a uniform draw without replacement from all rows,
  independent of the other trees.
* Growing: one pandas group per tree (psi rows), so each task is bounded.
  A node splits a random non-constant feature at a uniform point between
  the node's minimum and maximum, to depth ceil(log2 psi).
* Scoring: the forest (at most n_trees * (2 psi - 1) nodes) is broadcast and
  every Arrow batch walks all trees level by level with NumPy.
  Path length is depth + c(leaf size); anomaly_score = 2^(-mean / c(psi)).
* Cut: a row is flagged when its score is strictly above the exact,
  linearly interpolated (1 - contamination) quantile of all scores.

Draws are seeded per tree, so a run is reproducible; the trees themselves
are this library's own random draws.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.functions.exprs import avg_path_length, uniform_key
from refundlens.operators.quantiles import exact_percentiles
from refundlens.operators.sampling import key_threshold
from refundlens.session import materialize, parallelism, ship_package

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("path", T.DoubleType()),
    ]
)


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, path) of one isolation tree.

    Leaves have feature -1 and path = depth + c(leaf size).
    """
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        if parent >= 0:
            nodes[parent][3 if is_right else 2] = node_id
        sub = x[idx]
        leaf = depth >= max_depth or len(idx) <= 1
        if not leaf:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            leaf = len(candidates) == 0
        if leaf:
            nodes.append([-1, 0.0, -1, -1, depth + avg_path_length(len(idx))])
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        if t <= lo[f]:
            t = float(np.nextafter(lo[f], hi[f]))
        nodes.append([f, t, -1, -1, 0.0])
        go_left = sub[:, f] < t
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [(i, *n) for i, n in enumerate(nodes)]


def _grower(cols: Sequence[str], seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("_rank")
        x = pdf[list(cols)].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree])
        rows = grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "path"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32"})

    return grow


def tree_samples(points: DataFrame, id_col: str, n_trees: int, psi: int, seed: int, total: int) -> DataFrame:
    """``psi`` rows of ``points`` for each ``tree``, with their ``_rank`` by hash."""
    share = (psi + 8.0 * math.sqrt(psi) + 64.0) / total if total else 1.0
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    while True:
        limit = F.lit(key_threshold(min(1.0, share)))
        chosen = trees if share >= 1.0 else F.filter(trees, lambda t: uniform_key(seed, t, F.col(id_col)) < limit)
        drawn = materialize(points.select("*", F.explode(chosen).alias("tree")))
        if share >= 1.0 or drawn.groupBy("tree").count().where(F.col("count") >= psi).count() == n_trees:
            break
        share *= 2.0
    w = Window.partitionBy("tree").orderBy(uniform_key(seed, F.col("tree"), F.col(id_col)), id_col)
    return drawn.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= psi)


def fit_forest(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id", n_trees: int = 100,
               max_samples: int = 256, seed: int = 42, total: int | None = None) -> tuple[DataFrame, int]:
    """Grow the forest; returns (nodes DataFrame, psi)."""
    ship_package(points.sparkSession)
    total = points.count() if total is None else total
    psi = max(1, min(max_samples, total))
    samples = tree_samples(points.select(id_col, *cols), id_col, n_trees, psi, seed, total)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    slots = parallelism(points.sparkSession)
    nodes = samples.select("tree", "_rank", *cols).repartition(slots, "tree").groupBy("tree").applyInPandas(
        _grower(cols, seed, max_depth), NODE_SCHEMA
    )
    return nodes, psi


def _forest_arrays(nodes_pdf: pd.DataFrame, n_trees: int) -> dict[str, np.ndarray]:
    """Concatenate all trees into flat arrays with global child indices."""
    nodes_pdf = nodes_pdf.sort_values(["tree", "node"]).reset_index(drop=True)
    sizes = nodes_pdf.groupby("tree").size().reindex(range(n_trees), fill_value=0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    off = offsets[nodes_pdf["tree"].to_numpy()]
    left = nodes_pdf["left"].to_numpy()
    right = nodes_pdf["right"].to_numpy()
    return {
        "feature": nodes_pdf["feature"].to_numpy().astype(np.int64),
        "threshold": nodes_pdf["threshold"].to_numpy().astype(np.float64),
        "left": np.where(left >= 0, left + off, -1).astype(np.int64),
        "right": np.where(right >= 0, right + off, -1).astype(np.int64),
        "path": nodes_pdf["path"].to_numpy().astype(np.float64),
        "roots": offsets[sizes > 0].astype(np.int64),
    }


def path_lengths(x: np.ndarray, forest: dict[str, np.ndarray], max_depth: int) -> np.ndarray:
    """Mean path length of each row of x over all trees."""
    feature, threshold = forest["feature"], forest["threshold"]
    left, right, path = forest["left"], forest["right"], forest["path"]
    rows = np.arange(len(x))
    total = np.zeros(len(x))
    for root in forest["roots"]:
        idx = np.full(len(x), root, dtype=np.int64)
        for _ in range(max_depth + 1):
            f = feature[idx]
            internal = f >= 0
            if not internal.any():
                break
            go_left = x[rows, np.maximum(f, 0)] < threshold[idx]
            idx = np.where(internal, np.where(go_left, left[idx], right[idx]), idx)
        total += path[idx]
    return total / max(1, len(forest["roots"]))


def forest_scorer(forest_b, psi: int, cols: Sequence[str], max_depth: int):
    """A mapInPandas function adding ``anomaly_score`` to each batch."""
    c_psi = avg_path_length(psi)

    def score(batches):
        forest = forest_b.value
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=np.float64)
            mean_path = path_lengths(x, forest, max_depth) if len(pdf) else np.zeros(0)
            pdf["anomaly_score"] = np.power(2.0, -mean_path / c_psi) if c_psi > 0 else np.ones(len(pdf))
            yield pdf

    return score


def apply_forest(points: DataFrame, cols: Sequence[str], nodes: DataFrame, psi: int, n_trees: int) -> DataFrame:
    """``points`` with the ``anomaly_score`` that the forest of ``nodes`` gives them."""
    # Bounded by construction: n_trees * (2 psi - 1) rows.
    forest = _forest_arrays(nodes.toPandas(), n_trees)
    spark = points.sparkSession
    ship_package(spark)
    forest_b = spark.sparkContext.broadcast(forest)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    schema = T.StructType(points.schema.fields + [T.StructField("anomaly_score", T.DoubleType())])
    spread = points.repartition(parallelism(spark))
    return spread.mapInPandas(forest_scorer(forest_b, psi, cols, max_depth), schema)


def quantile_cut(scored: DataFrame, contamination: float = 0.1, score_col: str = "anomaly_score") -> float | None:
    """The exact (1 - contamination) quantile of the scores; null without any."""
    row = exact_percentiles(scored, score_col, [1.0 - contamination], names=["_cut"]).select("_cut").first()
    return None if row is None else row["_cut"]


def flag_top(scored: DataFrame, contamination: float = 0.1, score_col: str = "anomaly_score",
             out: str = "isolation_anomaly") -> DataFrame:
    """Flag rows scoring strictly above the exact (1 - contamination) quantile."""
    cut = F.lit(quantile_cut(scored, contamination, score_col)).cast("double")
    return scored.withColumn(out, F.coalesce(F.col(score_col) > cut, F.lit(False)))


def isolation_forest(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id", n_trees: int = 100,
                     max_samples: int = 256, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """(id, anomaly_score, isolation_anomaly) for every row of ``points``."""
    points = points.select(id_col, *cols)
    nodes, psi = fit_forest(points, cols, id_col, n_trees, max_samples, seed)
    scored = materialize(apply_forest(points, cols, nodes, psi, n_trees))
    return flag_top(scored, contamination).select(id_col, "anomaly_score", "isolation_anomaly")
