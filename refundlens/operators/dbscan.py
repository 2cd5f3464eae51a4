"""Density-based (DBSCAN) point classification and clusters as Spark joins.

A row is *core* when at least ``min_samples`` rows, itself included, lie
within Euclidean distance ``eps``; *border* when it is not core but lies
within ``eps`` of a core row; *noise* otherwise (Ester et al., KDD 1996).

Identical vectors are first collapsed into one weighted point.  Space is cut
into regions of about a thousand points (see ``regions``).  Most core points
find enough neighbours in their own region; only the others search all regions
within ``eps``, where few points are.  Pairs are counted where they are found
and never written.

Clusters first link the core points of each region, then regions through a
share of their points.  What is still apart from the largest cluster is then
compared with all core points near by, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.operators.components import connected_components
from refundlens.operators.joins import lookup_join
from refundlens.operators.regions import Regions, around, at_home, cut, pairs_within, search
from refundlens.operators.sampling import exact_sample
from refundlens.session import materialize, parallelism, ship_package

DEFAULT_EPS = 0.5
DEFAULT_MIN_SAMPLES = 5
#: Accepted by callers; regions are cut along all dimensions.
DEFAULT_GRID_DIMS = 4


def vector_ids(cols: Sequence[str]) -> list[Column]:
    """Two independent hashes of a vector: its identity in the neighbour search."""
    return [F.xxhash64(*cols).alias("_vid"), F.hash(*cols).alias("_vid2")]


def collapse(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id") -> DataFrame:
    """One weighted row per distinct vector: _vid, _vid2, _w, min id and the values.

    The result is spread over the session's task slots: every later stage
    multiplies it (neighbour cells, candidate pairs).
    """
    vectors = points.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_w"), F.min(id_col).alias("_min_id")
    ).select(*vector_ids(cols), "_w", "_min_id", *cols)
    return vectors.repartition(parallelism(points.sparkSession), "_vid")


_IDS = ["_vid", "_vid2"]


def _weights(a, b, rows, at, d):
    """Rows of ``a`` with the weight of their neighbours in ``b``."""
    found, first = np.unique(rows, return_index=True)
    n = np.add.reduceat(b["_w"].to_numpy()[at], first) if len(found) else found
    return a.iloc[found][_IDS].assign(_n=n)


def near_any(vectors: DataFrame, placed: DataFrame, tree: Regions, cols: Sequence[str], eps: float) -> DataFrame:
    """Ids of the ``vectors`` that have one of ``placed`` within ``eps``; their own region is searched first."""
    schema = "_vid long, _vid2 int, _n long"
    vectors, placed = vectors.drop("_min_id"), placed.drop("_min_id")
    home = materialize(search(at_home(vectors, tree, cols), placed, cols, eps, _weights, schema).select(*_IDS))
    rest = vectors.join(home, _IDS, "left_anti")
    return home.union(search(around(rest, tree, cols, eps), placed, cols, eps, _weights, schema).select(*_IDS).distinct())


def classify_vectors(vectors: DataFrame, cols: Sequence[str], eps: float = DEFAULT_EPS,
                     min_samples: int = DEFAULT_MIN_SAMPLES, tree: Regions | None = None) -> DataFrame:
    """``vectors`` with their ``point_type``."""
    tree = cut(vectors, cols) if tree is None else tree
    ids = vectors.select(*_IDS, "_min_id")
    rest = placed = materialize(at_home(vectors.drop("_min_id"), tree, cols))
    core = []
    for everywhere in (False, True):
        left = around(rest.drop("_region"), tree, cols, eps) if everywhere else rest
        counts = search(left, placed, cols, eps, _weights, "_vid long, _vid2 int, _n long").groupBy(*_IDS).agg(F.sum("_n").alias("_n"))
        counted = materialize(rest.join(counts, _IDS, "left"))
        enough = F.coalesce(F.col("_n"), F.lit(0)) >= min_samples
        core.append(counted.where(enough).drop("_n"))
        rest = counted.where(~enough).drop("_n")
    core = core[0].unionByName(core[1])
    border = near_any(rest.drop("_region"), core, tree, cols, eps).withColumn("point_type", F.lit("border"))
    others = rest.join(border, _IDS, "left").withColumn("point_type", F.coalesce("point_type", F.lit("noise")))
    return core.withColumn("point_type", F.lit("core")).unionByName(others).drop("_region").join(ids, _IDS)


def point_types(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id",
                eps: float = DEFAULT_EPS, min_samples: int = DEFAULT_MIN_SAMPLES,
                grid_dims: int = DEFAULT_GRID_DIMS) -> DataFrame:
    """(id, point_type, dbscan_anomaly) for every row of ``points``; noise is the anomaly."""
    vectors = materialize(collapse(points, cols, id_col))
    types = classify_vectors(vectors, cols, eps, min_samples).select("_vid", "_vid2", "point_type")
    keyed = points.select(id_col, *vector_ids(cols))
    out = keyed.join(types, ["_vid", "_vid2"], "inner")
    return out.select(id_col, "point_type", (F.col("point_type") == "noise").alias("dbscan_anomaly"))


def _named(core: DataFrame, cols: Sequence[str], eps: float) -> DataFrame:
    """``core`` with ``_name``: the smallest ``_vid`` among the points of its region that links connect it to there."""
    cols = list(cols)

    def run(pdf):
        x, name = pdf[cols].to_numpy(np.float64), np.zeros(len(pdf), np.int64)
        left = np.ones(len(x), bool)
        for first in range(len(x)):
            reached, new = [], np.array([first] if left[first] else [], np.int64)
            while len(new):
                left[new] = False
                reached.append(new)
                others = np.flatnonzero(left)
                new = others[np.unique(np.concatenate([np.zeros(0, np.int64), *(at for _, at, _ in pairs_within(x[new], x[others], eps, distances=False))]))]
            if reached:
                reached = np.concatenate(reached)
                name[reached] = pdf["_vid"].iloc[reached].min()
        return pdf.assign(_name=name)

    schema = T.StructType([*core.schema.fields, T.StructField("_name", T.LongType())])
    return core.repartition(parallelism(core.sparkSession), "_region").groupBy("_region").applyInPandas(run, schema)


def _links(a, b, rows, at, d):
    """Pairs of different names that have points within reach."""
    pairs = a[["_name"]].iloc[rows].reset_index(drop=True).assign(b_name=b["_name"].to_numpy()[at])
    return pairs[pairs["_name"] != pairs["b_name"]].drop_duplicates()


def _renamed(core: DataFrame, links: DataFrame) -> DataFrame:
    """``core`` with the smallest name that ``links`` connect to its own."""
    found = connected_components(links).withColumnRenamed("node", "_name")
    return materialize(lookup_join(core, found, "_name").withColumn("_name", F.coalesce("component", "_name")).drop("component"))


def _nearest(a, b, rows, at, d):
    """Rows of ``a`` with the name of the nearest row of ``b``, or the names of several as near."""
    found = a[_IDS].iloc[rows].reset_index(drop=True).assign(_d2=d, _name=b["_name"].to_numpy()[at])
    return found[found["_d2"] == found.groupby(_IDS)["_d2"].transform("min")].drop_duplicates()


#: One core point in this many links the regions first.
LINKING_SHARE = 16


def clusters(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id",
             eps: float = DEFAULT_EPS, min_samples: int = DEFAULT_MIN_SAMPLES,
             grid_dims: int = DEFAULT_GRID_DIMS) -> DataFrame:
    """(id, point_type, cluster_id, cluster_size) with DBSCAN cluster labels.

    cluster_id of a core row is the smallest id among its cluster's core
    rows; a border row takes the cluster of its nearest core row (ties to
    the smaller cluster_id); noise has none.  cluster_size counts the core
    and border rows of the cluster.
    """
    vectors = materialize(collapse(points, cols, id_col))
    tree = cut(vectors, cols)
    typed = materialize(classify_vectors(vectors, cols, eps, min_samples, tree))
    numbers = typed.drop("_min_id")
    core = materialize(_named(at_home(numbers.where("point_type = 'core'").drop("point_type"), tree, cols), cols, eps))
    names = "_name long, b_name long"
    some = core.where(F.pmod("_vid", F.lit(LINKING_SHARE)) == 0).drop("_region")
    core = _renamed(core, search(around(some, tree, cols, eps), core, cols, eps, _links, names).distinct())
    largest = core.groupBy("_name").count().orderBy(F.desc("count"), "_name").limit(1).select("_name")
    apart = core.join(F.broadcast(largest), "_name", "left_anti").drop("_region")
    core = _renamed(core, search(around(apart, tree, cols, eps), core, cols, eps, _links, names).distinct())
    named = core.select(*_IDS, "_name").join(typed.select(*_IDS, "_min_id"), _IDS)
    smallest = materialize(named.groupBy("_name").agg(F.min("_min_id").alias("_label")))
    labels = lookup_join(core.select(*_IDS, "_name"), smallest, "_name").select(*_IDS, "_label")

    border = around(numbers.where("point_type = 'border'").drop("point_type"), tree, cols, eps)
    nearest = search(border, core, cols, eps, _nearest, "_vid long, _vid2 int, _d2 double, _name long", distances=True).join(smallest, "_name")
    nearest = nearest.groupBy(*_IDS).agg(F.min_by("_label", F.struct("_d2", "_label")).alias("_label"))
    vec_labels = labels.unionByName(nearest)
    keyed = points.select(id_col, *vector_ids(cols))
    out = (
        keyed.join(typed.select("_vid", "_vid2", "point_type"), ["_vid", "_vid2"], "inner")
        .join(vec_labels, ["_vid", "_vid2"], "left")
    )
    sizes = out.where(F.col("_label").isNotNull()).groupBy("_label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "_label", "left").select(
        id_col, "point_type", F.col("_label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


# ---------------------------------------------------------------------------
# Sampled density noise: cluster a bounded sample, label the rest by 1-NN.
# ---------------------------------------------------------------------------

#: Reference rows that are compared at once, and rows compared with them.
NN_BLOCK_ROWS, NN_ROWS_AT_ONCE = 256, 4_096


def exact_squares(x: np.ndarray, ref: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances of the pairs ``x[rows]`` and ``ref[at]``, summed per dimension from exact differences."""
    d = np.zeros(len(rows))
    for j in range(x.shape[1]):
        diff = x[rows, j] - ref[at, j]
        d += diff * diff
    return d


def _blocks_near_by(ref: np.ndarray) -> list[np.ndarray]:
    """Indexes of ``ref`` in blocks of at most ``NN_BLOCK_ROWS``, halved along the dimension of the widest spread."""
    blocks, stack = [], [np.arange(len(ref))]
    while stack:
        at = stack.pop()
        if len(at) <= NN_BLOCK_ROWS:
            blocks.append(at)
            continue
        values = ref[at, ref[at].std(0).argmax()]
        order = np.argpartition(values, len(at) // 2)
        stack += [at[order[:len(at) // 2]], at[order[len(at) // 2:]]]
    return blocks


def nearest_index(x: np.ndarray, ref: np.ndarray) -> np.ndarray:
    """Index of the nearest ``ref`` row for each ``x`` row (first index on ties).

    Blocks of ``ref`` rows that lie together are visited from the nearest on,
    and only while their bounds are as near as the best row so far.  A matrix
    product gives the distances up to rounding.  The few rows that could be
    nearest are then compared by exact differences, so an identical vector is
    at distance exactly 0.
    """
    out = np.zeros(len(x), dtype=np.int64)
    if len(x) == 0 or len(ref) == 0:
        return out
    first = np.sort(np.unique(ref, axis=0, return_index=True)[1])
    ref = ref[first]
    squares = (ref * ref).sum(1)
    table = np.vstack([-2 * ref.T, squares])
    blocks = _blocks_near_by(ref)
    tables = [np.ascontiguousarray(table[:, b]) for b in blocks]
    low, high = (np.array([f(ref[b], axis=0) for b in blocks]) for f in (np.min, np.max))
    for start in range(0, len(x), NN_ROWS_AT_ONCE):
        xb = x[start:start + NN_ROWS_AT_ONCE]
        own = (xb * xb).sum(1)
        rounding = 1e-12 * (own + squares.max())
        gaps = np.zeros((len(blocks), len(xb)))
        for j in range(x.shape[1]):
            gap = xb[:, j] - np.clip(xb[:, j], low[:, j, None], high[:, j, None])
            gaps += gap * gap
        gaps -= own + rounding
        wide = np.column_stack([xb, np.ones(len(xb))])
        best, found = np.full(len(xb), np.inf), []
        home = gaps.argmin(0)
        for at_home in (True, False):
            for k, block in enumerate(blocks):
                rows = np.flatnonzero(home == k if at_home else (gaps[k] <= best) & (home != k))
                if len(rows):
                    d = wide[rows] @ tables[k]
                    best[rows] = np.minimum(best[rows], d.min(1) + rounding[rows])
                    near, at = np.divmod(np.flatnonzero(d <= best[rows, None]), len(block))
                    found.append((rows[near], block[at]))
        rows, at = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((at, exact_squares(xb, ref, rows, at), rows))
        rows, nearest = np.unique(rows[order], return_index=True)
        out[start + rows] = first[at[order][nearest]]
    return out


def labelled_sample(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id",
                    sample_size: int = 10_000, eps: float = DEFAULT_EPS,
                    min_samples: int = DEFAULT_MIN_SAMPLES, seed: int = 42,
                    grid_dims: int = DEFAULT_GRID_DIMS, total: int | None = None) -> DataFrame:
    """The exact sample of at most ``sample_size`` rows with its own noise flags."""
    sample = materialize(exact_sample(points.select(id_col, *cols), sample_size, seed, id_col, total=total))
    types = point_types(sample, cols, id_col, eps, min_samples, grid_dims)
    return sample.join(types, id_col, "inner").select(id_col, *cols, "dbscan_anomaly")


def sample_arrays(labelled: DataFrame, cols: Sequence[str], id_col: str = "customer_id") -> dict:
    """Collect the labelled sample (bounded by its size) sorted by id for broadcast."""
    pdf = labelled.toPandas().sort_values(id_col, kind="mergesort").reset_index(drop=True)
    return {
        "x": pdf[list(cols)].to_numpy(dtype=np.float64),
        "noise": pdf["dbscan_anomaly"].to_numpy(dtype=bool),
    }


def nearest_labeller(sample_b, cols: Sequence[str]):
    """A mapInPandas function adding ``dbscan_anomaly`` from the nearest sampled row."""

    def label(batches):
        ref = sample_b.value
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=np.float64)
            if len(ref["x"]) == 0:
                pdf["dbscan_anomaly"] = np.ones(len(pdf), dtype=bool)
            else:
                pdf["dbscan_anomaly"] = ref["noise"][nearest_index(x, ref["x"])]
            yield pdf

    return label


def sampled_noise(points: DataFrame, cols: Sequence[str], id_col: str = "customer_id",
                  sample_size: int = 10_000, eps: float = DEFAULT_EPS,
                  min_samples: int = DEFAULT_MIN_SAMPLES, seed: int = 42,
                  grid_dims: int = DEFAULT_GRID_DIMS) -> DataFrame:
    """(id, dbscan_anomaly): exact noise up to sample_size rows, else nearest-sample noise."""
    ship_package(points.sparkSession)
    total = points.count()
    if total <= sample_size:
        return point_types(points, cols, id_col, eps, min_samples, grid_dims).select(id_col, "dbscan_anomaly")
    labelled = labelled_sample(points, cols, id_col, sample_size, eps, min_samples, seed, grid_dims, total)
    sample_b = points.sparkSession.sparkContext.broadcast(sample_arrays(labelled, cols, id_col))
    base = points.select(id_col, *cols).repartition(parallelism(points.sparkSession))
    schema = T.StructType(base.schema.fields + [T.StructField("dbscan_anomaly", T.BooleanType())])
    return base.mapInPandas(nearest_labeller(sample_b, cols), schema).select(id_col, "dbscan_anomaly")
