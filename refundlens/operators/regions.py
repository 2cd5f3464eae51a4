"""Exact distance searches over many vectors, region by region.

Space is cut at medians, again and again, until a region holds about
``REGION_POINTS`` vectors.  The cuts come from a sample, which only decides how
even the regions are: every vector is in one region, and the bounds of each
region are those of all its vectors.  A search visits the regions whose bounds
lie within the distance, so its work follows the vectors near by.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.session import parallelism, ship_package

REGION_POINTS = 1_000
#: Sampled vectors per region that place the cuts, and the most in all.
SAMPLED, MOST_SAMPLED = 32, 200_000
_ROWS_AT_ONCE = 2_048


@dataclass
class Regions:
    """A binary tree of cuts, nodes numbered level by level, with the bounds of every node's vectors."""

    depth: int
    dims: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def home(self, x: np.ndarray) -> np.ndarray:
        """The region in which each vector lies."""
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.dims[node]] > self.cuts[node])
        return node

    def touched(self, x: np.ndarray, eps: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``x`` and a region whose bounds lie within ``eps`` of it."""
        rows, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            rows, node = np.repeat(rows, 2), np.repeat(2 * node, 2) + np.tile([1, 2], len(node))
            gap = np.maximum(np.maximum(self.low[node] - x[rows], x[rows] - self.high[node]), 0)
            near = (gap * gap).sum(1) <= eps * eps * (1 + 1e-9)
            rows, node = rows[near], node[near]
        return rows, node


def cut(vectors: DataFrame, cols: Sequence[str]) -> Regions:
    """Regions for ``vectors``, whose columns ``_vid`` identify them."""
    ship_package(vectors.sparkSession)
    total = vectors.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / REGION_POINTS))))
    share = min(1.0, min(SAMPLED << depth, MOST_SAMPLED) / max(1, total))
    chosen = vectors.where(F.pmod(F.hash("_vid"), F.lit(1_000_000)) < F.lit(int(np.ceil(share * 1_000_000))))
    sample = chosen.select(*cols).toPandas().to_numpy(np.float64) if depth else np.zeros((0, len(cols)))
    nodes = (2 << depth) - 1
    tree = Regions(depth, np.zeros(nodes, np.int64), np.zeros(nodes), np.full((nodes, len(cols)), np.inf), np.full((nodes, len(cols)), -np.inf))
    parts = {0: sample}
    for node in range((1 << depth) - 1):
        x = parts.pop(node)
        if len(x):
            middles = np.median(x, axis=0)
            d = int(np.argmax(x.std(0) * (1e-6 + (x > middles).mean(0))))  # many equal values make uneven halves
            middle = middles[d]
            tree.dims[node], tree.cuts[node] = d, middle if (x[:, d] > middle).any() else np.nextafter(middle, -np.inf)
        right = x[:, tree.dims[node]] > tree.cuts[node]
        parts[2 * node + 1], parts[2 * node + 2] = x[~right], x[right]
    bounds = [f(c).alias(f"{k}{i}") for k, f in (("l", F.min), ("h", F.max)) for i, c in enumerate(cols)]
    for row in at_home(vectors, tree, cols).groupBy("_region").agg(*bounds).collect():
        tree.low[row["_region"]], tree.high[row["_region"]] = np.reshape(row[1:], (2, len(cols)))
    for node in range((1 << depth) - 2, -1, -1):
        tree.low[node] = np.minimum(tree.low[2 * node + 1], tree.low[2 * node + 2])
        tree.high[node] = np.maximum(tree.high[2 * node + 1], tree.high[2 * node + 2])
    return tree


def _with_region(rows: DataFrame, place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], cols: Sequence[str]) -> DataFrame:
    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), _ROWS_AT_ONCE):
                part = pdf.iloc[start:start + _ROWS_AT_ONCE]
                at, region = place(part[list(cols)].to_numpy(np.float64))
                yield part.iloc[at].assign(_region=region)

    return rows.mapInPandas(run, T.StructType([*rows.schema.fields, T.StructField("_region", T.LongType())]))


def at_home(rows: DataFrame, tree: Regions, cols: Sequence[str]) -> DataFrame:
    """``rows`` with the region in which each lies."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    return _with_region(rows, lambda x: (np.arange(len(x)), shared.value.home(x)), cols)


def around(rows: DataFrame, tree: Regions, cols: Sequence[str], eps: float) -> DataFrame:
    """``rows`` once for every region within ``eps`` of them."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    return _with_region(rows, lambda x: shared.value.touched(x, eps), cols)


def pairs_within(x: np.ndarray, y: np.ndarray, eps: float, distances: bool = True):
    """Blocks of pairs within ``eps``: rows of ``x``, rows of ``y``, exact squared distances.

    Without ``distances`` these are None, and exact differences are only taken
    of pairs so close to ``eps`` that rounding could decide.
    """
    squares = (y * y).sum(1)
    table = np.vstack([-2 * y.T, squares])
    for start in range(0, len(x), max(1, 1_000_000 // max(1, len(y)))):
        xb = x[start:start + max(1, 1_000_000 // max(1, len(y)))]
        own = (xb * xb).sum(1)
        rounding = 1e-12 * (own + squares.max(initial=0))
        products = np.column_stack([xb, np.ones(len(xb))]) @ table
        rows, at = np.divmod(np.flatnonzero(products <= (eps * eps - own + rounding)[:, None]), max(1, len(y)))
        unsure = slice(None) if distances else np.flatnonzero(products[rows, at] > (eps * eps - own - rounding)[rows])
        d = np.zeros(len(rows[unsure]))
        for j in range(x.shape[1]):
            diff = xb[rows[unsure], j] - y[at[unsure], j]
            d += diff * diff
        near = np.ones(len(rows), bool)
        near[unsure] = d <= eps * eps
        yield start + rows[near], at[near], d[near] if distances else None


def search(left: DataFrame, right: DataFrame, cols: Sequence[str], eps: float,
           result: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray, np.ndarray | None], pd.DataFrame], schema: str,
           distances: bool = False) -> DataFrame:
    """``result`` of all pairs within ``eps`` of each region (rows with equal ``_region``), block by block.

    It gets their squared distances only with ``distances``.  All columns must be numbers.
    """
    names = [f.name for f in T.StructType.fromDDL(schema)]

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        x, y = (t[list(cols)].to_numpy(np.float64) for t in (a, b))
        found = [result(a, b, *block) for block in pairs_within(x, y, eps, distances)] if len(a) and len(b) else []
        return pd.concat(found)[names] if found else pd.DataFrame({n: [] for n in names})

    slots = 4 * parallelism(left.sparkSession)
    a, b = (t.repartition(slots, "_region").groupBy("_region") for t in (left, right))
    return a.cogroup(b).applyInPandas(run, schema)
