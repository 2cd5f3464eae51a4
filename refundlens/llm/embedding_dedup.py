"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Random hyperplanes cut the vectors into cells, several times over.  Inside a
cell the vectors are projected on many lines; on every sorted line a window is
centred on each vector, and the windows in which a pair meets are counted.
Pairs that meet often enough, by a count that keeps all but one in ten thousand
pairs at the threshold, are verified by their cosine in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.components import connected_components
from refundlens.llm.links import linked_members
from refundlens.session import materialize, ship_package

THRESHOLD = 0.95
LINES = 48
#: Unrelated vectors that a cell holds on average.
CELL_ROWS = 160
#: Chance that a pair at the threshold shares no cell, and that it meets in too few windows.
CELL_MISS, COUNT_MISS = 1e-3, 1e-4


def cells(rows: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """Hyperplanes per cut, so that cells stay small, and cuts, so that close pairs share a cell."""
    planes = max(1, math.ceil(math.log2(max(2.0, rows / CELL_ROWS))))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(CELL_MISS) / math.log(1 - same))


def window(threshold: float = THRESHOLD) -> tuple[float, int]:
    """Half width of the windows and the fewest of ``LINES`` windows in which a pair must meet."""
    width = math.sqrt(2 - 2 * threshold)
    p, below, count = math.erf(1 / math.sqrt(2)), 0.0, 0
    while True:
        below += math.comb(LINES, count) * p**count * (1 - p) ** (LINES - count)
        if below > COUNT_MISS:
            return width, count
        count += 1


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


def _place(batches: Iterator[pa.RecordBatch], planes: int, cuts: int) -> Iterator[pa.RecordBatch]:
    """Hash, dimension, cell of each cut and raw doubles of every vector; nulls for vectors without a direction."""
    for batch in batches:
        nodes, keys, payload = [], [], []
        for values in batch.column(1).to_pylist():
            v = np.array(values if values and None not in values else [0.0], np.float64)
            norm = np.linalg.norm(v / max(np.abs(v).max(), 1e-300)) if np.isfinite(v).all() else 0.0
            if norm == 0:
                nodes.append(None), keys.append(None), payload.append(None)
                continue
            v = v + 0.0  # a negative zero equals a zero
            side = (v @ _directions(len(v), planes * cuts, 1) > 0).reshape(cuts, planes)
            cell = (side @ (1 << np.arange(planes, dtype=np.int64))).astype(np.int64)
            nodes.append(hashlib.blake2b(v.tobytes(), digest_size=16).digest())
            keys.append([int(len(v)) << 40 | int(c) for c in cell])
            payload.append(cell.tobytes() + v.tobytes())
        yield pa.record_batch([batch.column(0), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(payload, pa.binary())],
                              names=["vec_id", "node", "cells", "payload"])


def close(left: list[bytes], right: list[bytes], cuts: int, threshold: float) -> np.ndarray:
    """Which pairs of a cell reach the threshold; a pair counts only in the first cut that puts it in one cell."""
    cut = int.from_bytes(left[0][:4], "big")
    cell = [np.stack([np.frombuffer(p, np.int64, cuts, 4) for p in side]) for side in (left, right)]
    a, b = (np.stack([np.frombuffer(p, np.float64, offset=4 + 8 * cuts) for p in side]) for side in (left, right))
    a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    width, least = window(threshold)
    lines = _directions(a.shape[1], LINES, 2)
    meets = np.zeros((len(a), len(b)), np.int16)
    for p, q in zip((a @ lines).T, (b @ lines).T):
        order = np.argsort(q)
        edges = np.zeros((len(a), len(b) + 1), np.int16)
        rows = np.arange(len(a))
        np.add.at(edges, (rows, np.searchsorted(q[order], p - width)), 1)
        np.add.at(edges, (rows, np.searchsorted(q[order], p + width, "right")), -1)
        meets[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int16)
    i, j = np.nonzero(meets >= least)
    keep = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    keep &= ~(cell[0][i, :cut] == cell[1][j, :cut]).any(1)
    out = np.zeros(meets.shape, bool)
    out[i[keep], j[keep]] = True
    return out


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Returns one row per row: ``vec_id``, ``n_links`` (other rows with a cosine
    of at least ``threshold``, equal vectors included), ``component_id``
    (smallest vec_id that links reach, itself included) and ``kept``.  Null
    and zero vectors and those with null or non-finite components link with
    nothing; neither do vectors of different length.
    """
    ship_package(vectors.sparkSession)
    planes, cuts = cells(vectors.count(), threshold)
    rows = materialize(vectors.select("vec_id", F.col("embedding").cast("array<double>"))
                       .mapInArrow(partial(_place, planes=planes, cuts=cuts), "vec_id long, node binary, cells array<long>, payload binary"))
    classes = materialize(rows.where("node is not null").groupBy("node")
                          .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.min("cells").alias("cells"), F.min("payload").alias("payload")))
    members = (classes.select("node", "copies", "payload", F.posexplode("cells").alias("cut", "cell"))
               .select(F.struct("cut", "cell").alias("grp"), "node", "copies",
                       F.concat(F.unhex(F.lpad(F.hex("cut"), 8, "0")), "payload").alias("payload")))
    found = materialize(linked_members(members, partial(close, cuts=cuts, threshold=threshold)))
    component = connected_components(found, "node", "root")
    firsts = component.join(classes, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = component.join(firsts, "component").join(links, "node").select("node", "component_id", "links")
    known = (classes.select("node", "copies", "first").join(linked, "node", "left")
             .select("node", F.coalesce("component_id", "first").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.select("vec_id", "node").join(known, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of links and component of every embedding."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
