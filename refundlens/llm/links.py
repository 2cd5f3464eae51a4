"""Compare all members of many groups with each other, in bounded blocks.

Groups of candidates may be tiny or hold thousands of members.  Members are
dealt into blocks of bounded size; every pair of blocks of a group is compared
in one array operation.  No pair is ever written: a comparison yields the
number of links of each member and a few edges that span the linked members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import materialize, ship_package

BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20
#: Most tasks that share the comparisons of one group, and copies of its rows that this takes.
MAX_TASKS = 8

#: (payloads of one block, payloads of another) -> boolean matrix of linked pairs.
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest linked index of every node of a square boolean matrix, by spreading labels."""
    labels = np.arange(len(links))
    while True:
        new = np.minimum(labels, np.where(links, labels[None, :], len(links)).min(1))
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _rows(column: pa.ListArray, i: int) -> tuple[list[bytes], np.ndarray, list[bytes]]:
    rows = column[i].values
    return rows.field(0).to_pylist(), np.array(rows.field(1)), rows.field(2).to_pylist()


def _compare_block(compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each block: per block the number of links and the root (as a place in the block) of every member."""
    def run(batches):
        for batch in batches:
            counts, roots = [], []
            for i in range(batch.num_rows):
                _, copies, payload = _rows(batch.column(3), i)
                linked = compare(payload, payload)
                np.fill_diagonal(linked, False)
                counts.append(linked @ copies)
                roots.append(_roots(linked))
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.list_(pa.int64())), pa.array(roots, pa.list_(pa.int64()))],
                                  names=["grp", "blocks", "block", "rows", "links", "roots"])
    return run


def _compare_blocks(compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between two blocks: the members' numbers of links, and one edge for each pair of roots that links connect."""
    def run(batches):
        for batch in batches:
            nodes, counts, others = [], [], []
            for i in range(batch.num_rows):
                (ids, copies, payload), (ids2, copies2, payload2) = (_rows(batch.column(k), i) for k in (0, 1))
                roots, roots2 = (np.array(batch.column(k)[i].values) for k in (2, 3))
                linked = compare(payload, payload2)
                for members, n in ((ids, linked @ copies2), (ids2, copies @ linked)):
                    some = np.flatnonzero(n)
                    nodes += [members[k] for k in some]
                    counts += n[some].tolist()
                    others += [None] * len(some)
                a, b = np.nonzero(linked)
                for x, y in np.unique(np.stack([roots[a], roots2[b]], 1), axis=0):
                    nodes.append(ids[x])
                    counts.append(0)
                    others.append(ids2[y])
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(counts, pa.int64()), pa.array(others, pa.binary())],
                                  names=["node", "links", "root"])
    return run


def linked_members(members: DataFrame, compare: Compare) -> DataFrame:
    """Links between members of the same group: rows ``node``, ``links``, ``root``.

    ``members`` has ``grp``, ``node`` (binary), ``copies`` (rows that the node
    stands for) and ``payload`` (binary, what ``compare`` needs).  Sum ``links``
    for each node.  Rows whose ``root`` is not null are edges, which connect
    exactly the nodes that links connect: one for each member with links in its
    own block, and between two blocks one for each pair of their roots, so edges
    grow with the members and not with the pairs of blocks.
    """
    ship_package(members.sparkSession)
    sizes = (members.groupBy("grp").agg(F.count("*").alias("n"), F.sum(F.length("payload")).alias("bytes")).where("n > 1")
             .select("grp", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).alias("blocks")))
    item = F.struct("node", "copies", "payload")
    blocks = (members.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .groupBy("grp", "blocks", "block").agg(F.collect_list(item).alias("rows")))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
    blocks = materialize(blocks.mapInArrow(_compare_block(compare), f"{kinds}, links array<long>, roots array<long>"))
    inner = (blocks.select(F.transform("rows", lambda r: r["node"]).alias("nodes"), "links", "roots")
             .select("nodes", "links", "roots", F.posexplode("nodes").alias("k", "node"))
             .select("node", F.get("links", F.col("k")).alias("links"), F.get("nodes", F.get("roots", F.col("k")).cast("int")).alias("root"))
             .where("links > 0"))
    # The blocks of a large group are dealt over several tasks, each of which gets all blocks to compare them with.
    many = blocks.where("blocks > 1").withColumn("tasks", F.least(F.lit(MAX_TASKS), F.ceil(F.col("blocks") / MAX_TASKS)))
    a = many.withColumn("task", F.col("block") % F.col("tasks")).alias("a")
    b = many.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).alias("b")
    meet = (F.col("a.grp") == F.col("b.grp")) & (F.col("a.task") == F.col("b.task")) & (F.col("a.block") < F.col("b.block"))
    cross = (a.join(b, meet).select(*(F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("rows", "roots") for side in "ab"))
             .mapInArrow(_compare_blocks(compare), "node binary, links long, root binary"))
    return inner.union(cross)
