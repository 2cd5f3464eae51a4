"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014).

Every round links the larger neighbours of each node to the smallest node it
knows, then the smaller ones, until each component is one star around its
smallest node.  Long chains halve with every round.  Both steps are an
aggregation, combined before the shuffle, and an equijoin whose other side has
one row per node, so a node with very many neighbours is split by adaptive
execution like any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import materialize


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("low"))
    return both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), "low").distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (two columns of node ids): the smallest node it is connected to.

    Links to oneself and links with a null end connect nothing; a node without
    other links is not in the result.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = materialize(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        stars = materialize(_smaller_to_smallest(materialize(_larger_to_smallest(stars))))
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(stars.select("low", "low").distinct())
