"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach: columns ``node``, ``component``.

    Each round takes the smallest label among the neighbours and then follows
    labels of labels, so long chains need logarithmically many rounds.  Every
    round is written to the checkpoint folder, which keeps plans short and
    survives lost executors.  Edges with a null end are ignored; an empty
    table gives an empty result.
    """
    e = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null and a != b")
    both = materialize(e.union(e.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                         .select("node", F.least("node", "m").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("m")))
        spread = (labels.join(near, labels.node == near.a)
                  .select("node", F.col("component").alias("old"), F.least("component", "m").alias("component")))
        far = spread.select(F.col("node").alias("via"), F.col("component").alias("further"))
        jumped = (spread.join(far, spread.component == far.via)
                  .select("node", "old", F.least("component", "further").alias("component")))
        step = materialize(jumped)
        labels = step.select("node", "component")
        if step.where("old != component").isEmpty():
            return labels
