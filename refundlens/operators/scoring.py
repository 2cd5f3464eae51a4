"""Three anomaly detectors, their vote and the scored customer table.

``detect`` runs all detectors over one persisted feature table: the moments
are a scalar subquery, the forest and the labelled density sample are small
models (bounded by n_trees * (2 psi - 1) nodes and sample_size rows) that are
broadcast, and a single Arrow pass scores the isolation forest and labels
density noise for every customer, so the feature table is neither joined nor
shuffled again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.operators import dbscan, iforest
from refundlens.operators.features import FEATURES
from refundlens.operators.vectors import max_z_column, moments, scaled_names, with_scaled
from refundlens.session import materialize, parallelism, ship_package

FLAGS = ("isolation_anomaly", "dbscan_anomaly", "statistical_anomaly")

SCORED_COLUMNS = ("customer_id",) + FEATURES + FLAGS + ("fraud_score", "is_fraudster", "fraud_type")


@dataclass(frozen=True)
class DetectorParams:
    """Detector settings, with the analysis defaults."""

    n_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.1
    seed: int = 42
    eps: float = 0.5
    min_samples: int = 5
    sample_size: int = 10_000
    z_threshold: float = 3.0
    grid_dims: int = 4


def _combined_scorer(forest_b, psi, sample_b, cols, max_depth):
    score = iforest.forest_scorer(forest_b, psi, cols, max_depth)
    label = dbscan.nearest_labeller(sample_b, cols)

    def run(batches):
        return label(score(batches))

    return run


def detect(features: DataFrame, p: DetectorParams = DetectorParams(), id_col: str = "customer_id") -> DataFrame:
    """Features plus anomaly_score, max_z and the three raw (unsuppressed) flags."""
    ship_package(features.sparkSession)
    total = features.count()
    m = moments(features, FEATURES)
    scaled = with_scaled(features, FEATURES, m).withColumn("max_z", max_z_column(FEATURES, m))
    scols = scaled_names(FEATURES)
    points = scaled.select(id_col, *scols)

    nodes, psi = iforest.fit_forest(points, scols, id_col, p.n_trees, p.max_samples, p.seed, total=total)
    forest = iforest._forest_arrays(nodes.toPandas(), p.n_trees)
    labelled = dbscan.labelled_sample(points, scols, id_col, p.sample_size, p.eps, p.min_samples, p.seed,
                                      p.grid_dims, total)
    sc = features.sparkSession.sparkContext
    forest_b = sc.broadcast(forest)
    sample_b = sc.broadcast(dbscan.sample_arrays(labelled, scols, id_col))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0

    schema = T.StructType(
        scaled.schema.fields
        + [T.StructField("anomaly_score", T.DoubleType()), T.StructField("dbscan_anomaly", T.BooleanType())]
    )
    spread = scaled.repartition(parallelism(features.sparkSession))
    scored = materialize(spread.mapInPandas(_combined_scorer(forest_b, psi, sample_b, scols, max_depth), schema))
    flagged = iforest.flag_top(scored, p.contamination).drop(*scols)
    return flagged.withColumn("statistical_anomaly", F.col("max_z") > F.lit(p.z_threshold))


def composite(flags: DataFrame) -> DataFrame:
    """fraud_score = true flags / 3; rows without returns are cleared to 0 and all-false."""
    returned = F.col("total_returns") > 0
    cleared = {f: (F.col(f) & returned).alias(f) for f in FLAGS}
    votes = sum(F.col(f).cast("int") for f in FLAGS) / F.lit(3.0)
    score = F.when(returned, votes).otherwise(F.lit(0.0)).alias("fraud_score")
    keep = [F.col(c) for c in flags.columns if c not in FLAGS]
    return flags.select(*keep, *cleared.values(), score)


def labels(customers: DataFrame) -> DataFrame:
    """One investigator label row per customer id (identical repeated rows count once)."""
    return customers.select("customer_id", "is_fraudster", "fraud_type").dropDuplicates(["customer_id"])


def score(features: DataFrame, customers: DataFrame, p: DetectorParams = DetectorParams()) -> DataFrame:
    """The scored table: features, three flags, fraud_score and labels."""
    voted = composite(detect(features, p))
    joined = voted.join(labels(customers), "customer_id", "left")
    return joined.select(*SCORED_COLUMNS)
