"""Detectors fitted once on past customers, written, and used on customers who came later.

The folder of saved detectors holds everything that scoring needs:

* ``scale``: mean and population deviation of every feature,
* ``trees``: the isolation forest, with its sample size and score cut,
* ``cores``: the core points of the density classification, as distinct
  standardised vectors.

All are Parquet tables, so any later session can score without the customers
that the detectors were fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.operators import dbscan, iforest, regions
from refundlens.operators.features import FEATURES
from refundlens.operators.scoring import DetectorParams, composite
from refundlens.operators.vectors import max_z_column, moments, scaled_names, with_scaled
from refundlens.session import materialize

_SCALED = scaled_names(FEATURES)


def fit_detectors(features: DataFrame, folder: str, p: DetectorParams = DetectorParams(), id_col: str = "customer_id") -> None:
    """Fit all detectors on ``features`` and write them to ``folder``, which must be new."""
    spark = features.sparkSession
    scale = moments(features, FEATURES)
    schema = ", ".join(f"{name} double" for name in scale)
    spark.createDataFrame([tuple(scale.values())], schema).coalesce(1).write.parquet(f"{folder}/scale")

    points = materialize(with_scaled(features, FEATURES, scale).select(id_col, *_SCALED))
    nodes, psi = iforest.fit_forest(points, _SCALED, id_col, p.n_trees, p.max_samples, p.seed)
    nodes = materialize(nodes)
    scores = materialize(iforest.apply_forest(points, _SCALED, nodes, psi, p.n_trees).select("anomaly_score"))
    cut = F.lit(iforest.quantile_cut(scores, p.contamination)).cast("double")
    nodes.select("*", F.lit(psi).alias("psi"), cut.alias("cut")).coalesce(1).write.parquet(f"{folder}/trees")

    vectors = materialize(dbscan.collapse(points, _SCALED, id_col))
    types = dbscan.classify_vectors(vectors, _SCALED, p.eps, p.min_samples)
    types.where("point_type = 'core'").select(*vectors.columns).write.parquet(f"{folder}/cores")


def score_with(spark: SparkSession, folder: str, features: DataFrame, p: DetectorParams = DetectorParams(),
               id_col: str = "customer_id") -> DataFrame:
    """(id, total_returns, three flags, fraud_score) of ``features`` by the detectors saved in ``folder``.

    A customer is a density anomaly when no saved core point lies within
    ``eps``.  Customers without returns are cleared, as in the batch scoring.
    """
    scale = spark.read.parquet(f"{folder}/scale").first().asDict()
    scaled = with_scaled(features, FEATURES, scale).withColumn("statistical_anomaly", max_z_column(FEATURES, scale) > F.lit(p.z_threshold))
    scaled = materialize(scaled.select(id_col, "total_returns", "statistical_anomaly", *_SCALED))

    trees = spark.read.parquet(f"{folder}/trees")
    forest = trees.select("psi", "cut").first()
    psi, cut = (forest["psi"], forest["cut"]) if forest else (1, None)
    scored = iforest.apply_forest(scaled, _SCALED, trees.drop("psi", "cut"), psi, p.n_trees)
    scored = scored.withColumn("isolation_anomaly", F.coalesce(F.col("anomaly_score") > F.lit(cut).cast("double"), F.lit(False)))

    cores = spark.read.parquet(f"{folder}/cores")
    vectors = materialize(dbscan.collapse(scaled, _SCALED, id_col))
    tree = regions.cut(cores, _SCALED)
    near_core = dbscan.near_any(vectors, regions.at_home(cores.drop("_min_id"), tree, _SCALED), tree, _SCALED, p.eps).withColumn("_near", F.lit(True))
    flagged = scored.select("*", *dbscan.vector_ids(_SCALED)).join(near_core, ["_vid", "_vid2"], "left")
    flags = flagged.select(id_col, "total_returns", "isolation_anomaly", F.col("_near").isNull().alias("dbscan_anomaly"), "statistical_anomaly")
    return composite(flags)
