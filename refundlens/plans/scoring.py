"""Batch scoring job and the detector queries built on it.

``run_scoring`` is the batch job: it reads the four shop tables with their
declared schemas, keeps the feature table persisted while the detectors run,
writes the scored table under the shared folder, and reports the highest
scored customers and the detector metrics.  Report queries read the written
scores, so rerunning a report never refits a detector.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens import __version__
from refundlens.functions.exprs import DEFAULT_THRESHOLD
from refundlens.operators import dbscan, evaluation, iforest, scoring
from refundlens.operators import features as feat
from refundlens.operators.features import FEATURES, FeatureParams
from refundlens.operators.saved_detectors import fit_detectors, score_with
from refundlens.operators.sampling import exact_sample as draw_exact_sample
from refundlens.operators.scoring import DetectorParams
from refundlens.operators.vectors import assemble, scaled_names, standardize, with_scaled, zscores
from refundlens.sources.storage import (
    absolute,
    complete_attempt,
    current_version,
    input_fingerprint,
    mark_complete,
    new_attempt,
    remember,
    shared_dir,
    write_mode,
)
from refundlens.sources.tables import SHOP_FILES, ShopTables, load_shop_tables, table_path
from refundlens.session import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """Outputs of one scoring job."""

    scored: DataFrame
    path: str
    top: DataFrame
    metrics: DataFrame


def _shop_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, f) for f in SHOP_FILES.values()]


def scored_key(spark: SparkSession, data_dir: str, fp: FeatureParams, dp: DetectorParams) -> str:
    """Folder of the scored tables of these inputs, parameters and code."""
    data_dir = current_version(spark, data_dir) or data_dir
    key = input_fingerprint(spark, _shop_paths(absolute(data_dir)), repr((fp, dp, __version__)))
    return f"{shared_dir(spark)}/refundlens/scored/{key}"


def score_tables(t: ShopTables, fp: FeatureParams = FeatureParams(),
                 dp: DetectorParams = DetectorParams()) -> DataFrame:
    """Score already loaded tables (nothing written); the feature table stays persisted."""
    features = materialize(feat.engineer_features(t, fp))
    return scoring.score(features, t.customers, dp)


def scored_location(spark: SparkSession, data_dir: str, fp: FeatureParams = FeatureParams(),
                    dp: DetectorParams = DetectorParams(), refresh: bool = False,
                    output: str | None = None) -> str:
    """Path of the written scored table of ``data_dir``, scoring and writing it when needed.

    Without ``output`` a finished table of the same inputs, parameters and
    code is reused; otherwise the table goes to a new folder, so nothing
    written earlier is replaced.  An explicit ``output`` must not exist
    unless this run wrote it.
    """
    key = scored_key(spark, data_dir, fp, dp)
    if output is None and not refresh:
        found = complete_attempt(spark, key)
        if found:
            return found
    path = output or new_attempt(key)
    scored = score_tables(load_shop_tables(spark, data_dir), fp, dp)
    scored.write.mode(write_mode(path)).parquet(path)
    remember(path)
    write_report(spark, path)
    if output is None:
        mark_complete(spark, key, path)
    return path


def write_report(spark: SparkSession, path: str, top_n: int = 10, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Write the highest-scored customers and the detector metrics beside the scores, as ``_report/top`` and ``_report/metrics``.

    Readers of the scored table skip the folder, as its name starts with an underscore.
    """
    scored = spark.read.parquet(path)
    metrics = evaluation.detector_metrics(scored).unionByName(evaluation.composite_metrics(scored, threshold))
    for name, table in (("top", evaluation.top_suspicious(scored, top_n)), ("metrics", metrics)):
        table.coalesce(1).write.mode(write_mode(path)).parquet(f"{path}/_report/{name}")


def scored_table(spark: SparkSession, data_dir: str, fp: FeatureParams = FeatureParams(),
                 dp: DetectorParams = DetectorParams(), refresh: bool = False,
                 output: str | None = None) -> DataFrame:
    """The written scored table of ``data_dir`` (see ``scored_location``)."""
    return spark.read.parquet(scored_location(spark, data_dir, fp, dp, refresh, output))


def run_scoring(spark: SparkSession, data_dir: str, output: str | None = None, top_n: int = 10,
                threshold: float = 0.33, fp: FeatureParams = FeatureParams(),
                dp: DetectorParams = DetectorParams(), refresh: bool = False) -> ScoringRun:
    """Score, write, and report the top customers and the detector metrics."""
    path = scored_location(spark, data_dir, fp, dp, refresh=refresh, output=output)
    scored = spark.read.parquet(path)
    top = evaluation.top_suspicious(scored, top_n)
    metrics = evaluation.detector_metrics(scored).unionByName(evaluation.composite_metrics(scored, threshold))
    for row in top.collect():
        log.info("top %s: %s score=%.3f", row["rank"], row["customer_id"], row["fraud_score"])
    for row in metrics.collect():
        log.info("%s: precision=%.3f recall=%.3f f1=%.3f", row["method"], row["precision"], row["recall"], row["f1"])
    return ScoringRun(scored, path, top, metrics)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(feat.engineer_features(load_shop_tables(spark, data_dir)))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir)
    return with_scaled(f, FEATURES).select("customer_id", *scaled_names(FEATURES))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's fifteen features as one vector in detector order."""
    return assemble(feat.engineer_features(load_shop_tables(spark, data_dir)))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised to zero mean and unit population deviation."""
    return standardize(_features(spark, data_dir))


def zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-feature z-score and the statistical outlier vote."""
    return zscores(_features(spark, data_dir))


def dbscan_point_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact core / border / noise classification of every customer."""
    return dbscan.point_types(_points(spark, data_dir), scaled_names(FEATURES))


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density cluster labels of every customer."""
    return dbscan.clusters(_points(spark, data_dir), scaled_names(FEATURES))


def exact_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) customers with orders, drawn uniformly."""
    ids = materialize(feat.engineer_features(load_shop_tables(spark, data_dir)).select("customer_id"))
    return draw_exact_sample(ids, n, seed)


def dbscan_sampled_noise(spark: SparkSession, data_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Density noise flag, exact up to sample_size customers, nearest-sample beyond."""
    return dbscan.sampled_noise(_points(spark, data_dir), scaled_names(FEATURES), sample_size=sample_size)


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest score and vote of every customer."""
    return iforest.isolation_forest(_points(spark, data_dir), scaled_names(FEATURES))


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three votes and the fraud score after clearing customers without returns."""
    s = scored_table(spark, data_dir)
    return s.select("customer_id", "total_returns", *scoring.FLAGS, "fraud_score")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table: 15 features, three votes, fraud score and labels."""
    return run_scoring(spark, data_dir).scored


def score_new_customers(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1),
                        detectors: str | None = None) -> DataFrame:
    """Flags and fraud score of the customers whose first order is not before ``cutoff``.

    The detectors are those saved in the folder ``detectors``.  Without one,
    they are fitted on the orders and returns before the cutoff and saved in a
    new folder first; the scores then come from the saved files.
    """
    t = load_shop_tables(spark, data_dir)
    orders = t.orders.where(F.col("order_date") < F.lit(cutoff))
    if detectors is None:
        detectors = new_attempt(f"{shared_dir(spark)}/refundlens/detectors")
        before = t.replace(orders=orders, returns=t.returns.where(F.col("return_date") < F.lit(cutoff)))
        fit_detectors(materialize(feat.engineer_features(before)), detectors)
    new = feat.engineer_features(t).join(orders.select("customer_id").distinct(), "customer_id", "left_anti")
    return score_with(spark, detectors, new)
