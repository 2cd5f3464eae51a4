"""Evaluation of the detector votes and the composite score against labels.

All counts come from one aggregate over the scored table; a null label falls
in no confusion cell, and a zero denominator gives a metric of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import exprs as X

FLAGS = ("isolation_anomaly", "dbscan_anomaly", "statistical_anomaly")
COMPOSITE_METHOD = "Composite Score"
METRIC_NAMES = (("precision", "Precision"), ("recall", "Recall"), ("f1", "F1-Score"))


def _cells(pred: Column, label: Column | None = None, prefix: str = "") -> list[Column]:
    label = F.col("is_fraudster") if label is None else label
    return [
        F.count_if(pred & label).cast("long").alias(f"{prefix}tp"),
        F.count_if(pred & ~label).cast("long").alias(f"{prefix}fp"),
        F.count_if(~pred & ~label).cast("long").alias(f"{prefix}tn"),
        F.count_if(~pred & label).cast("long").alias(f"{prefix}fn"),
    ]


def with_metrics(cells: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to rows holding tp, fp, tn, fn."""
    p = X.ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = X.ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = cells.select("*", p.alias("precision"), r.alias("recall"))
    f1 = X.ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def confusion_matrix(scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD) -> DataFrame:
    """TP, FP, TN, FN of fraud_score >= threshold, and the labelled class sizes."""
    pred = F.col("fraud_score") >= F.lit(threshold)
    label = F.col("is_fraudster")
    return scored.agg(
        *_cells(pred),
        F.count_if(label).cast("long").alias("labelled_fraud"),
        F.count_if(~label).cast("long").alias("labelled_honest"),
    )


def detector_metrics(scored: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Precision, recall and F1 per detector vote; no rows when nothing is labelled."""
    aggs = [F.count("is_fraudster").alias("_labelled")]
    for i, f in enumerate(flags):
        aggs += _cells(F.col(f), prefix=f"_{i}_")
    wide = scored.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(X.method_title(f)).alias("method"),
                    *[F.col(f"_{i}_{c}").alias(c) for c in ("tp", "fp", "tn", "fn")],
                )
                for i, f in enumerate(flags)
            ]
        )
    )
    cells = wide.where(F.col("_labelled") > 0).select(rows)
    return with_metrics(cells)


def composite_metrics(scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD) -> DataFrame:
    """Precision, recall and F1 of fraud_score >= threshold as method 'Composite Score': always one row."""
    pred = F.col("fraud_score") >= F.lit(threshold)
    cells = scored.agg(*_cells(pred)).select(F.lit(COMPOSITE_METHOD).alias("method"), "tp", "fp", "tn", "fn")
    return with_metrics(cells)


def metrics_long(metrics: DataFrame) -> DataFrame:
    """(method, metric, score) rows, one per method and metric."""
    melted = metrics.select(
        "method",
        F.inline(F.array(*[F.struct(F.lit(label).alias("metric"), F.col(c).alias("score"))
                           for c, label in METRIC_NAMES])),
    )
    return melted


def threshold_sweep(scored: DataFrame, steps: int = 10) -> DataFrame:
    """Composite metrics at thresholds k / steps, k = 0..steps, from one aggregate."""
    hist = scored.groupBy("fraud_score", "is_fraudster").agg(F.count(F.lit(1)).alias("_n"))
    spark = scored.sparkSession
    thresholds = spark.range(steps + 1).select((F.col("id") / F.lit(float(steps))).alias("threshold"))
    grid = hist.withColumn("_k", F.lit(0)).join(F.broadcast(thresholds.withColumn("_k", F.lit(0))), "_k")
    pred = F.col("fraud_score") >= F.col("threshold")
    label = F.col("is_fraudster")
    n = F.col("_n")

    def cell(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    cells = grid.groupBy("threshold").agg(
        cell(pred & label).alias("tp"),
        cell(pred & ~label).alias("fp"),
        cell(~pred & ~label).alias("tn"),
        cell(~pred & label).alias("fn"),
    )
    return with_metrics(cells).orderBy("threshold")


def top_suspicious(scored: DataFrame, n: int = 20) -> DataFrame:
    """The n highest fraud scores (ties to the smaller customer_id), ranked 1..n."""
    order = [F.desc("fraud_score"), F.asc("customer_id")]
    top = scored.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "customer_id", "fraud_score", "return_rate", "total_returns", "late_return_rate",
        "suspicious_reason_rate", "is_fraudster", "fraud_type",
    )
