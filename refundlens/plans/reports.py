"""Report and evaluation jobs: one ``(spark, data_dir)`` function per query.

Every report reads the written scored table of ``data_dir`` (computed once by
the scoring job and then reused), plus the shop tables where it needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.functions.exprs import DEFAULT_THRESHOLD
from refundlens.operators import evaluation as ev
from refundlens.operators import features as feat
from refundlens.operators import policy
from refundlens.operators import reports as rp
from refundlens.operators.accounts import account_groups as group_accounts
from refundlens.operators.quantiles import approx_percentiles
from refundlens.plans.scoring import scored_table
from refundlens.sources.tables import load_shop_tables


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_table(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, data_dir), DEFAULT_THRESHOLD)


def detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.detector_metrics(_scored(spark, data_dir))


def composite_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.composite_metrics(_scored(spark, data_dir), DEFAULT_THRESHOLD)


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir)
    metrics = ev.detector_metrics(s).unionByName(ev.composite_metrics(s, DEFAULT_THRESHOLD))
    return ev.metrics_long(metrics)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scored(spark, data_dir))


def top_suspicious(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return ev.top_suspicious(_scored(spark, data_dir), n)


def suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = rp.suspicious_customers(_scored(spark, data_dir), DEFAULT_THRESHOLD, 0.0)
    return s.select("customer_id", "fraud_score", "return_rate", "total_returns")


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.risk_levels(_scored(spark, data_dir))


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.label_status(t.orders, t.customers)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.review_queue(_scored(spark, data_dir), DEFAULT_THRESHOLD, 0.0, 20)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.overview_kpis(_scored(spark, data_dir), DEFAULT_THRESHOLD, 0.0)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.score_distribution(_scored(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.feature_correlation(_scored(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.dataset_summary(load_shop_tables(spark, data_dir))


def return_rate_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.return_rate_by_fraud_type(feat.customer_activity(t), t.customers)


def approx_return_rate_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.approx_return_rate_by_fraud_type(feat.customer_activity(t), t.customers)


def approx_price_threshold(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Sketch 75th-percentile price (rank error <= n / accuracy) and products at or above it."""
    products = load_shop_tables(spark, data_dir).products
    row = approx_percentiles(products, "price", [0.75], accuracy=accuracy, names=["t"]).select("t").first()
    t = F.lit(None if row is None else row["t"]).cast("double")
    return products.agg(
        t.alias("price_threshold"),
        F.count_if(F.col("price") >= t).cast("long").alias("expensive_products"),
    )


def customer_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.customer_return_reasons(load_shop_tables(spark, data_dir).returns)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.customer_profile(_scored(spark, data_dir), rp.watch_list(t.customers))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.customer_order_history(t.orders, rp.watch_list(t.customers))


def customer_return_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    returns = feat.returns_with_days(t.orders, t.returns)
    return rp.customer_return_timeline(returns, rp.watch_list(t.customers))


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.return_propensity(t.orders, t.products, t.customers)


def returns_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return rp.returns_with_category(t.returns, t.products)


def _flagged(spark: SparkSession, data_dir: str) -> tuple:
    t = load_shop_tables(spark, data_dir)
    returns = feat.returns_with_days(t.orders, t.returns)
    return rp.flag_returns(returns, _scored(spark, data_dir), DEFAULT_THRESHOLD), t


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir)[0]


def monthly_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_return_trend(_flagged(spark, data_dir)[0])


def flagged_returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged, t = _flagged(spark, data_dir)
    return rp.flagged_returns_by_category(flagged, t.products)


def return_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.return_timing_summary(_flagged(spark, data_dir)[0])


def return_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns, refunds and customers that return windows of 1 to 30 days would refuse."""
    t = load_shop_tables(spark, data_dir)
    return policy.return_window_impact(feat.returns_with_days(t.orders, t.returns), t.customers)


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share addresses, directly or through others, with the known fraudsters of each group."""
    t = load_shop_tables(spark, data_dir)
    return group_accounts(t.customers, t.orders)
