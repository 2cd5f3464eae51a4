"""Feature jobs over a folder of shop tables: one function per query.

Each function takes a SparkSession and the folder holding
``shop_customers``, ``shop_products``, ``shop_orders`` and ``shop_returns``
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.operators import features as feat
from refundlens.operators import history
from refundlens.sources.tables import load_shop_tables


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order x return x catalogue fact table."""
    return feat.order_facts(load_shop_tables(spark, data_dir))


def price_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th-percentile catalogue price and the number of products at or above it."""
    return feat.price_threshold(load_shop_tables(spark, data_dir).products)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_activity(load_shop_tables(spark, data_dir))


def return_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.return_timing_features(load_shop_tables(spark, data_dir))


def expensive_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.expensive_return_rate(load_shop_tables(spark, data_dir))


def rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rejection_rate(load_shop_tables(spark, data_dir))


def suspicious_reason_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.suspicious_reason_rate(load_shop_tables(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_features(load_shop_tables(spark, data_dir))


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen customer features as they stood at the end of every active month."""
    return history.customer_feature_history(load_shop_tables(spark, data_dir))


def product_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.product_return_stats(load_shop_tables(spark, data_dir).returns)


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.product_order_counts(load_shop_tables(spark, data_dir).orders)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_shop_tables(spark, data_dir)
    return feat.product_stats(t.orders, t.returns)


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.product_exposure(load_shop_tables(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.engineer_features(load_shop_tables(spark, data_dir))


def days_to_return_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to return derived from the order and return dates, for every pair."""
    t = load_shop_tables(spark, data_dir)
    return feat.days_to_return_fallback(t.orders, t.returns)


def category_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.category_base_rate(load_shop_tables(spark, data_dir).products)


def top_n(df: DataFrame, order, n: int) -> DataFrame:
    """The first n rows in ``order`` with a 1-based rank; a bounded top-k."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_return_rate_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n customers returning the largest share of their orders."""
    act = feat.customer_activity(load_shop_tables(spark, data_dir))
    ranked = top_n(act, [F.desc("return_rate"), F.asc("customer_id")], n)
    return ranked.select("rank", "customer_id", "total_orders", "total_returns", "return_rate")
