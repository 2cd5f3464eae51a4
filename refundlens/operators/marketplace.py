"""Normalise a raw marketplace export into the four canonical shop tables.

The export has no returns and no labels.  Orders keep one product (their
first item); returns are proxies built from return signals: a poor review
(score 2 or lower) or a cancellation, one signal per order with a negative
review winning.  Every step is an aggregation or a join on a key that is
unique on at least one side; per-order and per-product reductions are
map-side combined, so a popular product or seller never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.sources import schemas
from refundlens.sources.tables import MarketplaceTables, ShopTables, conform

NEGATIVE_REVIEW = "Negative review"
ORDER_CANCELED = "Order canceled"
CANCELED_STATUS = "canceled"
PROXY_RETURN_DAYS = 30


def marketplace_customers(customers: DataFrame) -> DataFrame:
    """Canonical customers: id and city; attributes the export lacks are typed nulls."""
    return customers.select(
        "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("registration_date"),
        F.col("customer_city").alias("location"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("boolean").alias("is_fraudster"),
        F.lit(None).cast("string").alias("fraud_type"),
    )


def item_prices(items: DataFrame) -> DataFrame:
    """Mean non-null item price per product over every item row."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("price").alias("price"))
    )


def marketplace_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Canonical catalogue with price backfilled as the mean sold item price."""
    base = products.select("product_id", F.col("product_category_name").alias("category"))
    joined = base.join(item_prices(items), "product_id", "left")
    return joined.select("product_id", "category", "price", F.lit(None).cast("double").alias("base_return_rate"))


def first_item_per_order(items: DataFrame) -> DataFrame:
    """Per order, the first non-null value of each item column in order_item_id order.

    Values may come from different item rows; a column null on every row
    stays null.  Identical repeated rows change nothing.
    """
    seq = F.col("order_item_id")

    def first_non_null(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(seq, F.col(c))))

    return items.groupBy("order_id").agg(
        F.min("order_item_id").alias("order_item_id"),
        first_non_null("product_id").alias("product_id"),
        first_non_null("seller_id").alias("seller_id"),
        first_non_null("price").alias("price"),
    )


def marketplace_orders(orders: DataFrame, first_items: DataFrame) -> DataFrame:
    """Canonical one-product orders; quantity is the first item's sequence number."""
    f = first_items.select(
        "order_id", F.col("product_id"), F.col("order_item_id").alias("quantity"), F.col("price").alias("unit_price")
    )
    joined = orders.join(f, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("order_purchase_timestamp").alias("order_date"),
        F.col("order_delivered_customer_date").alias("delivery_date"),
        F.col("quantity").cast("int").alias("quantity"),
        "unit_price",
        (F.col("unit_price") * F.col("quantity").cast("double")).alias("total_amount"),
        F.lit(None).cast("string").alias("shipping_address"),
        F.lit(None).cast("string").alias("ip_address"),
    )


def negative_review_signals(reviews: DataFrame, max_score: int = 2) -> DataFrame:
    """Every review scored max_score or lower as a 'Negative review' signal (a bag)."""
    return reviews.where(F.col("review_score") <= F.lit(max_score)).select(
        "order_id", F.lit(NEGATIVE_REVIEW).alias("return_reason")
    )


def canceled_order_signals(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'canceled' as 'Order canceled' signals."""
    return orders.where(F.col("order_status") == F.lit(CANCELED_STATUS)).select(
        "order_id", F.lit(ORDER_CANCELED).alias("return_reason")
    )


def return_signals(negative: DataFrame, canceled: DataFrame) -> DataFrame:
    """One signal per order; a negative review wins over a cancellation."""
    ranked = negative.withColumn("_priority", F.lit(0)).unionByName(canceled.withColumn("_priority", F.lit(1)))
    return ranked.groupBy("order_id").agg(F.min_by("return_reason", "_priority").alias("return_reason"))


def marketplace_returns(orders: DataFrame, signals: DataFrame, first_items: DataFrame) -> DataFrame:
    """Proxy return records for orders with a signal, in the canonical returns layout."""
    signalled = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(signals, "order_id", "inner")
    with_item = signalled.join(first_items.select("order_id", "product_id"), "order_id", "left")
    return with_item.select(
        F.concat(F.lit("RET_"), F.col("order_id")).alias("return_id"),
        "order_id",
        "customer_id",
        "product_id",
        (F.col("order_purchase_timestamp") + F.expr(f"INTERVAL {PROXY_RETURN_DAYS} DAYS")).alias("return_date"),
        "return_reason",
        F.lit(1).cast("int").alias("quantity_returned"),
        F.lit(None).cast("double").alias("refund_amount"),
        F.lit("Approved").alias("return_status"),
        F.lit(float(PROXY_RETURN_DAYS)).alias("days_to_return"),
        F.lit(None).cast("string").alias("return_shipping_address"),
        F.lit(None).cast("boolean").alias("is_fraud"),
    )


def normalize(raw: MarketplaceTables) -> ShopTables:
    """The four canonical tables of a marketplace export, as lazy DataFrames."""
    first = first_item_per_order(raw.order_items)
    signals = return_signals(negative_review_signals(raw.reviews), canceled_order_signals(raw.orders))
    return ShopTables(
        customers=marketplace_customers(raw.customers),
        products=marketplace_products(raw.products, raw.order_items),
        orders=marketplace_orders(raw.orders, first),
        returns=marketplace_returns(raw.orders, signals, first),
    )


def as_canonical(t: ShopTables) -> ShopTables:
    """Conform normalised tables to the declared shop schemas for scoring."""
    return ShopTables(
        customers=conform(t.customers, schemas.CUSTOMERS),
        products=conform(t.products, schemas.PRODUCTS),
        orders=conform(t.orders, schemas.ORDERS),
        returns=conform(t.returns, schemas.RETURNS),
    )
