"""Small hand-built shop tables with the awkward cases the features must handle.

All ids, amounts and labels are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from refundlens.sources import schemas
from refundlens.sources.tables import ShopTables, conform

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def feature_tables(spark: SparkSession) -> ShopTables:
    """Five products (75th percentile price exactly 40), five customers, six orders, five returns.

    C1 hits the inclusive boundaries (7 and 25 days, price at the threshold),
    C2 has one order returned twice (fan-out), C3 never returns, C4 has null
    amount, product and refund, C5 has no orders.  All returns share one
    return_id, as a legacy exporter writes them.
    """
    products = spark.createDataFrame(
        [("P1", "Books", 10.0, None), ("P2", "Fashion", 20.0, None), ("P3", "Fashion", 30.0, None),
         ("P4", "Jewelry", 40.0, None), ("P5", "Toys", 50.0, None)],
        schemas.PRODUCTS,
    )
    customers = spark.createDataFrame(
        [("C1", None, "Lyon", None, True, "wardrobing"), ("C2", None, None, None, False, None),
         ("C3", None, None, None, False, None), ("C4", None, None, None, None, None),
         ("C5", None, None, None, False, None)],
        schemas.CUSTOMERS,
    )
    o = [
        ("O1", "C1", "P4", 40.0), ("O2", "C1", "P2", 20.0), ("O3", "C1", "P1", 30.0),
        ("O4", "C2", "P2", 40.0), ("O5", "C3", "P3", 30.0), ("O6", "C4", None, None),
    ]
    orders = spark.createDataFrame(
        [(oid, c, p, T0, T0 + dt.timedelta(days=2), 1, None, amt, "1 Main St\nTown", None) for oid, c, p, amt in o],
        schemas.ORDERS,
    )
    r = [
        ("O1", "C1", "P4", 25.0, "Item used/worn", "Rejected", 0.0),
        ("O2", "C1", "P2", 7.0, "Wrong size", "Approved", 18.0),
        ("O4", "C2", "P2", 7.5, "Empty box received", "Approved", 30.0),
        ("O4", "C2", "P2", None, "Changed mind", "Approved", 6.0),
        ("O6", "C4", None, 30.0, "Order canceled", "Approved", None),
    ]
    returns = spark.createDataFrame(
        [("RET_00000000", oid, c, p, T0 + dt.timedelta(days=10), reason, status, refund, days,
          None, None, 1, None, None) for oid, c, p, days, reason, status, refund in r],
        schemas.RETURNS,
    )
    return ShopTables(customers, products, orders, returns)


# Expected features of feature_tables, by customer (C5 has no orders, so no row).
EXPECTED_FEATURES = {
    "C1": dict(total_orders=3, total_returns=2, return_rate=2 / 3, total_spent=90.0, total_refunded=18.0,
               avg_order_value=30.0, avg_return_days=16.0, returns_within_7_days=1, late_return_rate=0.5,
               returned_categories=3, expensive_return_rate=0.5, rejection_rate=0.5, suspicious_reason_rate=0.5,
               avg_product_return_rate=5 / 6, avg_product_refund=6.0),
    "C2": dict(total_orders=1, total_returns=2, return_rate=2.0, total_spent=80.0, total_refunded=36.0,
               avg_order_value=40.0, avg_return_days=7.5, returns_within_7_days=0, late_return_rate=0.0,
               returned_categories=1, expensive_return_rate=0.0, rejection_rate=0.0, suspicious_reason_rate=0.5,
               avg_product_return_rate=1.5, avg_product_refund=18.0),
    "C3": dict(total_orders=1, total_returns=0, return_rate=0.0, total_spent=30.0, total_refunded=0.0,
               avg_order_value=30.0, avg_return_days=0.0, returns_within_7_days=0, late_return_rate=0.0,
               returned_categories=1, expensive_return_rate=0.0, rejection_rate=0.0, suspicious_reason_rate=0.0,
               avg_product_return_rate=0.0, avg_product_refund=0.0),
    "C4": dict(total_orders=1, total_returns=1, return_rate=1.0, total_spent=0.0, total_refunded=0.0,
               avg_order_value=0.0, avg_return_days=30.0, returns_within_7_days=0, late_return_rate=1.0,
               returned_categories=0, expensive_return_rate=0.0, rejection_rate=0.0, suspicious_reason_rate=0.0,
               avg_product_return_rate=0.0, avg_product_refund=0.0),
}


def canonical(t: ShopTables) -> ShopTables:
    return ShopTables(
        conform(t.customers, schemas.CUSTOMERS), conform(t.products, schemas.PRODUCTS),
        conform(t.orders, schemas.ORDERS), conform(t.returns, schemas.RETURNS),
    )
