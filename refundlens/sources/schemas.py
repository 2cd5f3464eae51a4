"""Declared schemas of the canonical shop tables and the raw marketplace export.

Columns are always bound by name.  ``REQUIRED`` lists the columns that the
scoring pipeline cannot do without; every other declared column is optional
and is added as a typed null when a source lacks it (see ``tables.conform``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DoubleType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customer_id", S),
    ("registration_date", TS),
    ("location", S),
    ("ip_address", S),
    ("is_fraudster", B),
    ("fraud_type", S),
)

PRODUCTS = _struct(
    ("product_id", S),
    ("category", S),
    ("price", D),
    ("base_return_rate", D),
)

ORDERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("product_id", S),
    ("order_date", TS),
    ("delivery_date", TS),
    ("quantity", I),
    ("unit_price", D),
    ("total_amount", D),
    ("shipping_address", S),
    ("ip_address", S),
)

RETURNS = _struct(
    ("return_id", S),
    ("order_id", S),
    ("customer_id", S),
    ("product_id", S),
    ("return_date", TS),
    ("return_reason", S),
    ("return_status", S),
    ("refund_amount", D),
    ("days_to_return", D),
    ("return_address", S),
    ("tracking_id", S),
    ("quantity_returned", I),
    ("is_fraud", B),
    ("return_shipping_address", S),
)

SHOP_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "returns": RETURNS,
}

# Columns without which scoring cannot run, per canonical table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id", "category", "price"),
    "orders": ("order_id", "customer_id", "product_id", "total_amount"),
    "returns": ("order_id", "return_id", "product_id", "refund_amount"),
}

# Optional columns whose absence changes behaviour instead of becoming null:
# a returns table without days_to_return gets the days derived from dates.
NOT_NULL_FILLED: dict[str, tuple[str, ...]] = {
    "returns": ("days_to_return",),
}

# Raw marketplace export (public e-commerce dump layout, names as exported).
MKT_CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

MKT_PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

MKT_ORDERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

MKT_ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)

MKT_REVIEWS = _struct(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

MKT_SCHEMAS: dict[str, T.StructType] = {
    "customers": MKT_CUSTOMERS,
    "products": MKT_PRODUCTS,
    "orders": MKT_ORDERS,
    "order_items": MKT_ORDER_ITEMS,
    "reviews": MKT_REVIEWS,
}

MKT_REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_city"),
    "products": ("product_id", "product_category_name"),
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_delivered_customer_date"),
    "order_items": ("order_id", "order_item_id", "product_id", "price"),
    "reviews": ("order_id", "review_score"),
}
