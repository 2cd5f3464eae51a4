"""Per-customer behaviour features: the input of every detector.

The analysis is defined over the wide fact table J = orders LEFT JOIN returns
(on order_id) LEFT JOIN catalogue (on the order's product_id), where repeated
order rows and several returns per order multiply rows.  ``order_facts``
builds J itself.  The feature jobs never materialise that fan-out: every
feature is a sum over J rows, so it is computed from

* returns pre-aggregated per order (map-side combined: a hot order costs one
  row per task),
* order rows collapsed per order_id with their multiplicity ``w`` (rows equal
  in order_id are copies),
* one lookup of the product's category, price and return statistics,

and a single aggregation per customer.  A J row of an order with k >= 1
matched returns appears k times, so order-side values are weighted by
``w * max(k, 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundlens.functions import exprs as X
from refundlens.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, is_bounded, lookup_join
from refundlens.operators.quantiles import DEFAULT_ACCURACY, exact_percentiles
from refundlens.sources.tables import ShopTables
from refundlens.session import materialize

ACTIVITY_COLUMNS = (
    "total_orders",
    "total_returns",
    "return_rate",
    "total_spent",
    "total_refunded",
    "avg_order_value",
    "returned_categories",
)

TIMING_COLUMNS = ("avg_return_days", "returns_within_7_days", "late_return_rate")

# The thirteen order and return features, in their fixed output order.
CUSTOMER_FEATURES = (
    "total_orders",
    "total_returns",
    "return_rate",
    "total_spent",
    "total_refunded",
    "avg_order_value",
    "avg_return_days",
    "returns_within_7_days",
    "late_return_rate",
    "returned_categories",
    "expensive_return_rate",
    "rejection_rate",
    "suspicious_reason_rate",
)

PRODUCT_FEATURES = ("avg_product_return_rate", "avg_product_refund")

# All fifteen features in detector input order.
FEATURES = CUSTOMER_FEATURES + PRODUCT_FEATURES


# What features take from the product of an order.
_LOOKED_UP = {"category": "string", "price": "double", "product_return_rate": "double", "avg_refund": "double"}


@dataclass(frozen=True)
class FeatureParams:
    """Knobs of the feature definitions, with the analysis defaults."""

    expensive_quantile: float = 0.75
    quick_days: float = X.QUICK_RETURN_DAYS
    late_days: float = X.LATE_RETURN_DAYS
    suspicious_reasons: tuple[str, ...] = X.SUSPICIOUS_REASONS
    rejected_status: str = X.REJECTED_STATUS
    quantile_accuracy: int = DEFAULT_ACCURACY
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS


# ---------------------------------------------------------------------------
# Return timing
# ---------------------------------------------------------------------------


def days_to_return_fallback(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Pairs of order and return rows with days derived from the two dates.

    derived_days = floor of the fractional days from order_date to
    return_date (23:00 to 01:00 the next day is 0; one hour earlier is -1).
    Used when a returns table has no days_to_return column.
    """
    o = orders.select("order_id", "order_date")
    r = returns.select("order_id", "return_id", "return_date")
    pairs = r.join(o, "order_id")
    return pairs.select(
        "order_id",
        "return_id",
        "order_date",
        "return_date",
        _floor_days(F.col("order_date"), F.col("return_date")).alias("derived_days"),
    )


def _floor_days(start: Column, end: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("double")


def returns_with_days(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns with a days_to_return column, derived only when the column is absent.

    A stored column, even an all-null one, is never replaced.  The derived
    value runs from the order's date (order rows equal in order_id are
    copies, so each order has one date).
    """
    if "days_to_return" in returns.columns:
        return returns
    dates = orders.groupBy("order_id").agg(F.min("order_date").alias("_order_date"))
    joined = returns.join(dates, "order_id", "left")
    return joined.withColumn(
        "days_to_return", _floor_days(F.col("_order_date"), F.col("return_date"))
    ).drop("_order_date")


# ---------------------------------------------------------------------------
# Catalogue and product statistics
# ---------------------------------------------------------------------------


def price_threshold(products: DataFrame, q: float = 0.75, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: the exact q-quantile of catalogue prices and the products at or above it.

    Each catalogue row counts once, zero prices included, not weighted by
    sales; null prices are ignored.  Null threshold and 0 products when no
    price is known.
    """
    t = F.lit(price_threshold_value(products, q, accuracy)).cast("double")
    return products.agg(
        t.alias("price_threshold"),
        F.count_if(F.col("price") >= t).cast("long").alias("expensive_products"),
    )


def price_threshold_value(products: DataFrame, q: float = 0.75,
                          accuracy: int = DEFAULT_ACCURACY) -> float | None:
    """The expensive-price threshold (one small Spark job over the catalogue prices)."""
    row = exact_percentiles(products, "price", [q], accuracy=accuracy, names=["t"]).select("t").first()
    return None if row is None else row["t"]


def product_return_stats(returns: DataFrame) -> DataFrame:
    """Per returned product: return rows with a return_id, and the mean refund."""
    return (
        returns.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("return_id").alias("product_return_count"),
            F.avg("refund_amount").alias("avg_refund"),
        )
    )


def product_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows per non-null product (repeated rows included)."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("product_order_count"))
    )


def product_stats(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per ordered product: orders, returns, return rate and mean refund.

    Products returned but never ordered are absent; a product without
    returns has 0 returns, rate 0 and mean refund 0.  Both inputs are
    aggregated before the join, so the join is one row per key on each side.
    """
    counts = product_order_counts(orders)
    rstats = product_return_stats(returns)
    joined = counts.join(rstats, "product_id", "left")
    return joined.select(
        "product_id",
        "product_order_count",
        F.coalesce(F.col("product_return_count"), F.lit(0)).cast("long").alias("product_return_count"),
        F.coalesce(F.col("avg_refund"), F.lit(0.0)).alias("avg_refund"),
        X.ratio(F.coalesce(F.col("product_return_count"), F.lit(0)), F.col("product_order_count")).alias(
            "product_return_rate"
        ),
    )


def category_base_rate(products: DataFrame) -> DataFrame:
    """Tag each catalogue product with its category's prior return rate."""
    prior = F.when(
        F.col("category").isin(*X.HIGH_RETURN_CATEGORIES), F.lit(X.HIGH_RETURN_PRIOR)
    ).otherwise(F.lit(X.DEFAULT_RETURN_PRIOR))
    return products.select("product_id", "category", prior.alias("prior_return_rate"))


# ---------------------------------------------------------------------------
# The wide fact table
# ---------------------------------------------------------------------------


def order_facts(t: ShopTables, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Orders LEFT JOIN returns LEFT JOIN catalogue: one row per (order row, return row).

    The order's customer_id and product_id win; returns naming unknown
    orders drop; null keys never match.
    """
    returns = returns_with_days(t.orders, t.returns)
    o = t.orders.select("order_id", "customer_id", "product_id", "order_date", "total_amount")
    r = returns.select(
        "order_id",
        "return_id",
        "return_date",
        "return_reason",
        "return_status",
        "refund_amount",
        "days_to_return",
    )
    p = t.products.select("product_id", "category", "price")
    with_returns = o.join(r, "order_id", "left")
    facts = lookup_join(with_returns, p, "product_id", "left", max_broadcast_rows=max_broadcast_rows)
    return facts.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "total_amount",
        "return_id",
        "return_date",
        "return_reason",
        "return_status",
        "refund_amount",
        "days_to_return",
        "category",
        "price",
    )


# ---------------------------------------------------------------------------
# Feature aggregation
# ---------------------------------------------------------------------------


def return_aggregates(returns: DataFrame, p: FeatureParams, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per order_id (or finer ``keys``): the sums over its return rows that features need."""
    has_id = F.col("return_id").isNotNull()
    days = F.col("days_to_return")
    return returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.count("return_id").alias("r_ret"),
        F.sum("refund_amount").alias("r_refund"),
        F.sum(F.when(has_id, days)).alias("r_days_sum"),
        F.count(F.when(has_id, days)).alias("r_days_n"),
        F.count_if(has_id & (days <= F.lit(p.quick_days))).alias("r_quick"),
        F.count_if(has_id & (days >= F.lit(p.late_days))).alias("r_late"),
        F.count_if(F.col("return_status") == F.lit(p.rejected_status)).alias("r_rejected"),
        F.count_if(F.col("return_reason").isin(*p.suspicious_reasons)).alias("r_suspicious"),
    )


def order_rows(orders: DataFrame) -> DataFrame:
    """One row per order_id with the number of identical copies ``w``."""
    return orders.groupBy("order_id").agg(
        F.any_value("customer_id").alias("customer_id"),
        F.any_value("product_id").alias("product_id"),
        F.any_value("total_amount").alias("total_amount"),
        F.any_value("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("w"),
    )


def _product_lookup(t: ShopTables, p: FeatureParams) -> tuple[DataFrame, bool, DataFrame]:
    """Per ordered product: category, price, return rate and mean refund.

    Returns (lookup, broadcastable, hot product keys).  The lookup is
    materialised because its size is checked before it is joined.
    """
    stats = product_stats(t.orders, t.returns)
    catalogue = t.products.select("product_id", "category", "price")
    lookup = stats.join(catalogue, "product_id", "left").select(
        "product_id", "category", "price", "product_return_rate", "avg_refund"
    )
    lookup = materialize(lookup)
    small = is_bounded(lookup, p.max_broadcast_rows)
    hot = None
    if not small:
        total = t.orders.count()
        hot = stats.where(F.col("product_order_count") >= F.lit(total * 1e-4)).select("product_id")
    return lookup, small, hot


def expensive_price(t: ShopTables, p: FeatureParams) -> Column:
    """The price from which a product counts as expensive, as a literal."""
    return F.lit(price_threshold_value(t.products, p.expensive_quantile, p.quantile_accuracy)).cast("double")


def feature_sums(t: ShopTables, p: FeatureParams = FeatureParams(), names: Sequence[str] = FEATURES) -> DataFrame:
    """Per ordering customer: the additive pieces of the features ``names``.

    Product statistics, the catalogue and the price threshold are read only
    for features that need them; pieces of other features are null and cost
    nothing.
    """
    returns = returns_with_days(t.orders, t.returns)
    ra = return_aggregates(returns, p)
    orders = order_rows(t.orders)
    per_order = orders.join(ra, "order_id", "left")
    if set(names) & set(PRODUCT_FEATURES):
        lookup, small, hot = _product_lookup(t, p)
        per_order = lookup_join(per_order, lookup, "product_id", "left", broadcast=small, hot=hot)
    elif set(names) & {"returned_categories", "expensive_return_rate"}:
        catalogue = t.products.select("product_id", "category", "price")
        per_order = lookup_join(per_order, catalogue, "product_id", "left", max_broadcast_rows=p.max_broadcast_rows)
    absent = [(c, kind) for c, kind in _LOOKED_UP.items() if c not in per_order.columns]
    per_order = per_order.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in absent])
    threshold = expensive_price(t, p) if "expensive_return_rate" in names else F.lit(None).cast("double")

    w = F.col("w")
    rows = F.coalesce(F.col("r_rows"), F.lit(0))
    fan = w * F.greatest(rows, F.lit(1))
    ret = F.coalesce(F.col("r_ret"), F.lit(0))
    amount = F.col("total_amount")
    has_product = F.col("product_id").isNotNull()
    expensive = F.coalesce(F.col("price") >= threshold, F.lit(False))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(w * ret).alias("total_returns"),
        F.sum(amount * fan).alias("spent_sum"),
        F.sum(F.when(amount.isNotNull(), fan)).alias("spent_n"),
        F.sum(F.col("r_refund") * w).alias("refund_sum"),
        F.sum(F.col("r_days_sum") * w).alias("days_sum"),
        F.sum(F.col("r_days_n") * w).alias("days_n"),
        F.sum(F.col("r_quick") * w).alias("quick_n"),
        F.sum(F.col("r_late") * w).alias("late_n"),
        F.count_distinct("category").alias("returned_categories"),
        F.sum(F.when(expensive, w * ret)).alias("expensive_n"),
        F.sum(F.col("r_rejected") * w).alias("rejected_n"),
        F.sum(F.col("r_suspicious") * w).alias("suspicious_n"),
        F.sum(F.when(has_product, w)).alias("product_n"),
        F.sum(F.when(has_product, F.coalesce(F.col("product_return_rate"), F.lit(0.0)) * w)).alias("prr_sum"),
        F.sum(F.when(has_product, F.coalesce(F.col("avg_refund"), F.lit(0.0)) * w)).alias("prf_sum"),
    )


def _feature_columns(sums: DataFrame) -> dict[str, Column]:
    n_ret = F.col("total_returns")
    return {
        "total_orders": F.col("total_orders").cast("long"),
        "total_returns": n_ret.cast("long"),
        "return_rate": X.ratio(n_ret, F.col("total_orders")),
        "total_spent": F.coalesce(F.col("spent_sum"), F.lit(0.0)),
        "total_refunded": F.coalesce(F.col("refund_sum"), F.lit(0.0)),
        "avg_order_value": X.ratio(F.col("spent_sum"), F.col("spent_n")),
        "avg_return_days": X.ratio(F.col("days_sum"), F.col("days_n")),
        "returns_within_7_days": F.coalesce(F.col("quick_n"), F.lit(0)).cast("long"),
        "late_return_rate": X.ratio(F.col("late_n"), n_ret),
        "returned_categories": F.col("returned_categories").cast("long"),
        "expensive_return_rate": X.ratio(F.col("expensive_n"), n_ret),
        "rejection_rate": X.ratio(F.col("rejected_n"), n_ret),
        "suspicious_reason_rate": X.ratio(F.col("suspicious_n"), n_ret),
        "avg_product_return_rate": X.ratio(F.col("prr_sum"), F.col("product_n")),
        "avg_product_refund": X.ratio(F.col("prf_sum"), F.col("product_n")),
    }


def select_features(sums: DataFrame, names: Sequence[str], keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    cols = _feature_columns(sums)
    return sums.select(*keys, *[cols[n].alias(n) for n in names])


def _features(t: ShopTables, p: FeatureParams, names: Sequence[str]) -> DataFrame:
    return select_features(feature_sums(t, p, names), names)


def customer_activity(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Order and money activity per ordering customer (features 1-6 and 10)."""
    return _features(t, p, ACTIVITY_COLUMNS)


def return_timing_features(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Mean days to return, quick returns and late-return share per customer."""
    return _features(t, p, TIMING_COLUMNS)


def expensive_return_rate(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Share of returns whose catalogue price is at or above the threshold."""
    return _features(t, p, ("expensive_return_rate",))


def rejection_rate(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Rejected returns per return, per customer."""
    return _features(t, p, ("rejection_rate",))


def suspicious_reason_rate(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Returns citing a suspicious reason per return, per customer."""
    return _features(t, p, ("suspicious_reason_rate",))


def customer_features(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """The thirteen order and return features per ordering customer."""
    return _features(t, p, CUSTOMER_FEATURES)


def product_exposure(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """Mean return rate and mean refund of the products each customer ordered."""
    return _features(t, p, PRODUCT_FEATURES)


def engineer_features(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """All fifteen features per ordering customer, no nulls, in detector order."""
    return _features(t, p, FEATURES)
