"""Customer features as they stood at every month's end.

All thirteen features are ratios of sums over orders and returns, so a month's
features come from running totals: every order and every return adds its share
in the month in which both are known, and one window per customer sums the
months up.  No month recomputes an earlier one, and a later order or return
cannot change the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions.exprs import month_of
from refundlens.operators.features import (
    CUSTOMER_FEATURES,
    FeatureParams,
    expensive_price,
    order_rows,
    return_aggregates,
    returns_with_days,
    select_features,
)
from refundlens.operators.joins import lookup_join
from refundlens.session import materialize
from refundlens.sources.tables import ShopTables

_COUNTS = ("total_orders", "total_returns", "spent_n", "days_n", "quick_n", "late_n", "expensive_n", "rejected_n",
           "suspicious_n", "returned_categories")
_AMOUNTS = ("spent_sum", "refund_sum", "days_sum")


def _event(month: Column, **shares: Column) -> Column:
    """What one month adds to the totals; shares not named are 0."""
    zero = {**dict.fromkeys(_COUNTS, F.lit(0)), **dict.fromkeys(_AMOUNTS, F.lit(0.0))}
    kinds = {**dict.fromkeys(_COUNTS, "long"), **dict.fromkeys(_AMOUNTS, "double")}
    fields = [F.coalesce(value, zero[name]).cast(kinds[name]).alias(name) for name, value in (zero | shares).items()]
    return F.struct(month.alias("month"), *fields)


def _order_events(expensive: Column) -> Column:
    """The events of one order row: the order, its returns month by month, and months that only name a return.

    An order's amount counts once for every return, and once without any, so
    its first return adds no amount.  A return dated before its order counts
    from the order's month on.
    """
    w, amount, ordered = F.col("w"), F.col("total_amount"), F.col("order_month")
    known = F.when(amount.isNotNull(), w)

    def returned(r: Column, i: Column) -> Column:
        more = r["r_rows"] - F.when(i == 0, 1).otherwise(0)
        return _event(
            F.greatest(ordered, r["month"]),
            total_returns=r["r_ret"] * w, spent_sum=amount * w * more, spent_n=known * more,
            refund_sum=r["r_refund"] * w, days_sum=r["r_days_sum"] * w, days_n=r["r_days_n"] * w,
            quick_n=r["r_quick"] * w, late_n=r["r_late"] * w, expensive_n=F.when(expensive, r["r_ret"] * w),
            rejected_n=r["r_rejected"] * w, suspicious_n=r["r_suspicious"] * w,
        )

    returns = F.coalesce(F.col("returns"), F.array())
    return F.concat(
        F.array(_event(ordered, total_orders=F.lit(1), spent_sum=amount * w, spent_n=known)),
        F.transform(returns, returned),
        F.transform(F.filter(returns, lambda r: r["month"] < ordered), lambda r: _event(r["month"])),
    )


def customer_feature_history(t: ShopTables, p: FeatureParams = FeatureParams()) -> DataFrame:
    """The thirteen customer features per customer and month with an order or a return, from the first order on.

    The features of a month are those of ``customer_features`` over the
    orders and returns dated before the next month; the catalogue counts
    whole.  Rows without a date belong to no month.
    """
    dated = returns_with_days(t.orders, t.returns).where(F.col("return_date").isNotNull())
    monthly = return_aggregates(dated.withColumn("month", month_of(F.col("return_date"))), p, ("order_id", "month"))
    row = F.struct("month", *[c for c in monthly.columns if c.startswith("r_")])
    returns = monthly.groupBy("order_id").agg(F.array_sort(F.collect_list(row)).alias("returns"))

    orders = order_rows(t.orders.where(F.col("order_date").isNotNull())).withColumn("order_month", month_of(F.col("order_date")))
    catalogue = t.products.select("product_id", "category", "price")
    facts = lookup_join(orders.join(returns, "order_id", "left"), catalogue, "product_id", "left",
                        max_broadcast_rows=p.max_broadcast_rows)
    facts = materialize(facts.select("customer_id", "order_month", "w", "total_amount", "category", "price", "returns"))

    events = facts.select("customer_id", F.inline(_order_events(F.col("price") >= expensive_price(t, p))))
    firsts = facts.where(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(F.min("order_month").alias("m"))
    events = events.unionByName(firsts.select("customer_id", F.inline(F.array(_event(F.col("m"), returned_categories=F.lit(1))))))

    totals = (*_COUNTS, *_AMOUNTS)
    months = events.groupBy("customer_id", "month").agg(*[F.sum(c).alias(c) for c in totals])
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select("customer_id", "month", *[F.sum(c).over(so_far).alias(c) for c in totals])
    return select_features(running.where("total_orders > 0"), CUSTOMER_FEATURES, ("customer_id", "month"))
