"""Report queries over the scored table and the shop tables.

These are the tables behind the investigation views: filtered suspicious
customers, review queues, headline figures, distributions, correlations,
deep-dive lookups and return trends.  Joins against customer- or
product-keyed tables go through ``lookup_join``, because one guest account
or one popular product may hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions import exprs as X
from refundlens.operators.joins import lookup_join
from refundlens.operators.quantiles import approx_percentiles, exact_percentiles
from refundlens.operators.scoring import labels
from refundlens.sources.tables import ShopTables
from refundlens.session import materialize

CORRELATION_COLUMNS = (
    "return_rate",
    "avg_return_days",
    "late_return_rate",
    "suspicious_reason_rate",
    "expensive_return_rate",
    "fraud_score",
)


def suspicious_customers(scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD,
                         min_return_rate: float = 0.0) -> DataFrame:
    """Scored customers with fraud_score >= threshold and return_rate >= the minimum."""
    keep = (F.col("fraud_score") >= F.lit(threshold)) & (F.col("return_rate") >= F.lit(min_return_rate))
    return scored.where(keep)


def risk_levels(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", "fraud_score", X.risk_level(F.col("fraud_score")).alias("risk_level"))


def label_status(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Investigator status of every ordering customer."""
    ordering = orders.select("customer_id").distinct()
    joined = ordering.join(labels(customers), "customer_id", "left")
    return joined.select(
        "customer_id", "is_fraudster", "fraud_type",
        X.label_status(F.col("is_fraudster"), F.col("fraud_type")).alias("label_status"),
    )


def review_queue(scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD, min_return_rate: float = 0.0,
                 n: int = 20) -> DataFrame:
    """The top n suspicious customers with risk level and label status."""
    order = [F.desc("fraud_score"), F.asc("customer_id")]
    top = suspicious_customers(scored, threshold, min_return_rate).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "customer_id", "fraud_score",
        X.risk_level(F.col("fraud_score")).alias("risk_level"),
        X.label_status(F.col("is_fraudster"), F.col("fraud_type")).alias("label_status"),
        "return_rate", "total_returns", "late_return_rate",
    )


def overview_kpis(scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD,
                  min_return_rate: float = 0.0) -> DataFrame:
    """Customers analysed, suspicious and labelled counts and shares, mean suspicious return rate."""
    sus = (F.col("fraud_score") >= F.lit(threshold)) & (F.col("return_rate") >= F.lit(min_return_rate))
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(sus).cast("long").alias("suspicious_customers"),
        F.count_if(F.col("is_fraudster")).cast("long").alias("actual_fraudsters"),
        F.avg(F.when(sus, F.col("return_rate"))).alias("avg_return_rate"),
    )
    return agg.select(
        "total_customers",
        "suspicious_customers",
        X.ratio(F.col("suspicious_customers"), F.col("total_customers")).alias("suspicious_share"),
        "actual_fraudsters",
        X.ratio(F.col("actual_fraudsters"), F.col("total_customers")).alias("fraudster_share"),
        "avg_return_rate",
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy("fraud_score", "is_fraudster").agg(F.count(F.lit(1)).alias("customers"))


def feature_correlation(scored: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``; null when a column is constant."""
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.regr_sxx(F.col(a), F.col(a)).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.regr_sxy(F.col(a), F.col(cols[j])).alias(f"c{i}_{j}"))
    wide = scored.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            vi, vj = F.col(f"v{i}"), F.col(f"v{j}")
            constant = (vi == 0) | (vj == 0) | vi.isNull() | vj.isNull()
            if i == j:
                value = F.when(constant, F.lit(None).cast("double")).otherwise(F.lit(1.0))
            else:
                cov = F.col(f"c{min(i, j)}_{max(i, j)}")
                value = F.when(constant, F.lit(None).cast("double")).otherwise(
                    X.ratio_or_null(cov, F.sqrt(vi * vj))
                )
            pairs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                  value.alias("correlation")))
    return wide.select(F.inline(F.array(*pairs)))


def dataset_summary(t: ShopTables) -> DataFrame:
    """Row counts of the four tables, returns per 100 orders and labelled fraudsters."""
    counts = [
        df.agg(F.count(F.lit(1)).alias(name)).withColumn("_k", F.lit(0))
        for name, df in (("customers", t.customers), ("products", t.products),
                         ("orders", t.orders), ("returns", t.returns))
    ]
    fraudsters = (
        t.customers.where(F.col("is_fraudster"))
        .agg(F.count_distinct("customer_id").alias("labelled_fraudsters"))
        .withColumn("_k", F.lit(0))
    )
    row = counts[0]
    for c in counts[1:] + [fraudsters]:
        row = row.join(c, "_k")
    return row.select(
        "customers", "products", "orders", "returns",
        X.ratio_or_null(100.0 * F.col("returns"), F.col("orders")).alias("return_pct"),
        "labelled_fraudsters",
    )


def _fraud_type_rates(activity: DataFrame, customers: DataFrame) -> DataFrame:
    typed = labels(customers).where(F.col("is_fraudster") & F.col("fraud_type").isNotNull())
    # One row per labelled ordering customer; read by several stages below.
    return materialize(activity.select("customer_id", "return_rate").join(typed, "customer_id", "inner"))


def _box(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    q = materialize(quartiles)
    joined = lookup_join(values, q, "fraud_type", "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    v = F.col("return_rate")
    whiskers = joined.groupBy("fraud_type").agg(
        F.min("return_rate").alias("min"),
        F.max("return_rate").alias("max"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
    )
    outside = joined.join(whiskers.select("fraud_type", "lower_whisker", "upper_whisker"), "fraud_type").groupBy(
        "fraud_type"
    ).agg(F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).cast("long").alias("outliers"))
    out = q.join(whiskers, "fraud_type").join(outside, "fraud_type")
    return out.select(
        "fraud_type", F.col("n").cast("long").alias("customers"), "min", "q1", "median", "q3", "max",
        "lower_whisker", "upper_whisker", "outliers",
    )


def return_rate_by_fraud_type(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Box-plot statistics of return rate per confirmed fraud type, exact quartiles."""
    values = _fraud_type_rates(activity, customers)
    quartiles = exact_percentiles(values, "return_rate", [0.25, 0.5, 0.75], by=["fraud_type"],
                                  names=["q1", "median", "q3"])
    return _box(values, quartiles)


def approx_return_rate_by_fraud_type(activity: DataFrame, customers: DataFrame,
                                     accuracy: int = 1_000) -> DataFrame:
    """The same box-plot statistics with sketch quartiles (rank error <= n / accuracy)."""
    values = _fraud_type_rates(activity, customers)
    quartiles = approx_percentiles(values, "return_rate", [0.25, 0.5, 0.75], by=["fraud_type"],
                                   accuracy=accuracy, names=["q1", "median", "q3"])
    return _box(values, quartiles)


def customer_return_reasons(returns: DataFrame) -> DataFrame:
    """Each customer's return reasons with counts, shares and rank (by count, then reason)."""
    counted = (
        returns.where(F.col("customer_id").isNotNull() & F.col("return_reason").isNotNull())
        .groupBy("customer_id", "return_reason")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    per_customer = Window.partitionBy("customer_id")
    ordered = per_customer.orderBy(F.desc("returns"), F.asc("return_reason"))
    return counted.select(
        "customer_id", "return_reason", "returns",
        (F.col("returns") / F.sum("returns").over(per_customer)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


def watch_list(customers: DataFrame) -> DataFrame:
    """Distinct ids of customers labelled as fraudsters: the deep-dive batch."""
    return customers.where(F.col("is_fraudster")).select("customer_id").distinct()


def customer_profile(scored: DataFrame, ids: DataFrame) -> DataFrame:
    found = lookup_join(scored, ids, "customer_id", "left_semi")
    return found.select(
        "customer_id", "fraud_score", "is_fraudster", "fraud_type", "return_rate", "total_orders",
        "total_returns", "avg_return_days",
    )


def customer_order_history(orders: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(orders, ids, "customer_id", "left_semi").select(*orders.columns)


def customer_return_timeline(returns: DataFrame, ids: DataFrame) -> DataFrame:
    found = lookup_join(returns, ids, "customer_id", "left_semi")
    return found.select(
        "customer_id", "return_date", "days_to_return", "return_status", "return_reason",
        F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("refund_amount"),
    )


def return_propensity(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Expected return probability per order row from the product prior and fraud type.

    It reads investigator labels, so it must never feed a detector.
    """
    prior = products.select(
        "product_id",
        F.when(F.col("category").isin(*X.HIGH_RETURN_CATEGORIES), F.lit(X.HIGH_RETURN_PRIOR))
        .otherwise(F.lit(X.DEFAULT_RETURN_PRIOR)).alias("base"),
    )
    typed = labels(customers).select(
        "customer_id", F.when(F.col("is_fraudster"), F.col("fraud_type")).alias("fraud_type")
    )
    o = orders.select("order_id", "customer_id", "product_id")
    with_base = lookup_join(o, prior, "product_id", "left")
    with_type = lookup_join(with_base, typed, "customer_id", "left")
    base = F.col("base")
    ft = F.col("fraud_type")
    prob = (
        F.when(base.isNull(), F.lit(None).cast("double"))
        .when(ft == "excessive_returner", F.least(F.lit(0.8), 4.0 * base))
        .when(ft.isin("wardrobing", "empty_box"), F.least(F.lit(0.6), 2.5 * base))
        .otherwise(base)
    )
    return with_type.select("order_id", "customer_id", "product_id", "base", "fraud_type",
                            prob.alias("return_probability"))


def returns_with_category(returns: DataFrame, products: DataFrame) -> DataFrame:
    r = returns.select("return_id", "order_id", "customer_id", "product_id", "return_date", "return_reason")
    joined = lookup_join(r, products.select("product_id", "category"), "product_id", "left")
    return joined.select("return_id", "order_id", "customer_id", "product_id", "return_date", "return_reason",
                         "category")


def flag_returns(returns: DataFrame, scored: DataFrame, threshold: float = X.DEFAULT_THRESHOLD) -> DataFrame:
    """Returns of scored customers with the score, the suspicious flag and the month."""
    r = returns.select("order_id", "customer_id", "product_id", "return_date", "days_to_return")
    s = scored.select("customer_id", "fraud_score")
    joined = lookup_join(r, s, "customer_id", "inner")
    return joined.select(
        "order_id", "customer_id", "product_id", "return_date", "days_to_return", "fraud_score",
        (F.col("fraud_score") >= F.lit(threshold)).alias("flagged"),
        X.month_of(F.col("return_date")).alias("month"),
    )


def monthly_return_trend(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("flagged")).cast("long").alias("flagged_returns"),
        F.count_if(~F.col("flagged")).cast("long").alias("unflagged_returns"),
    )


def flagged_returns_by_category(flagged: DataFrame, products: DataFrame) -> DataFrame:
    f = flagged.where(F.col("flagged")).select("product_id")
    joined = lookup_join(f, products.select("product_id", "category"), "product_id", "inner")
    counted = joined.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("flagged_returns")
    )
    return counted.orderBy(F.desc("flagged_returns"), F.asc("category"))


def return_timing_summary(flagged: DataFrame) -> DataFrame:
    """Days-to-return distribution of flagged versus unflagged customers' returns."""
    d = flagged.where(F.col("days_to_return").isNotNull()).select("flagged", "days_to_return")
    moments = d.groupBy("flagged").agg(
        F.avg("days_to_return").alias("mean"),
        F.stddev_samp("days_to_return").alias("std"),
        F.min("days_to_return").alias("min"),
        F.max("days_to_return").alias("max"),
    )
    q = exact_percentiles(d, "days_to_return", [0.25, 0.5, 0.75], by=["flagged"],
                          names=["p25", "p50", "p75"], groups_bounded=True)
    out = q.join(moments, "flagged")
    return out.select("flagged", F.col("n").cast("long").alias("n"), "mean", "std", "min", "p25", "p50", "p75",
                      "max")
