"""What-if tests of the shop's return policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.operators.joins import lookup_join
from refundlens.operators.scoring import labels

LONGEST_WINDOW = 30


def return_window_impact(returns: DataFrame, customers: DataFrame, longest: int = LONGEST_WINDOW) -> DataFrame:
    """What return windows of 1 to ``longest`` days would refuse, per investigator label of the returning customer.

    A return is refused when it came more than ``window_days`` after the
    order; one without a known number of days never is.  Each return falls
    into one bin, the longest window that refuses it, and each customer into
    the bin of their latest return, so one pass over the returns serves all
    windows: a window refuses the bins from its own on.
    """
    days = F.coalesce(F.ceil("days_to_return") - 1, F.lit(0))
    known = labels(customers).select("customer_id", "is_fraudster")
    labelled = lookup_join(returns.select("customer_id", "refund_amount", F.least(F.greatest(days, F.lit(0)), F.lit(longest)).alias("bin")), known, "customer_id")
    per_customer = labelled.groupBy("is_fraudster", "customer_id", "bin").agg(
        F.count(F.lit(1)).alias("returns"), F.sum(F.coalesce("refund_amount", F.lit(0.0))).alias("refunds"))
    latest = (per_customer.where(F.col("customer_id").isNotNull()).groupBy("is_fraudster", "customer_id").agg(F.max("bin").alias("bin"))
              .select("is_fraudster", "bin", F.lit(0).alias("returns"), F.lit(0.0).alias("refunds"), F.lit(1).alias("customers")))
    bins = (per_customer.select("is_fraudster", "bin", "returns", "refunds", F.lit(0).alias("customers")).union(latest)
            .groupBy("is_fraudster", "bin").agg(*[F.sum(c).alias(c) for c in ("returns", "refunds", "customers")]))
    window = F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("window_days")
    refused = F.col("bin") >= F.col("window_days")
    return bins.select("*", window).groupBy("window_days", "is_fraudster").agg(
        F.sum("returns").alias("returns"),
        F.sum(F.when(refused, F.col("returns")).otherwise(0)).alias("refused"),
        F.sum(F.when(refused, F.col("refunds")).otherwise(0.0)).alias("refused_refunds"),
        F.sum(F.when(refused, F.col("customers")).otherwise(0)).alias("refused_customers"),
    )
