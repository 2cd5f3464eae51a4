"""Groups of customer accounts that belong together by the addresses they use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.operators.components import connected_components
from refundlens.operators.joins import lookup_join
from refundlens.session import materialize

# The checkout without an account: one id for many people.
GUEST_ACCOUNT = "CUST_000000000000"


def account_groups(customers: DataFrame, orders: DataFrame, guest: str = GUEST_ACCOUNT) -> DataFrame:
    """(customer_id, group_id, accounts, known_fraudsters) of every account in either table.

    Accounts that share an IP address, directly or through other accounts,
    form a group named after its smallest id.  Addresses are compared as
    written; null and blank ones link nobody, and neither does the guest
    account.  Accounts of an address are linked to its first account only, so
    the links of a busy address grow with its accounts, not with their pairs.
    """
    used = customers.select("customer_id", "ip_address").union(orders.select("customer_id", "ip_address"))
    used = materialize(used.where(F.col("customer_id").isNotNull()).distinct())
    links = used.where(F.col("ip_address").rlike(r"\S") & (F.col("customer_id") != F.lit(guest)))
    first = links.groupBy("ip_address").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = connected_components(lookup_join(links, first, "ip_address", "inner").select("customer_id", "first"))

    fraudsters = customers.where("is_fraudster").select("customer_id", F.lit(1).alias("fraudster")).distinct()
    members = materialize(
        used.select("customer_id").distinct()
        .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").join(fraudsters, "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("group_id"), "fraudster"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"), F.count("fraudster").alias("known_fraudsters"))
    return lookup_join(members.drop("fraudster"), sizes, "group_id", "inner").select("customer_id", "group_id", "accounts", "known_fraudsters")
