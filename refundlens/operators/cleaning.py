"""Clean the shop tables: one spelling per value, no copied rows, no returns of unknown orders."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from refundlens.session import materialize
from refundlens.sources.tables import SHOP_FILES, ShopTables, table_path

# The spellings that reports and features compare with.
CATEGORIES = ("Electronics", "Fashion", "Home & Garden", "Sports", "Books", "Beauty", "Jewelry", "Automotive", "Toys", "Health")
RETURN_REASONS = ("Defective item", "Wrong size", "Not as described", "Changed mind", "Damaged in shipping", "Wrong item sent",
                  "Quality issues", "Empty box received", "Item used/worn", "Better price found")
RETURN_STATUSES = ("Approved", "Rejected", "Pending")

SPELLINGS = {"products": {"category": CATEGORIES}, "returns": {"return_reason": RETURN_REASONS, "return_status": RETURN_STATUSES}}


def respelled(value: Column, canonical: tuple[str, ...]) -> Column:
    """The canonical value that equals ``value`` but for letter case and white space around it, else ``value``."""
    known = F.create_map(*[F.lit(x) for c in canonical for x in (c.lower(), c)])
    return F.coalesce(F.try_element_at(known, F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))), value)


def unify(df: DataFrame, spellings: dict[str, tuple[str, ...]]) -> tuple[DataFrame, Observation]:
    """``df`` respelled and without rows equal in every column; counts ``rows`` and ``respelled`` are observed on the way."""
    new = {c: respelled(F.col(c), values) for c, values in spellings.items()}
    same = reduce(and_, (value.eqNullSafe(F.col(c)) for c, value in new.items()), F.lit(True))
    seen = Observation()
    marked = df.select("*", same.alias("_same")).observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_same")).alias("respelled"))
    return marked.select([new.get(c, F.col(c)).alias(c) for c in df.columns]).distinct(), seen


def write_clean(t: ShopTables, folder: str) -> list[tuple]:
    """Write the cleaned tables to ``folder``; (table, rows, respelled, copies, quarantined, written) of each.

    Returns whose order is in no order row go to ``quarantine`` below the
    folder.  Every table is read once; the counts come from the same pass.
    """
    spark = t.orders.sparkSession
    reports = []
    for key, df in t.items():
        name = SHOP_FILES[key]
        clean, seen = unify(df, SPELLINGS.get(key, {}))
        apart = 0
        if key == "returns":
            clean = materialize(clean)
            orders = t.orders.select("order_id").distinct()
            path = table_path(f"{folder}/quarantine", name)
            clean.join(orders, "order_id", "left_anti").select(clean.columns).write.parquet(path)
            apart = spark.read.parquet(path).count()
            clean = clean.join(orders, "order_id", "left_semi").select(clean.columns)
        clean.write.parquet(table_path(folder, name))
        written = spark.read.parquet(table_path(folder, name)).count()
        counts = seen.get
        reports.append((name, counts["rows"], counts["respelled"], counts["rows"] - apart - written, apart, written))
    return reports
