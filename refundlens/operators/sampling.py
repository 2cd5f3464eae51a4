"""Exact-size uniform sampling without replacement.

Each row gets a 64-bit hash of (seed, key); the sample is the n rows with the
smallest hashes (ties by key).  That is a uniform draw of exactly n rows, and
it depends only on the seed and the keys, never on partitioning or row order.
A first filter keeps rows whose hash lies below a threshold chosen to pass
slightly more than n rows, so the final ordered ``limit`` merges a bounded
number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.functions.exprs import uniform_key

_SPAN = 2**64
_MIN = -(2**63)


def key_threshold(fraction: float) -> int:
    """The value that a uniform 64-bit key stays below with probability ``fraction``."""
    return min(2**63 - 1, _MIN + int(fraction * _SPAN))


def exact_sample(df: DataFrame, n: int, seed: int = 42, key: str = "customer_id",
                 total: int | None = None) -> DataFrame:
    """Exactly min(n, N) distinct rows of ``df`` drawn uniformly; key unique per row."""
    total = df.count() if total is None else total
    keyed = df.withColumn("_h", uniform_key(seed, F.col(key)))
    if total <= n:
        return keyed.drop("_h")
    fraction = min(1.0, (n + 8.0 * math.sqrt(n) + 64.0) / total)
    while True:
        if fraction >= 1.0:
            cand = keyed
            break
        cand = keyed.where(F.col("_h") < F.lit(key_threshold(fraction)))
        if cand.count() >= n:
            break
        fraction = min(1.0, fraction * 2.0)
    return cand.orderBy("_h", key).limit(n).drop("_h")
