"""Join strategies that stay safe when one key holds a large share of rows.

``lookup_join`` attaches a keyed lookup table to a large table.  When the
lookup side is provably small (its row count is checked, not assumed) it is
broadcast, so the large side is never shuffled and hot keys cost nothing.
Otherwise the large side is split: rows of hot keys (each holding at least a
``hot_fraction`` share of the rows, hence at most ``1 / hot_fraction`` keys)
join a broadcast slice of the lookup table, and the remaining rows take an
ordinary shuffled join, where no key is hot any more.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 500_000

# A key is hot when it holds at least this share of the large side's rows.
DEFAULT_HOT_FRACTION = 1e-4


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every task counts its own, and only the counts meet."""
    return df.count() <= max_rows


def hot_keys(df: DataFrame, keys: Sequence[str], fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Non-null keys holding at least ``fraction`` of the rows of ``df``.

    The count is map-side combined, so a hot key never lands whole in one
    task, and the result has at most ``1 / fraction`` rows.
    """
    keys = list(keys)
    total = df.agg(F.count(F.lit(1))).scalar()  # one lazy scalar subquery
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counts = df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(fraction)).select(*keys)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast: bool | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_fraction: float = DEFAULT_HOT_FRACTION,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` (inner or left); ``small`` has few rows per key.

    ``broadcast=True`` means the caller has proved ``small`` small (for
    example one row per probability); ``False`` skips the size check and
    takes the split path, which needs no Spark action to plan; ``None``
    checks the row count against ``max_broadcast_rows``.  ``hot`` may
    supply precomputed hot keys of ``big``.  Null keys never match, so rows
    with one go around the shuffled join instead of meeting in one task.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if broadcast is None:
        broadcast = is_bounded(small, max_broadcast_rows)
    if broadcast:
        return big.join(F.broadcast(small), keys, how)
    if hot is None:
        hot = hot_keys(big, keys, hot_fraction)
    hot_b = F.broadcast(hot.select(*keys))
    big_hot = big.join(hot_b, keys, "left_semi")
    big_cold = big.join(hot_b, keys, "left_anti")
    small_hot = F.broadcast(small.join(hot_b, keys, "left_semi"))
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    joined = big_hot.join(small_hot, keys, how).unionByName(big_cold.where(known).join(small, keys, how))
    return joined if how == "inner" else joined.unionByName(big.where(~known), allowMissingColumns=True)
