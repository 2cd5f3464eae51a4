"""Feature vectors, population moments and standardisation.

Moments are one global aggregate (partial per task, merged once); its single
row of 2 x 15 numbers is fetched and attached to every row as literals, so
scaling needs no join and no shuffle and the plans stay small.  Detectors
work on the standardised features as plain double columns, which keeps
distance and split arithmetic inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundlens.operators.features import FEATURES


def scaled_names(cols: Sequence[str]) -> list[str]:
    return [f"s_{c}" for c in cols]


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES, id_col: str = "customer_id",
             out: str = "features") -> DataFrame:
    """Pack ``cols`` (never the id or labels) into an array of doubles; nulls become 0."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return df.select(id_col, arr.alias(out))


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean ``m<i>`` and population deviation ``s<i>`` of each column (one Spark job)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    return df.agg(*aggs).first().asDict()


def _lit(v: float | None) -> Column:
    return F.lit(v).cast("double")


def with_scaled(df: DataFrame, cols: Sequence[str] = FEATURES, m: dict | None = None) -> DataFrame:
    """Add ``s_<col>`` = (x - mean) / population sd; only x - mean where the sd is 0."""
    m = moments(df, cols) if m is None else m
    scaled = []
    for i, (c, name) in enumerate(zip(cols, scaled_names(cols))):
        mean, sd = m[f"m{i}"], m[f"s{i}"]
        x = F.col(c).cast("double")
        if not sd:
            scaled.append((x - _lit(mean)).alias(name))
        else:
            scaled.append(((x - _lit(mean)) / _lit(sd)).alias(name))
    return df.select("*", *scaled)


def standardize(df: DataFrame, cols: Sequence[str] = FEATURES, id_col: str = "customer_id",
                out: str = "scaled") -> DataFrame:
    """(customer_id, scaled array) with every feature standardised across all rows."""
    s = with_scaled(df, cols)
    return s.select(id_col, F.array(*[F.col(n) for n in scaled_names(cols)]).alias(out))


def max_z_column(cols: Sequence[str], m: dict) -> Column:
    """Largest abs(x - mean) / (population sd + 1e-10) over ``cols`` of the row."""
    z = [
        F.abs(F.col(c).cast("double") - _lit(m[f"m{i}"])) / (_lit(m[f"s{i}"]) + F.lit(1e-10))
        for i, c in enumerate(cols)
    ]
    return F.greatest(*z) if len(z) > 1 else z[0]


def zscores(df: DataFrame, cols: Sequence[str] = FEATURES, m: dict | None = None,
            k: float = 3.0, id_col: str = "customer_id") -> DataFrame:
    """max_z per row; flagged when max_z > k and the row has returns."""
    m = moments(df, cols) if m is None else m
    max_z = max_z_column(cols, m)
    return df.select(
        id_col,
        max_z.alias("max_z"),
        ((max_z > F.lit(k)) & (F.col("total_returns") > 0)).alias("statistical_anomaly"),
    )
