"""Exact and approximate percentiles that never hold a whole group in one task.

``exact_percentiles`` returns the linearly interpolated percentile at position
p(n - 1) of each group's sorted values, like ``percentile`` in SQL, but finds
it by distributed selection:

1. an approximate sketch (``percentile_approx``) brackets each target rank,
2. exact counts check the bracket (a wrong bracket falls back to the whole
   group, so the answer is exact whatever the sketch does),
3. only the distinct values inside the bracket are ranked with a window.

The ranked slice holds about ``6 / accuracy`` of a group's distinct values,
so memory per task stays bounded as the data grows, and values are
pre-counted (value, multiplicity) so a value repeated in a third of all rows
is one row.  When every group has at most ``SMALL_GROUP_VALUES`` values (one
cheap count decides), Spark's exact ``percentile`` aggregate does the same in
one pass with a buffer bounded by that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.operators.joins import lookup_join
from refundlens.session import materialize

DEFAULT_ACCURACY = 10_000

# Groups up to this many values use Spark's exact ``percentile`` aggregate,
# whose buffer holds the group's distinct values: bounded by this size.
SMALL_GROUP_VALUES = 1_000_000


def _prob_col(i: int) -> str:
    return f"_p{i}"


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    names: Sequence[str] | None = None,
    groups_bounded: bool = False,
    small_group_values: int = SMALL_GROUP_VALUES,
) -> DataFrame:
    """Per group of ``by``: n and the percentiles ``probs`` of non-null ``value``.

    Output columns: the ``by`` columns, ``n`` (non-null values) and one double
    column per probability, named by ``names`` (default ``_p0``, ``_p1``...).
    Groups without a non-null value have no row.  ``groups_bounded=True``
    states that the groups are few (a boolean flag, say), so the per-group
    brackets may be broadcast; otherwise hot groups are split out.
    """
    keys = list(by)
    global_only = not keys
    if global_only:
        df = df.withColumn("_g", F.lit(0))
        keys = ["_g"]
    names = list(names) if names is not None else [_prob_col(i) for i in range(len(probs))]
    eps = 3.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    largest = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is None or largest <= small_group_values:
        small_out = vals.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), *[F.percentile("_v", float(p)).alias(names[i]) for i, p in enumerate(probs)]
        )
        return small_out.drop("_g") if global_only else small_out
    # Distinct values with multiplicities feed the sketch, the check and the
    # ranking, so they are computed once and kept.
    counted = materialize(vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))

    bounds = []
    for p in probs:
        bounds += [max(0.0, p - eps), min(1.0, p + eps)]
    # The sketch reads every value (not the distinct ones) so its rank
    # guarantee holds with repeated values.
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"),
    )
    sketch = materialize(sketch)
    brackets = sketch.select(
        *keys,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(float(p)).alias("_prob"),
                        F.col("_b")[2 * i].alias("_lo_v"),
                        F.col("_b")[2 * i + 1].alias("_hi_v"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    pos = F.col("_prob") * (F.col("_n") - 1)
    brackets = brackets.select(
        "*",
        F.floor(pos).cast("long").alias("_lo_r"),
        F.ceil(pos).cast("long").alias("_hi_r"),
        (pos - F.floor(pos)).alias("_frac"),
    )

    # Exact check of each bracket: fewer than lo_r values below it and more
    # than hi_r values up to its top.
    small = True if global_only else groups_bounded
    joined = lookup_join(counted, brackets, keys, "inner", broadcast=small)
    checks = joined.groupBy(*keys, "_i").agg(
        F.sum(F.when(F.col("_v") < F.col("_lo_v"), F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_v") <= F.col("_hi_v"), F.col("_c")).otherwise(0)).alias("_upto"),
    )
    checked = brackets.join(checks, keys + ["_i"], "inner")
    ok = (F.col("_below") <= F.col("_lo_r")) & (F.col("_upto") >= F.col("_hi_r") + 1)
    checked = checked.select(
        *keys,
        "_i",
        "_lo_r",
        "_hi_r",
        "_frac",
        F.when(ok, F.col("_lo_v")).otherwise(F.lit(float("-inf"))).alias("_lo_v"),
        F.when(ok, F.col("_hi_v")).otherwise(F.lit(float("inf"))).alias("_hi_v"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )

    cand = lookup_join(counted, checked, keys, "inner", broadcast=small).where(
        (F.col("_v") >= F.col("_lo_v")) & (F.col("_v") <= F.col("_hi_v"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cand.withColumn("_cum", F.sum("_c").over(w))
    first = F.col("_below") + F.col("_cum") - F.col("_c")
    last = F.col("_below") + F.col("_cum") - 1
    picked = ranked.groupBy(*keys, "_i", "_frac").agg(
        F.min(F.when((first <= F.col("_lo_r")) & (F.col("_lo_r") <= last), F.col("_v"))).alias("_a"),
        F.min(F.when((first <= F.col("_hi_r")) & (F.col("_hi_r") <= last), F.col("_v"))).alias("_z"),
    )
    interpolated = picked.select(
        *keys,
        "_i",
        F.when(F.col("_a") == F.col("_z"), F.col("_a"))
        .otherwise(F.col("_a") + F.col("_frac") * (F.col("_z") - F.col("_a")))
        .alias("_q"),
    )
    wide = interpolated.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(names[i]) for i in range(len(probs))]
    )
    out = sketch.select(*keys, F.col("_n").alias("n")).join(wide, keys, "inner")
    return out.drop("_g") if global_only else out


def exact_percentile_value(df: DataFrame, value: str, p: float, accuracy: int = DEFAULT_ACCURACY):
    """The global exact percentile ``p`` as a Python float (None when no value)."""
    row = exact_percentiles(df, value, [p], accuracy=accuracy, names=["_q"]).select("_q").first()
    return None if row is None else row["_q"]


def approx_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 1_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group: n and values whose rank is within n / accuracy of each target.

    A mergeable sketch per partition, so it scales to any group size; the
    answer is always a value present in the group.
    """
    keys = list(by)
    names = list(names) if names is not None else [_prob_col(i) for i in range(len(probs))]
    v = F.col(value).cast("double")
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, list(probs), accuracy).alias("_b"),
    )
    return agg.select(*keys, "n", *[F.col("_b")[i].alias(names[i]) for i in range(len(probs))])
