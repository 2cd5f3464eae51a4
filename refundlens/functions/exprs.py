"""Column expressions and constants shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Return reasons that point at abuse: an empty box sent back, or an item
# returned after use.  Compared exactly (case, spaces and Unicode form).
SUSPICIOUS_REASONS = ("Empty box received", "Item used/worn")

# The return status that counts as a rejection, compared case-sensitively.
REJECTED_STATUS = "Rejected"

# A return within this many days is quick; at or after LATE_DAYS it is late.
QUICK_RETURN_DAYS = 7
LATE_RETURN_DAYS = 25

# Risk bands of the fraud score (compared unrounded, so 2/3 < 0.67).
HIGH_RISK = 0.67
MEDIUM_RISK = 0.33

# Default fraud-score threshold of the dashboards and the composite metrics.
DEFAULT_THRESHOLD = 0.33

# Prior return rate of catalogue categories: the high-return categories and
# the rate of all others.
HIGH_RETURN_CATEGORIES = ("Fashion", "Jewelry")
HIGH_RETURN_PRIOR = 0.15
DEFAULT_RETURN_PRIOR = 0.08

EULER_GAMMA = 0.5772156649


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def month_of(ts: Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def risk_level(score: Column, high: float = HIGH_RISK, medium: float = MEDIUM_RISK) -> Column:
    return (
        F.when(score >= F.lit(high), F.lit("HIGH"))
        .when(score >= F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def label_status(is_fraudster: Column, fraud_type: Column) -> Column:
    """Readable investigator status: Unknown, No, or the fraud type (Yes if untyped)."""
    return (
        F.when(is_fraudster.isNull(), F.lit("Unknown"))
        .when(is_fraudster, F.coalesce(fraud_type, F.lit("Yes")))
        .otherwise(F.lit("No"))
    )


def method_title(name: str) -> str:
    """Flag column name to a display name: 'dbscan_anomaly' -> 'Dbscan Anomaly'."""
    return name.replace("_", " ").title()


def uniform_key(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of (seed, cols): a reproducible random draw per row.

    It depends only on the row's values, so draws do not change with the
    partitioning or the order of rows.
    """
    return F.xxhash64(F.lit(seed), *cols)


def avg_path_length(m: float) -> float:
    """Average unsuccessful-search path length c(m) of a binary search tree."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
