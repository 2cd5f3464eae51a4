"""Monthly feature history: the past stays as it was, the present equals the plain features."""

import datetime as dt

from pyspark.sql import functions as F

from refundlens.operators import features as feat
from refundlens.operators.history import customer_feature_history
from tests.fixtures import feature_tables


def _rows(df):
    return {(r["customer_id"], r["month"]): tuple(round(v, 9) if isinstance(v, float) else v for v in r[2:]) for r in df.collect()}


def _spread(spark):
    """The hand-built tables with orders and returns in different months, one return before its order."""
    t = feature_tables(spark)
    months = F.create_map(*[F.lit(x) for pair in {"O1": 1, "O2": 3, "O3": 5, "O4": 2, "O5": 2, "O6": 6}.items() for x in pair])
    orders = t.orders.withColumn("order_date", F.make_timestamp(F.lit(2024), months[F.col("order_id")], F.lit(5), F.lit(0), F.lit(0), F.lit(0)))
    back = F.create_map(*[F.lit(x) for pair in {"O1": 4, "O2": 2, "O4": 7, "O6": 6}.items() for x in pair])
    date = F.make_timestamp(F.lit(2024), back[F.col("order_id")] + F.coalesce(F.floor(F.col("days_to_return") / 7.4), F.lit(0)).cast("int") % 2,
                            F.lit(9), F.lit(0), F.lit(0), F.lit(0))
    return t.replace(orders=orders.unionByName(orders.where("order_id = 'O4'")), returns=t.returns.withColumn("return_date", date))


def test_last_month_equals_current_features(spark):
    t = _spread(spark)
    got = _rows(customer_feature_history(t))
    now = {r["customer_id"]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in feat.customer_features(t).collect()}
    assert {c: got[c, max(m for k, m in got if k == c)] for c, _ in got} == now


def test_every_month_equals_features_of_that_time(spark):
    t = _spread(spark)
    got = _rows(customer_feature_history(t))
    assert len(got) == 9
    for month in sorted({m for _, m in got}):
        end = dt.datetime(2024, int(month[5:]) + 1, 1)
        then = t.replace(orders=t.orders.where(F.col("order_date") < end), returns=t.returns.where(F.col("return_date") < end))
        features = {r["customer_id"]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in feat.customer_features(then).collect()}
        assert {c: v for (c, m), v in got.items() if m == month} == {c: features[c] for c, m in got if m == month}


def test_later_rows_change_no_earlier_month(spark):
    t = _spread(spark)
    later = dt.datetime(2025, 1, 1)
    more = t.replace(orders=t.orders.unionByName(t.orders.limit(3).withColumn("order_date", F.lit(later)).withColumn("order_id", F.concat("order_id", F.lit("x")))),
                     returns=t.returns.unionByName(t.returns.withColumn("return_date", F.lit(later))))
    assert {k: v for k, v in _rows(customer_feature_history(more)).items() if k[1] < "2025"} == _rows(customer_feature_history(t))
