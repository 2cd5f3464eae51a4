"""Feature definitions on the hand-built tables, including every awkward case."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from refundlens.operators import features as feat
from refundlens.operators.features import FEATURES
from tests.fixtures import EXPECTED_FEATURES, T0, feature_tables


def _by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_fifteen_features_match_hand_values(spark):
    got = _by_customer(feat.engineer_features(feature_tables(spark)))
    assert set(got) == set(EXPECTED_FEATURES)
    for cid, expected in EXPECTED_FEATURES.items():
        for name, value in expected.items():
            assert math.isclose(got[cid][name], value, rel_tol=1e-12, abs_tol=1e-12), (cid, name, got[cid][name])


def test_feature_columns_in_detector_order(spark):
    df = feat.engineer_features(feature_tables(spark))
    assert df.columns == ["customer_id", *FEATURES]
    assert all(r[c] is not None for r in df.collect() for c in FEATURES)


def test_price_threshold_is_exact_and_inclusive(spark):
    row = feat.price_threshold(feature_tables(spark).products).first()
    assert row["price_threshold"] == 40.0
    assert row["expensive_products"] == 2


def test_features_do_not_depend_on_partitioning(spark):
    t = feature_tables(spark)
    shuffled = t.replace(orders=t.orders.repartition(5), returns=t.returns.repartition(3))
    a = _by_customer(feat.engineer_features(t))
    b = _by_customer(feat.engineer_features(shuffled))
    assert a == b


def test_repeated_order_rows_multiply_like_the_fact_table(spark):
    t = feature_tables(spark)
    doubled = t.replace(orders=t.orders.unionByName(t.orders.where(F.col("order_id") == "O4")))
    got = _by_customer(feat.customer_activity(doubled))["C2"]
    # Two copies of O4, each matching both returns: four fact rows.
    assert got["total_orders"] == 1
    assert got["total_returns"] == 4
    assert got["total_spent"] == 160.0


def test_days_fallback_floors_fractional_days(spark):
    from refundlens.sources import schemas

    orders = spark.createDataFrame(
        [("A", "C", "P", dt.datetime(2024, 1, 1, 23), None, 1, None, 1.0, None, None)], schemas.ORDERS)
    returns = spark.createDataFrame(
        [("R1", "A", "C", "P", dt.datetime(2024, 1, 2, 1), None, None, None, None, None, None, None, None, None),
         ("R2", "A", "C", "P", dt.datetime(2024, 1, 1, 22), None, None, None, None, None, None, None, None, None)],
        schemas.RETURNS,
    ).drop("days_to_return")
    out = {r["return_id"]: r["derived_days"] for r in feat.days_to_return_fallback(orders, returns).collect()}
    assert out == {"R1": 0.0, "R2": -1.0}
    derived = feat.returns_with_days(orders, returns)
    assert {r["return_id"]: r["days_to_return"] for r in derived.collect()} == {"R1": 0.0, "R2": -1.0}


def test_stored_days_column_is_never_replaced(spark):
    t = feature_tables(spark)
    assert feat.returns_with_days(t.orders, t.returns) is t.returns


def test_order_facts_keeps_order_keys_and_drops_unknown_orders(spark):
    t = feature_tables(spark)
    from refundlens.sources import schemas

    stray = spark.createDataFrame(
        [("RX", "O9", "C9", "P9", T0, "Wrong size", "Approved", 1.0, 1.0, None, None, 1, None, None)],
        schemas.RETURNS)
    facts = feat.order_facts(t.replace(returns=t.returns.unionByName(stray)))
    rows = facts.collect()
    assert len(rows) == 7  # O4 twice, O3 and O5 unreturned, O9 unknown
    assert {r["order_id"] for r in rows} == {"O1", "O2", "O3", "O4", "O5", "O6"}


def test_size_check_gathers_no_rows(spark, monkeypatch):
    from refundlens.operators.joins import is_bounded

    df = spark.range(10)
    monkeypatch.setattr(type(df), "limit", lambda *_: pytest.fail("a limit sends the rows through one task"))
    assert is_bounded(df, 10) and not is_bounded(df, 9)
