"""Saved detectors: a later session scores from the files alone, by the same rules as NumPy."""

import datetime as dt

import numpy as np
import pytest

from refundlens.operators import features as feat
from refundlens.operators.saved_detectors import fit_detectors, score_with
from refundlens.plans.scoring import score_new_customers
from refundlens.sources.tables import load_shop_tables

CUTOFF = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    t = load_shop_tables(spark, sf0001)
    past = t.replace(orders=t.orders.where(f"order_date < '{CUTOFF}'"), returns=t.returns.where(f"return_date < '{CUTOFF}'"))
    return feat.engineer_features(past).toPandas().set_index("customer_id"), feat.engineer_features(t).toPandas().set_index("customer_id")


def test_new_customers_follow_the_saved_detectors(spark, sf0001, tables, tmp_path):
    past, now = tables
    fit_detectors(spark.createDataFrame(past.reset_index()), f"{tmp_path}/d")
    got = {r["customer_id"]: r for r in score_new_customers(spark, sf0001, CUTOFF, f"{tmp_path}/d").collect()}
    new = now[~now.index.isin(past.index)]
    assert set(got) == set(new.index) and len(new) > 10

    h, n = past.to_numpy(float), new.to_numpy(float)
    mean, sd = h.mean(0), h.std(0)
    scaled, fresh = ((x - mean) / np.where(sd > 0, sd, 1) for x in (h, n))
    core = scaled[(((scaled[:, None] - scaled[None]) ** 2).sum(2) <= 0.25).sum(1) >= 5]
    lonely = ~((((fresh[:, None] - core[None]) ** 2).sum(2)) <= 0.25).any(1)
    odd = (np.abs(n - mean) / (sd + 1e-10) > 3).any(1)
    for k, customer in enumerate(new.index):
        row, returned = got[customer], new["total_returns"].iloc[k] > 0
        assert (row["dbscan_anomaly"], row["statistical_anomaly"]) == (lonely[k] and returned, odd[k] and returned), customer
        assert row["fraud_score"] == pytest.approx((row["isolation_anomaly"] + row["dbscan_anomaly"] + row["statistical_anomaly"]) / 3)


def test_detectors_of_no_customers_flag_by_density_only(spark, tables, tmp_path):
    now = spark.createDataFrame(tables[1].reset_index().head(20))
    fit_detectors(now.limit(0), f"{tmp_path}/none")
    rows = score_with(spark, f"{tmp_path}/none", now).collect()
    assert len(rows) == 20 and all(r["dbscan_anomaly"] == (r["total_returns"] > 0) and not r["isolation_anomaly"] for r in rows)
