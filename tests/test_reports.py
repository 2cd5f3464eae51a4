"""Evaluation and report operators on small made-up scored tables."""

import math

from refundlens.operators import evaluation as ev
from refundlens.operators import marketplace as mkt
from refundlens.operators import reports as rp

SCORED = "customer_id string, fraud_score double, is_fraudster boolean, fraud_type string, return_rate double, " \
         "total_returns long, late_return_rate double, suspicious_reason_rate double, isolation_anomaly boolean, " \
         "dbscan_anomaly boolean, statistical_anomaly boolean, avg_return_days double, expensive_return_rate double"


def scored(spark):
    rows = [
        ("a", 1.0, True, "wardrobing", 0.5, 2, 0.5, 0.5, True, True, True, 10.0, 0.5),
        ("b", 1 / 3, False, None, 0.2, 1, 0.0, 0.0, True, False, False, 3.0, 0.0),
        ("c", 0.0, True, None, 0.0, 0, 0.0, 0.0, False, False, False, 0.0, 0.0),
        ("d", 0.0, False, None, 0.1, 1, 0.0, 0.0, False, False, False, 5.0, 0.0),
        ("e", 2 / 3, None, None, 0.9, 3, 1.0, 0.3, True, True, False, 28.0, 1.0),
    ]
    return spark.createDataFrame(rows, SCORED)


def test_confusion_cells_skip_unknown_labels(spark):
    r = ev.confusion_matrix(scored(spark)).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (1, 1, 1, 1)
    assert r["labelled_fraud"] == 2 and r["labelled_honest"] == 2
    m = ev.composite_metrics(scored(spark)).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.5, 0.5, 0.5)


def test_detector_metrics_and_long_form(spark):
    rows = {r["method"]: r for r in ev.detector_metrics(scored(spark)).collect()}
    assert set(rows) == {"Isolation Anomaly", "Dbscan Anomaly", "Statistical Anomaly"}
    assert rows["Statistical Anomaly"]["precision"] == 1.0 and rows["Statistical Anomaly"]["recall"] == 0.5
    long = ev.metrics_long(ev.detector_metrics(scored(spark))).collect()
    assert len(long) == 9 and {r["metric"] for r in long} == {"Precision", "Recall", "F1-Score"}


def test_metrics_without_labels(spark):
    s = scored(spark).drop("is_fraudster").selectExpr("*", "cast(null as boolean) as is_fraudster")
    assert ev.detector_metrics(s).count() == 0
    row = ev.composite_metrics(s).first()
    assert (row["method"], row["tp"], row["fp"], row["tn"], row["fn"]) == ("Composite Score", 0, 0, 0, 0)


def test_threshold_sweep_laws(spark):
    rows = ev.threshold_sweep(scored(spark)).collect()
    assert [r["threshold"] for r in rows] == [k / 10 for k in range(11)]
    assert rows[0]["tn"] == 0 and rows[0]["fn"] == 0
    assert rows[1]["tp"] == rows[3]["tp"] and rows[4]["tp"] == rows[6]["tp"]
    assert len({r["tp"] + r["fn"] for r in rows}) == 1


def test_risk_levels_and_label_status(spark):
    got = {r["customer_id"]: r for r in rp.review_queue(scored(spark)).collect()}
    assert got["a"]["risk_level"] == "HIGH" and got["e"]["risk_level"] == "MEDIUM" and got["b"]["risk_level"] == "MEDIUM"
    assert got["a"]["label_status"] == "wardrobing" and got["e"]["label_status"] == "Unknown"
    assert got["b"]["label_status"] == "No"
    assert [r["customer_id"] for r in sorted(got.values(), key=lambda r: r["rank"])] == ["a", "e", "b"]


def test_overview_kpis(spark):
    r = rp.overview_kpis(scored(spark)).first()
    assert r["total_customers"] == 5 and r["suspicious_customers"] == 3 and r["actual_fraudsters"] == 2
    assert math.isclose(r["avg_return_rate"], (0.5 + 0.2 + 0.9) / 3)


def test_correlation_constant_column_is_null(spark):
    s = scored(spark).selectExpr("*", "1.0 as const")
    rows = {(r["feature_a"], r["feature_b"]): r["correlation"]
            for r in rp.feature_correlation(s, ["return_rate", "fraud_score", "const"]).collect()}
    assert len(rows) == 9 and rows[("const", "const")] is None and rows[("return_rate", "return_rate")] == 1.0
    assert rows[("return_rate", "fraud_score")] == rows[("fraud_score", "return_rate")]


def test_timing_summary_example(spark):
    df = spark.createDataFrame([(True, float(d)) for d in (1, 2, 3, 10)] + [(False, 4.0)],
                               "flagged boolean, days_to_return double")
    got = {r["flagged"]: r for r in rp.return_timing_summary(df).collect()}
    t = got[True]
    assert t["n"] == 4 and t["mean"] == 4.0 and math.isclose(t["std"], 4.0825, abs_tol=1e-4)
    assert (t["p25"], t["p50"], t["p75"]) == (1.75, 2.5, 4.75)
    assert got[False]["std"] is None


def test_first_item_takes_first_non_null_per_column(spark):
    # Made-up item lines: the first line has no price.
    items = spark.createDataFrame([("O1", 2, "Y", "S2", 5.0), ("O1", 1, "X", "S1", None), ("O1", 1, "X", "S1", None)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, price double")
    r = mkt.first_item_per_order(items).first()
    assert (r["order_item_id"], r["product_id"], r["seller_id"], r["price"]) == (1, "X", "S1", 5.0)


def test_negative_review_beats_cancellation(spark):
    reviews = spark.createDataFrame([("O1", 1), ("O1", 2), ("O2", 5), ("O3", None)], "order_id string, review_score int")
    orders = spark.createDataFrame([("O1", "canceled"), ("O4", "canceled"), ("O5", "Canceled")],
                                   "order_id string, order_status string")
    got = {r["order_id"]: r["return_reason"] for r in mkt.return_signals(
        mkt.negative_review_signals(reviews), mkt.canceled_order_signals(orders)).collect()}
    assert got == {"O1": "Negative review", "O4": "Order canceled"}
