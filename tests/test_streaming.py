"""Streaming jobs give the batch result after a restart, with rows arriving out of order."""

import math
import os
import tempfile

import pyarrow.parquet as pq

from refundlens.operators import features as feat
from refundlens.operators import marketplace as mkt
from refundlens.sources.tables import load_marketplace, load_shop_tables
from refundlens.streaming import jobs


def _split(src: str, dest: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(paths):
    for p in paths:
        os.replace(p, p[: -len(".pending")])


def _close_rows(a, b, key):
    da = {r[key]: r for r in a}
    db = {r[key]: r for r in b}
    assert set(da) == set(db)
    for k, ra in da.items():
        for x, y in zip(ra, db[k]):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)), (k, ra, db[k])


def test_customer_features_survive_restart_and_late_orders(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-land-")
    root = tempfile.mkdtemp(prefix="run-stream-")
    orders = _split(sf0001, landing, "shop_orders", 4)
    returns = _split(sf0001, landing, "shop_returns", 3)
    static = load_shop_tables(spark, sf0001)
    # First run: every return but only half of the orders have landed.
    _land(returns + orders[:2])
    jobs.stream_customer_features_to(spark, landing, root, t=static, max_files_per_trigger=1).collect()
    # Restart: the remaining orders arrive late.
    _land(orders[2:])
    got = jobs.stream_customer_features_to(spark, landing, root, t=static, max_files_per_trigger=1).collect()
    expected = feat.customer_features(static).collect()
    _close_rows(got, expected, "customer_id")
    # A rerun with nothing new changes nothing.
    again = jobs.stream_customer_features_to(spark, landing, root, t=static).collect()
    _close_rows(again, expected, "customer_id")


def test_return_signals_update_in_place(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-land-")
    root = tempfile.mkdtemp(prefix="run-stream-")
    orders = _split(sf0001, landing, "mkt_orders", 2)
    reviews = _split(sf0001, landing, "mkt_reviews", 3)
    _land(orders)
    jobs.stream_return_signals_to(spark, landing, root).collect()
    _land(reviews)
    got = jobs.stream_return_signals_to(spark, landing, root, max_files_per_trigger=1).collect()
    raw = load_marketplace(spark, sf0001)
    expected = mkt.return_signals(mkt.negative_review_signals(raw.reviews), mkt.canceled_order_signals(raw.orders))
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected.collect()))


def test_tables_written_as_folders_are_streamed_whole(spark, sf0001, tmp_path):
    from refundlens.plans import io
    from refundlens.sources.tables import MKT_FILES

    for name in MKT_FILES.values():
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed = jobs.stream_return_signals(spark, str(tmp_path))
    batch = io.return_signals(spark, str(tmp_path)).select(streamed.columns)
    assert batch.count() > 0
    assert sorted(streamed.collect()) == sorted(batch.collect())
