"""Published outputs: a rerun replaces them, loaders read them, and cleaning is done after one pass."""

import pytest

from refundlens.plans import io, scoring
from refundlens.sources.storage import current_version, publish
from refundlens.sources.tables import load_shop_tables
from tests.fixtures import canonical, feature_tables


def _source(tables, folder):
    for key, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/shop_{key}.parquet")
    return str(folder)


def test_cleaning_twice_changes_nothing(spark, sf0001, tmp_path):
    first = {r["table"]: r for r in io.clean_shop_tables(spark, sf0001, f"{tmp_path}/clean").collect()}
    assert sum(r["respelled"] for r in first.values()) > 0 and sum(r["copies"] for r in first.values()) > 0
    for r in io.clean_shop_tables(spark, f"{tmp_path}/clean", f"{tmp_path}/again").collect():
        assert (r["respelled"], r["copies"], r["quarantined"]) == (0, 0, 0)
        assert r["rows"] == r["written"] == first[r["table"]]["written"]


def test_a_rerun_replaces_the_output_and_a_failed_one_does_not(spark, tmp_path):
    t = canonical(feature_tables(spark))
    source, out = _source(t, tmp_path / "in"), f"{tmp_path}/out"
    io.clean_shop_tables(spark, source, out)
    assert load_shop_tables(spark, out).orders.count() == 6
    _source(t.replace(orders=t.orders.where("order_id != 'O6'")), tmp_path / "in")
    report = {r["table"]: r for r in io.clean_shop_tables(spark, source, out).collect()}
    assert report["shop_returns"]["quarantined"] == 1
    assert load_shop_tables(spark, out).orders.count() == 5 and load_shop_tables(spark, out).returns.count() == 4
    before = current_version(spark, out)
    with pytest.raises(ZeroDivisionError):
        publish(spark, out, lambda folder: 1 / 0)
    assert current_version(spark, out) == before


def test_a_normalised_export_can_be_scored_from_its_folder(spark, sf0001, tmp_path):
    io.normalize_marketplace_export(spark, sf0001, f"{tmp_path}/out").collect()
    t = load_shop_tables(spark, f"{tmp_path}/out")
    assert t.orders.count() > 0 and "customer_id" in t.customers.columns


def test_changed_input_gets_a_new_score(spark, tmp_path):
    source = _source(canonical(feature_tables(spark)), tmp_path / "in")
    keys = [scoring.scored_key(spark, f"file://{source}", scoring.FeatureParams(), scoring.DetectorParams()) for _ in range(2)]
    _source(canonical(feature_tables(spark)), tmp_path / "in")
    keys.append(scoring.scored_key(spark, f"file://{source}", scoring.FeatureParams(), scoring.DetectorParams()))
    assert keys[0] == keys[1] != keys[2]
