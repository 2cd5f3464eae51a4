"""Loading against declared schemas and the CSV export round trip."""

import datetime as dt
import os
import tempfile

import pytest

from refundlens.sources import schemas
from refundlens.sources.csv import read_csv, write_csv
from refundlens.sources.tables import MissingColumnError, conform, load_shop_tables


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("O1", "C1")], "order_id string, customer_id string")
    with pytest.raises(MissingColumnError):
        conform(df, schemas.ORDERS, schemas.REQUIRED["orders"])


def test_optional_columns_become_typed_nulls_and_bind_by_name(spark):
    df = spark.createDataFrame([("10.5", "P1", "Books")], "price string, product_id string, category string")
    out = conform(df, schemas.PRODUCTS, schemas.REQUIRED["products"])
    assert out.columns == ["product_id", "category", "price", "base_return_rate"]
    assert out.schema["base_return_rate"].dataType.simpleString() == "double"
    assert out.first().asDict() == {"product_id": "P1", "category": "Books", "price": 10.5, "base_return_rate": None}


def test_absent_days_to_return_stays_absent(spark):
    df = spark.createDataFrame([("R", "O", "P", 1.0)], "return_id string, order_id string, product_id string, "
                                                      "refund_amount double")
    out = conform(df, schemas.RETURNS, schemas.REQUIRED["returns"], schemas.NOT_NULL_FILLED["returns"])
    assert "days_to_return" not in out.columns and "tracking_id" in out.columns


def test_shop_tables_load_with_zoneless_timestamps(spark, sf0001):
    t = load_shop_tables(spark, sf0001)
    assert t.orders.schema["order_date"].dataType.simpleString() == "timestamp_ntz"
    assert t.returns.count() == spark.read.parquet(os.path.join(sf0001, "shop_returns.parquet")).count()


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up rows for the test: separators, quotes, line breaks, accents,
    # edge spaces, empty strings versus nulls, booleans and microseconds.
    rows = [
        ("C1", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "São Paulo, \"centro\"", " 10.0.0.1 ", True, "wardrobing"),
        ("C2", None, "line one\nline two\r\nthree", "", False, None),
        ("C3", dt.datetime(2025, 12, 31, 23, 59, 59, 1), "Café ,;", None, None, ""),
        ("C3", dt.datetime(2025, 12, 31, 23, 59, 59, 1), "Café ,;", None, None, ""),
        ("C4", None, "back\\slash \"\"", "  ", None, "  spaced  "),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "customers")
    write_csv(df, path)
    write_csv(df, path)  # a second run replaces the first
    back = read_csv(spark, path, schemas.CUSTOMERS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_export_job_reports_rows(spark, sf0001):
    from refundlens.plans import io

    out = tempfile.mkdtemp(prefix="run-export-")
    got = {r["table"]: r["rows"] for r in io.export_shop_tables(spark, sf0001, output=out).collect()}
    for name, n in got.items():
        assert n == spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).count()
    back = read_csv(spark, os.path.join(out, "shop_orders.csv"), schemas.ORDERS)
    orig = load_shop_tables(spark, sf0001).orders
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert load_shop_tables(spark, out, "csv").returns.exceptAll(load_shop_tables(spark, sf0001).returns).count() == 0


def test_marketplace_load_requires_every_table(spark):
    from refundlens.sources.tables import load_marketplace

    empty = tempfile.mkdtemp(prefix="run-missing-")
    with pytest.raises(Exception):
        load_marketplace(spark, empty)


def test_existing_output_from_elsewhere_is_never_replaced(spark):
    df = spark.createDataFrame([("C1", None, None, None, None, None)], schemas.CUSTOMERS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-keep-"), "kept")
    os.makedirs(path)
    with open(os.path.join(path, "note.txt"), "w") as fh:
        fh.write("written by someone else")
    with pytest.raises(Exception):
        write_csv(df, path)
    assert os.path.exists(os.path.join(path, "note.txt"))
