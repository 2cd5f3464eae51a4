"""Loading, export and marketplace normalisation jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from refundlens.operators import marketplace as mkt
from refundlens.operators.cleaning import write_clean
from refundlens.plans.scoring import score_tables
from refundlens.sources.csv import write_csv
from refundlens.sources.storage import output_folder, publish, remember, write_mode
from refundlens.sources.tables import load_shop_tables as read_shop_tables
from refundlens.sources.tables import (
    SHOP_FILES,
    load_marketplace,
    read_frame,
    row_counts,
    table_path,
)


def load_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the four shop tables against their schemas; one row per table with its row count."""
    t = read_shop_tables(spark, data_dir)
    return row_counts(t.items(), SHOP_FILES)


def _write(spark: SparkSession, tables: list[tuple[str, DataFrame]], names: dict[str, str], folder: str, fmt: str) -> DataFrame:
    """Write tables under the names that ``load_shop_tables`` reads; one row per table with the rows written."""
    for key, df in tables:
        path = table_path(folder, SHOP_FILES[key], fmt)
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode(write_mode(path)).parquet(path)
            remember(path)
    return row_counts([(key, read_frame(spark, table_path(folder, SHOP_FILES[key], fmt), fmt)) for key, _ in tables], names)


def _publish(spark: SparkSession, kind: str, data_dir: str, output: str | None, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let ``write`` fill the folder ``output``, or replace what earlier runs of the job published for ``data_dir``."""
    if output:
        return write(output)
    written = []
    publish(spark, output_folder(spark, kind, data_dir), lambda folder: written.append(write(folder)))
    return written[0]


def export_shop_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the four shop tables as headed UTF-8 CSV; one row per table with rows written."""
    tables = read_shop_tables(spark, data_dir).items()
    return _publish(spark, "csv_export", data_dir, output, lambda folder: _write(spark, tables, SHOP_FILES, folder, "csv"))


def normalize_marketplace_export(spark: SparkSession, data_dir: str, output: str | None = None,
                                 fmt: str = "parquet") -> DataFrame:
    """Normalise the raw export, write customers, products, orders and returns; report row counts."""
    tables = mkt.normalize(load_marketplace(spark, data_dir)).items()
    names = {k: k for k, _ in tables}
    return _publish(spark, f"marketplace_{fmt}", data_dir, output, lambda folder: _write(spark, tables, names, folder, fmt))


def clean_shop_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the cleaned shop tables, with returns without an order apart; one row per table with what was done.

    ``load_shop_tables`` reads the result from the folder ``output``.
    """
    tables = read_shop_tables(spark, data_dir)
    reports = []
    publish(spark, output or output_folder(spark, "cleaned", data_dir), lambda folder: reports.extend(write_clean(tables, folder)))
    return spark.createDataFrame(reports, "table string, rows long, respelled long, copies long, quarantined long, written long")


def marketplace_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.marketplace_customers(load_marketplace(spark, data_dir).customers)


def marketplace_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_marketplace(spark, data_dir)
    return mkt.marketplace_products(raw.products, raw.order_items)


def first_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.first_item_per_order(load_marketplace(spark, data_dir).order_items)


def marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_marketplace(spark, data_dir)
    return mkt.marketplace_orders(raw.orders, mkt.first_item_per_order(raw.order_items))


def negative_review_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.negative_review_signals(load_marketplace(spark, data_dir).reviews)


def canceled_order_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return mkt.canceled_order_signals(load_marketplace(spark, data_dir).orders)


def return_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_marketplace(spark, data_dir)
    return mkt.return_signals(mkt.negative_review_signals(raw.reviews), mkt.canceled_order_signals(raw.orders))


def marketplace_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_marketplace(spark, data_dir)
    signals = mkt.return_signals(mkt.negative_review_signals(raw.reviews), mkt.canceled_order_signals(raw.orders))
    return mkt.marketplace_returns(raw.orders, signals, mkt.first_item_per_order(raw.order_items))


def score_marketplace_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Normalise the raw export and score its customers in one plan; writes the scored table."""
    scored = score_tables(mkt.as_canonical(mkt.normalize(load_marketplace(spark, data_dir))))

    def write(folder: str) -> DataFrame:
        scored.write.mode(write_mode(folder)).parquet(folder)
        remember(folder)
        return spark.read.parquet(folder)

    return _publish(spark, "marketplace_scored", data_dir, output, write)
