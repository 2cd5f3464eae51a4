"""Load the shop and marketplace tables against their declared schemas.

Sources are bound by column name, never by position.  A missing required
column is an error, absent optional columns become typed nulls, and every row
is kept as it is: repeated rows, null keys and dirty text are the analysis'
business, not the loader's.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.sources import schemas
from refundlens.sources.storage import current_version

# Text that spreadsheet exports use for a missing value in a typed column.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "none", "null", "NULL")

# CSV reads map a quoted empty field to this marker (an unquoted empty field
# is null) and then back to "", so empty strings and nulls stay distinct.
EMPTY_MARKER = "\u0000"

SHOP_FILES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "returns": "shop_returns",
}

MKT_FILES = {
    "customers": "mkt_customers",
    "products": "mkt_products",
    "orders": "mkt_orders",
    "order_items": "mkt_order_items",
    "reviews": "mkt_reviews",
}


class MissingColumnError(ValueError):
    """A source lacks a column that the analysis requires."""


@dataclass(frozen=True)
class ShopTables:
    """The four canonical tables every scoring job reads."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    returns: DataFrame

    def replace(self, **changes: DataFrame) -> "ShopTables":
        return replace(self, **changes)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


@dataclass(frozen=True)
class MarketplaceTables:
    """The five raw tables of a marketplace export."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def _typed(col: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """Cast a column to its declared type; text missing tokens become null."""
    if source_type == target:
        return col
    if isinstance(source_type, T.StringType) and not isinstance(target, T.StringType):
        cleaned = F.when(F.trim(col).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.trim(col))
        return cleaned.cast(target)
    return col.cast(target)


def conform(
    df: DataFrame,
    schema: T.StructType,
    required: tuple[str, ...] = (),
    keep_absent: tuple[str, ...] = (),
    table: str = "table",
) -> DataFrame:
    """Select the declared columns by name, in declared order and types.

    Raises ``MissingColumnError`` for a missing required column.  Absent
    optional columns are added as typed nulls, except those in
    ``keep_absent``, which stay absent so a caller can react to the absence.
    Extra source columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_typed(F.col(field.name), present[field.name], field.dataType).alias(field.name))
        elif field.name not in keep_absent:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_frame(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one table file or folder without imposing a positional schema."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # No schema: header names bind columns, values arrive as text and
        # are cast by name in ``conform``.
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("emptyValue", EMPTY_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        return raw.select(
            *[F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
        )
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def load_shop_tables(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    files: dict[str, str] | None = None,
) -> ShopTables:
    """Read the four shop tables of ``data_dir`` with their declared schemas.

    In a folder where a job publishes its output, these are the tables it last published.
    """
    files = files or SHOP_FILES
    data_dir = current_version(spark, data_dir) or data_dir
    frames = {}
    for name, schema in schemas.SHOP_SCHEMAS.items():
        raw = read_frame(spark, table_path(data_dir, files[name], fmt), fmt)
        frames[name] = conform(
            raw,
            schema,
            schemas.REQUIRED[name],
            schemas.NOT_NULL_FILLED.get(name, ()),
            table=files[name],
        )
    return ShopTables(**frames)


def load_marketplace(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    files: dict[str, str] | None = None,
) -> MarketplaceTables:
    """Read the five raw marketplace tables; a missing table is an error."""
    files = files or MKT_FILES
    frames = {}
    for name, schema in schemas.MKT_SCHEMAS.items():
        raw = read_frame(spark, table_path(data_dir, files[name], fmt), fmt)
        frames[name] = conform(raw, schema, schemas.MKT_REQUIRED[name], table=files[name])
    return MarketplaceTables(**frames)


def row_counts(frames: list[tuple[str, DataFrame]], names: dict[str, str]) -> DataFrame:
    """One row per (key, DataFrame): the table name ``names[key]`` and its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(names[key]).alias("table"), "rows")
        for key, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
