"""Headed UTF-8 CSV export that reads back to the same rows.

Values holding separators, quotes or line breaks are quoted with quotes
doubled; leading and trailing spaces are kept; a null is an empty unquoted
field and an empty string is ``""``, so the two stay distinct; timestamps
keep their microseconds.  Reading binds columns by header name and casts
them to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from refundlens.sources.storage import remember, write_mode
from refundlens.sources.tables import conform, read_frame

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path``.

    A folder this run already wrote is replaced; any other existing folder
    is an error, never deleted.
    """
    df.write.mode(write_mode(path)).options(**WRITE_OPTIONS).csv(path)
    remember(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Read headed CSV written by ``write_csv`` (or any headed CSV) into ``schema``."""
    return conform(read_frame(spark, path, "csv"), schema, required)
