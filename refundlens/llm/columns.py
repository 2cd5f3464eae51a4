"""Append columns computed from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.session import ship_package


def append_from_text(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], new: str, keep: list[str],
                     text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``compute`` makes of the text column, in the order of ``new``.

    ``new`` is a schema string.  Only the text and the kept columns go through Python.
    """
    ship_package(docs.sparkSession)
    added = T.StructType.fromDDL(new)
    read = [F.col(f"`{c}`") for c in keep]
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[1:], *compute(batch.column(0))], names=names)

    return docs.select(F.col(text).cast("string").alias("__text"), *read).mapInArrow(run, schema)


def fold(column: str, parts: int) -> F.Column:
    """crc32 of an id written as text, modulo ``parts``: splits rows into folds the same way everywhere; -1 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(-1))
