"""Choose bounded training samples from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.llm.columns import fold

#: Labels are learned only from documents outside this fold; the fold measures the result.
FOLDS, HELD_OUT = 4, 2


def held_out() -> F.Column:
    return fold("doc_id", FOLDS) == HELD_OUT


def lowest_hashes(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """At most ``limit`` rows, drawn by a hash of ``doc_id``: the same ones under any partitioning."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(limit)


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` (a bounded set of rows with ``doc_id``) with the text of each document."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
