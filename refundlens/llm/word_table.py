"""A table of distinct words that tasks look up by hash.

The most frequent words of a corpus, up to a fixed number, go to every task as
sorted arrays.  Rarer words are left to joins by the operators that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most words sent to every task: about 100 MB of arrays.
MAX_WORDS = 1 << 22


def frequent(words: DataFrame, limit: int = MAX_WORDS) -> tuple[DataFrame, bool]:
    """The rows of ``words`` (``hash``, ``n``, ...) with the highest ``n``, at most ``limit``; and whether that is all.

    The cut is a power of two, found from a histogram, so no task sorts the words.
    """
    sizes = words.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    total = 0
    for size in sizes:
        if total + size["count"] > limit:
            return words.where(F.length(F.bin("n")) > size["bits"]), False
        total += size["count"]
    return words, True


@dataclass
class WordIds:
    """Words sorted by hash, with their counts and token ids."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray


def _pack(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(kind)
        sizes = np.array(batch.column(2))
        packed = np.array(batch.column(0)).tobytes(), sizes.tobytes(), ids.tobytes(), np.array(batch.column(3)).tobytes()
        yield pa.record_batch([pa.array([x], pa.binary()) for x in packed], names=["hashes", "sizes", "ids", "counts"])


def gather(words: DataFrame, vocabulary: int, counted: bool = False) -> WordIds:
    """Fetch ``words`` (``hash``, ``ids`` as packed 32-bit integers, ``n``), whose number ``frequent`` has bounded.

    Ids of a small ``vocabulary`` take 16 bits, and counts come along only if wanted, as the arrays go to every task.
    """
    kind = "uint16" if vocabulary <= 1 << 16 else "uint32"
    columns = words.select("hash", "ids", F.floor(F.length("ids") / 4).cast("int"), F.col("n") if counted else F.lit(0).cast("byte"))
    rows = columns.mapInArrow(partial(_pack, kind=kind), "hashes binary, sizes binary, ids binary, counts binary").collect()
    hashes, sizes, ids, counts = (np.frombuffer(b"".join(r[k] for r in rows), t) for k, t in enumerate((np.uint64, np.int32, kind, np.int64 if counted else np.int8)))
    del rows
    order = np.argsort(hashes)
    starts = (np.cumsum(sizes, dtype=np.int64) - sizes).astype(np.int32)
    return WordIds(hashes[order], counts[order], starts[order], sizes[order], ids)


def find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``hashes`` in the sorted ``table``, and which of them are there."""
    if len(table) == 0:
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes
