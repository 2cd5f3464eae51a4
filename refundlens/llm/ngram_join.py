"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian candidate pruning.

Texts are compared as sets of five-word shingles (ASCII upper case lowered,
words are runs of letters, digits and non-ASCII characters).  Documents with
the same set form one class and are compared once.  MinHash bands find groups
of candidates; inside a group the MinHash values of two classes are compared a
few at a time, and a pair is dropped once the posterior probability that its
similarity reaches the threshold falls below a tolerance.  The rest is
verified exactly on the shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.components import connected_components
from refundlens.llm.links import linked_members
from refundlens.llm.textarrays import ALNUM, lower_ascii, shingle_hashes, span_hashes, text_blocks, word_spans
from refundlens.session import materialize, ship_package

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 25 bands of 5 values: a pair at the threshold shares no band with probability 5e-5, a closer one more rarely.
BANDS, BAND_VALUES = 25, 5
#: A pair is dropped when its posterior probability of reaching the threshold is below this.
TOLERANCE = 1e-6

_HASHES = BANDS * BAND_VALUES
_RANDOM = np.random.default_rng(20240229)
_MULTIPLY = _RANDOM.integers(1, 2**62, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 2**63, _HASHES, dtype=np.uint64)


def _text_shingles(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for _, codes, rows in text_blocks(column):
        codes = lower_ascii(codes)
        starts, ends, first = word_spans(ALNUM[codes], rows)
        words = span_hashes(codes, starts, ends)
        for i in range(len(rows) - 1):
            yield shingle_hashes(words[first[i] : first[i + 1]], n)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 125 random hash functions over a set of shingles."""
    out = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048]
        values = (part[None, :] * _MULTIPLY[:, None] + _ADD[:, None]).view(np.uint32)[:, 1::2]
        np.minimum(out, values.min(1), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes, signatures = [], []
        for s in _text_shingles(batch.column(2), n):
            classes.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            signatures.append(min_hashes(s).tobytes() if len(s) else None)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())],
                              names=["row", "doc_id", "class", "signature"])


def _with_shingles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payload = [head + s.tobytes() for head, s in zip(batch.column(3).to_pylist(), _text_shingles(batch.column(4), n))]
        yield pa.record_batch([*(batch.column(i) for i in range(3)), pa.array(payload, pa.binary())],
                              names=["grp", "node", "copies", "payload"])


def fewest_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For n compared values, the fewest matches that keep a pair.

    With a uniform prior, m matches of n leave the similarity a Beta(m + 1, n - m + 1)
    posterior; it exceeds t with the probability that n + 1 trials at t succeed at most m times.
    """
    least = np.zeros(_HASHES + 1, np.int64)
    for n in range(1, _HASHES + 1):
        below = 0.0
        for m in range(n + 1):
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if below >= tolerance:
                least[n] = m
                break
    return least


def _shared(a: list[np.ndarray], b: list[np.ndarray], keep: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the kept pairs: pair by pair if they are few, else as one matrix product."""
    out = np.zeros(keep.shape, np.int64)
    if keep.sum() <= 4 * (len(a) + len(b)):
        for i, j in zip(*np.nonzero(keep)):
            at = np.searchsorted(b[j], a[i])
            out[i, j] = (b[j][np.minimum(at, len(b[j]) - 1)] == a[i]).sum()
        return out
    values, at = np.unique(np.concatenate(a + b), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in a + b])
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    step = 8192
    for start in range(0, len(values), step):
        lo, hi = np.searchsorted(at, (start, start + step))
        has = np.zeros((len(a) + len(b), step), np.float32)
        has[row[lo:hi], at[lo:hi] - start] = 1
        out += (has[: len(a)] @ has[len(a) :].T).astype(np.int64)
    return out


def similar(left: list[bytes], right: list[bytes], threshold: float, least: np.ndarray) -> np.ndarray:
    """Which pairs of (MinHash values + shingles) reach the threshold."""
    head = 4 * _HASHES
    x = np.stack([np.frombuffer(p, np.uint32, _HASHES) for p in left])
    y = np.stack([np.frombuffer(p, np.uint32, _HASHES) for p in right])
    matches = np.zeros((len(left), len(right)), np.int64)
    alive = np.ones(matches.shape, bool)
    for start in range(0, _HASHES, BANDS):
        end = start + BANDS
        i, j = np.nonzero(alive)
        if len(i) == 0:
            return alive
        for k in range(0, len(i), 1 << 16):
            p, q = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            matches[p, q] += (x[p, start:end] == y[q, start:end]).sum(1)
        alive &= matches >= least[end]
    a, b = ([np.frombuffer(p, np.uint64, offset=head) for p in side] for side in (left, right))
    shared = _shared(a, b, alive)
    size = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
    return alive & (shared >= threshold * (size - shared) - 1e-9)


def candidate_edges(bands: DataFrame) -> DataFrame:
    """Edges ``class``, ``head`` that connect all classes with a common ``key``.

    Each class is linked to the smallest class that it meets, and so are the
    others it meets that come first for a key.  A large group thus takes about
    two edges for each member, however many keys its members share.
    """
    heads = bands.groupBy("key").agg(F.min("class").alias("head"), F.max("class").alias("tail")).where("head != tail").select("key", "head")
    met = bands.join(heads, "key").groupBy("class").agg(F.collect_set("head").alias("heads")).withColumn("head", F.array_min("heads"))
    return met.select(F.explode(F.array_union("heads", F.array("class"))).alias("class"), "head").where("class != head").distinct()


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Class and number of links of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (smallest
    doc_id that links reach, itself included), ``n_links`` (other rows linked
    directly, exact copies included), and ``row``, a hash of doc_id and text.
    A text of fewer than five words is one shingle.  Null texts and texts
    without words link with nothing and are their own class.  Rows that repeat
    another one, doc_id included, count as further copies.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(_row_key().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(docs.mapInArrow(partial(_sketch, n=shingle_words), "row long, doc_id long, class binary, signature binary"))
    classes = (rows.where("class is not null").groupBy("class")
               .agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.min("doc_id").alias("first"), F.min("signature").alias("signature")))
    classes = materialize(classes)

    width = 4 * BAND_VALUES
    band = F.posexplode(F.array(*(F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS))))
    bands = classes.select("class", band.alias("band", "key")).select("class", "key")
    groups = connected_components(candidate_edges(bands), "class", "head")

    candidates = (groups.join(classes, groups.node == classes["class"])
                  .select(F.col("component").alias("grp"), "node", "copies", "signature", "row"))
    members = (candidates.join(docs.select("row", "text").dropDuplicates(["row"]), "row")
               .select("grp", "node", "copies", "signature", "text")
               .mapInArrow(partial(_with_shingles, n=shingle_words), "grp binary, node binary, copies long, payload binary"))
    found = materialize(linked_members(members, partial(similar, threshold=threshold, least=fewest_matches(threshold, tolerance))))

    component = connected_components(found, "node", "root")
    firsts = (component.join(classes, component.node == classes["class"]).groupBy("component").agg(F.min("first").alias("class_id")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = component.join(firsts, "component").join(links, "node").select(F.col("node").alias("class"), "class_id", "links")
    known = (classes.select("class", "copies", "first").join(linked, "class", "left")
             .select("class", F.coalesce("class_id", "first").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.select("row", "doc_id", "class").join(known, "class", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "row"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group stays: the one with the smallest doc_id.

    All columns are kept.  Rows that repeat a row exactly, doc_id included, stay once.
    """
    result = near_duplicates(docs)
    kept = result.where("doc_id <=> class_id").select(F.col("row").alias("__row")).distinct()
    return (docs.withColumn("__row", _row_key()).join(kept, "__row").dropDuplicates(["__row"]).drop("__row"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row")
