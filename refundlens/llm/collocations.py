"""Mine phrases whose words stand together far more often than apart.

Prefix polynomials give a 64-bit fingerprint of every run of words, at a few
array operations a word.  Tasks add equal fingerprints up, a shuffle adds up the
tasks, and every fingerprint points at a document that holds it.  Only frequent
phrases are read from the documents they point at.  There a second hash, summed
over all occurrences, shows whether different phrases share the fingerprint;
those are counted again by their text.  Longer phrases are counted only where
both phrases that are one word shorter are frequent, and in several passes over
the texts, each for its share of the fingerprints, so that disks hold one share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refundlens.llm.textarrays import lower_ascii, mix, prefix_sums, span_hashes, text_blocks, window_hashes, word_spans
from refundlens.operators.joins import is_bounded, lookup_join
from refundlens.session import materialize, ship_package

#: Longest phrase in words, fewest occurrences, and phrases returned for each language.
LONGEST, LEAST, TOP = 4, 30, 2000
#: A phrase is part of a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 80
#: Runs of words that a task gathers before it adds equal ones up.
BUFFER = 1 << 21
#: Passes over the texts for phrases of each length; the shuffle files of one are deleted before the next.
PASSES = 2
#: Bits of the filter that tasks hold: 8 MB.  More pairs than it can tell apart make it less selective, not wrong.
FILTER_BITS = 26
#: Phrases sent to every task to be looked up; more are joined by a shuffle.
MAX_BROADCAST = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_WORD = ~_BREAK
_WORD[[32, 9]] = False


class _Runs:
    """The words of a block of texts and the fingerprints of their runs."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray, seeds: np.ndarray, bits: int) -> None:
        self.codes = lower_ascii(codes)
        self.starts, self.ends, first = word_spans(_WORD[self.codes], rows)
        self.row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
        self.words = np.diff(first)
        self.piece = (np.cumsum(_BREAK[self.codes]) if len(self.codes) else np.zeros(0, np.int64))[self.starts] + self.row
        hashes = span_hashes(self.codes, self.starts, self.ends)
        self.sums, self.second = prefix_sums(hashes), prefix_sums(mix(hashes + np.uint64(1)))
        self.seeds, self.mask = seeds, np.uint64((1 << bits) - 1)

    def whole(self, n: int) -> np.ndarray:
        """Which runs of ``n`` words lie within one piece of text."""
        size = max(0, len(self.piece) - n + 1)
        return self.piece[n - 1 :] == self.piece[:size]

    def prints(self, n: int) -> np.ndarray:
        """Fingerprint of each run of ``n`` words in the language of its text."""
        h = window_hashes(self.sums, n)
        return mix(h + self.seeds[self.row[: len(h)]] + np.uint64(n)) & self.mask

    def empty(self) -> np.ndarray:
        """Fingerprint of the empty phrase for each text; it counts the words of a language."""
        return mix(self.seeds) & self.mask

    def checks(self, n: int) -> np.ndarray:
        return window_hashes(self.second, n)

    def text(self, at: int, n: int) -> str:
        return b" ".join(self.codes[self.starts[k] : self.ends[k]].tobytes() for k in range(at, at + n)).decode()


def _blocks(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[int, _Runs]]:
    """Blocks of a batch that starts with the columns seed and text."""
    seeds = np.array(batch.column(0)).view(np.uint64)
    for first, codes, rows in text_blocks(batch.column(1)):
        yield first, _Runs(codes, rows, seeds[first : first + len(rows) - 1], bits)


def _in_filter(filter_words: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & np.uint64((1 << FILTER_BITS) - 1)
    return (filter_words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each distinct fingerprint: occurrences, a document and the sum of the second hashes."""
    prints, count, row, check = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.zeros(0, np.int64)
    add = (lambda f, x: f.reduceat(x[order], first)) if len(first) else (lambda f, x: x)
    return pa.record_batch([pa.array(prints[first].view(np.int64)), pa.array(add(np.add, count)), pa.array(add(np.minimum, row)),
                            pa.array(add(np.add, check) & 0xFFFFFFFF)], names=["print", "n", "row", "checks"])


def _count_runs(batches: Iterator[pa.RecordBatch], size: int, known, share: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Count single words, or the ``share`` of runs of ``size`` words whose runs of one word less pass the filter ``known``."""
    parts, held = [], 0
    for batch in batches:
        row = np.array(batch.column(2))
        for start, runs in _blocks(batch, bits):
            own = row[start : start + len(runs.words)]
            if known is None:
                some = runs.words > 0
                parts.append((runs.empty()[some], runs.words[some], own[some], np.zeros(some.sum(), np.int64)))
            keep, prints = runs.whole(size), runs.prints(size)
            if known is not None:
                frequent = _in_filter(known.value, runs.prints(size - 1))
                keep &= frequent[: len(keep)] & frequent[1 : len(keep) + 1] & (prints % np.uint64(PASSES) == share)
            at = np.flatnonzero(keep)
            parts.append((prints[at], np.ones(len(at), np.int64), own[runs.row[at]], (runs.checks(size)[at] >> np.uint64(32)).astype(np.int64)))
            held += len(at)
            if held >= BUFFER:
                yield _add_up(parts)
                parts, held = [], 0
    if parts:
        yield _add_up(parts)


def _sum_up(counted: DataFrame) -> DataFrame:
    return counted.groupBy("print").agg(F.sum("n").alias("n"), F.min("row").alias("row"), F.sum("checks").alias("checks"))


def _frequent(texts: DataFrame, size: int, shorter: DataFrame | None, bits: int, least: int) -> DataFrame:
    """Frequent runs of ``size`` words, given those of one word less."""
    known = None if shorter is None else _filter(shorter)
    counted = (texts.mapInArrow(partial(_count_runs, size=size, known=known, share=share, bits=bits), "print long, n long, row int, checks long")
               for share in range(1 if known is None else PASSES))
    return reduce(DataFrame.union, [materialize(_sum_up(part).where(F.col("n") >= least)) for part in counted])


def _filter(prints: DataFrame):
    """A broadcast table of bits, of fixed size, with a bit set for every fingerprint."""
    at = F.col("print").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (prints.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, cast(print & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return prints.sparkSession.sparkContext.broadcast(table)


def _read_phrases(batches: Iterator[pa.RecordBatch], longest: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Find the wanted fingerprints in the texts they point at."""
    for batch in batches:
        out = []
        langs, wanted = batch.column(2).to_pylist(), batch.column(3)
        for row in range(batch.num_rows):
            _, runs = next(_blocks(batch.slice(row, 1), bits))
            fields = wanted[row].values
            asked, count, checks = (np.array(fields.field(k)) for k in range(3))
            left = {int(p): k for k, p in enumerate(asked.view(np.uint64))}
            if k := {int(runs.empty()[0]): 0}.keys() & left.keys():
                k = left.pop(k.pop())
                out.append((int(asked[k]), langs[row], "", int(count[k]), int(checks[k]) % (1 << 32) == 0))
            for n in range(1, longest + 1):
                prints = runs.prints(n)
                at = np.flatnonzero(runs.whole(n) & np.isin(prints, asked.view(np.uint64)))
                for i, p in zip(at.tolist(), prints[at].tolist()):
                    if (k := left.pop(p, None)) is not None:
                        same = (int(runs.checks(n)[i]) >> 32) * int(count[k]) % (1 << 32) == int(checks[k]) % (1 << 32)
                        out.append((int(asked[k]), langs[row], runs.text(i, n), int(count[k]), same))
        columns = zip(*out) if out else ([] for _ in range(5))
        types = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], names=["print", "lang", "phrase", "n", "same"])


def _count_texts(batches: Iterator[pa.RecordBatch], longest: int, doubtful, bits: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every phrase whose fingerprint may be doubtful, told apart by text."""
    for batch in batches:
        langs = batch.column(2).to_pylist()
        for first, runs in _blocks(batch, bits):
            out = [(int(p), langs[first + k], "", int(runs.words[k])) for k, p in enumerate(runs.empty().view(np.int64)) if runs.words[k]]
            for n in range(1, longest + 1):
                prints = runs.prints(n)
                at = np.flatnonzero(runs.whole(n) & _in_filter(doubtful.value, prints))
                out += [(p, langs[first + runs.row[i]], runs.text(i, n), 1) for i, p in zip(at.tolist(), prints[at].view(np.int64).tolist())]
            columns = zip(*out) if out else ([] for _ in range(4))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                  names=["print", "lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of at most ``longest`` words (2 at least) with at least ``least`` occurrences.

    Words are what spaces and tabs separate, A-Z lower-cased; a phrase never crosses ``. , ; : ! ?`` or a line end.
    Overlapping occurrences count.  The phrase ``""`` has the number of all words of the language.  ``bits`` is the
    length of the fingerprints; short ones make every phrase doubtful, which is slow but gives the same result.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("seed"), "text", F.hash("doc_id", "text").alias("row"), lang.alias("lang"))
    narrow = texts.select("seed", "text", "row")
    sizes = [_frequent(narrow, 1, None, bits, least)]
    for size in range(2, longest + 1):
        sizes.append(_frequent(narrow, size, sizes[-1], bits, least))
    # Phrases of different length may share a fingerprint, too.
    found = materialize(_sum_up(reduce(DataFrame.union, sizes)))

    wanted = found.groupBy("row").agg(F.collect_list(F.struct("print", "n", "checks")).alias("wanted"))
    pointed = texts.join(F.broadcast(wanted) if is_bounded(found, MAX_BROADCAST) else wanted, "row")
    schema = "print long, lang string, phrase string, n long"
    read = materialize(pointed.select("seed", "text", "lang", "wanted").mapInArrow(partial(_read_phrases, longest=longest, bits=bits), f"{schema}, same boolean")
                       .dropDuplicates(["print"]))
    doubtful = read.where("not same").select("print")
    sure = read.where("same").select("lang", "phrase", "n")
    if doubtful.isEmpty():
        return sure
    again = (texts.select("seed", "text", "lang").mapInArrow(partial(_count_texts, longest=longest, doubtful=_filter(doubtful), bits=bits), schema)
             .join(doubtful, "print", "left_semi").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return materialize(sure.union(again))


def _top(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``; slices of a language are cut first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = phrases.count() // 100_000 + 1
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(slices))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by cohesion: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; null languages count as ``und``, null texts as empty.  A phrase with
    ``a`` occurrences is cut into two parts with ``l`` and ``r``; its score is 2,000,000 a / (l + r), rounded down, for
    the worst cut.  Phrases that mostly stand inside one longer phrase are left out.
    """
    counts = frequent_phrases(docs, longest, least)
    phrases = counts.where("phrase != ''").withColumn("size", F.size(F.split("phrase", " ")))
    several = phrases.where("size > 1").withColumnRenamed("n", "a")
    further = several.where("size > 2").withColumn("k", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    cut = materialize(several.withColumn("k", F.lit(1)).union(further))
    for name, part in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - size)")):
        part_counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        cut = materialize(lookup_join(cut.withColumn("part", F.expr(part)), part_counts, ["lang", "part"], "inner").drop("part"))
    score = F.expr("(cast(2000000 as decimal(38, 0)) * a) div (l + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst"))

    inner = several.where("size > 2").withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
    part = F.array_join(F.slice(F.split("phrase", " "), F.col("first"), F.col("part_size")), " ")
    covered = inner.groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("longer"))
    kept = materialize(scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * COVERED_PERCENT)
                       .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score"))
    words = counts.where("phrase = ''").select("lang", "n")
    return _top(kept, top).join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most cohesive phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
